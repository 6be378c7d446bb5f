import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from stayspark.operators.batches import (
    assign_sequential_batches,
    assign_shuffled_batches,
    add_row_index,
)
from stayspark.operators.cleaning import CleaningRules
from stayspark.operators.datasets import build_dataset
from stayspark.operators.splits import SplitRules
from stayspark.plans.datasets import (
    dataset_batches,
    fit_then_apply_cleaning,
    saved_frame_dataset,
    shuffled_batches,
    training_dataset,
)
from stayspark.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_records,
    collect_sorted_rows,
    session_settings,
)


def assert_valid_dataset(df, rows: list[dict], numeric_cols, categorical_cols) -> None:
    inputs = brute_force.fit_input_encoding(rows, numeric_cols, categorical_cols)
    actual = df.toArrow().to_pandas().set_index("icustay_id")
    assert len(actual) == len(rows)
    actual = actual.loc[[row["icustay_id"] for row in rows]]
    labels = brute_force.get_labels(rows)
    np.testing.assert_allclose(
        np.stack(actual["features"]), brute_force.vectors(rows, inputs), 1e-6
    )
    np.testing.assert_array_equal(actual["label"], labels.astype(np.float32))

    feature_names = df.schema["features"].metadata["feature_names"]
    indicators = [
        "{source_column}_{category}".format(**spec)
        for spec in inputs[len(numeric_cols) :]
    ]
    assert feature_names == [*numeric_cols, *indicators]

    is_val = actual["split"] == "val"
    assert is_val.sum() == math.ceil(3 * len(rows) / 10)
    strata = is_val.groupby(pd.qcut(labels, 10, labels=False, duplicates="drop"))
    assert (abs(strata.sum() - strata.size() * is_val.mean()) < 1).all()


def test_builds_dataset_from_saved_frame(spark, odd_dir):
    columns = brute_force.SITE_NUMERIC_COLUMNS, brute_force.SITE_CATEGORICAL_COLUMNS
    rows = brute_force.load_valid_site_rows(odd_dir)
    assert_valid_dataset(saved_frame_dataset(spark, odd_dir), rows, *columns)


def test_builds_dataset_from_raw_tables_and_reuses_cache(spark, odd_dir, tmp_path):
    first_df = training_dataset(spark, odd_dir, str(tmp_path / "cache"))
    assert_valid_dataset(
        first_df,
        brute_force.usable_stays(odd_dir),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )
    assert_same_rows(
        training_dataset(spark, "no such folder", str(tmp_path / "cache")), first_df
    )


def test_saved_cleaner_is_reused_without_refitting(spark, odd_dir, tmp_path):
    first_df = fit_then_apply_cleaning(spark, odd_dir, output_dir=str(tmp_path))
    second_df = fit_then_apply_cleaning(
        spark, odd_dir, datetime(2203, 8, 1), str(tmp_path)
    )
    assert_same_rows(second_df.drop("split"), first_df.drop("split"))


def test_split_without_key_is_exact_with_duplicate_rows(spark):
    df = make_df(spark, "price double, size int", [(5.0, 1)] * 40 + [(900.0, 2)] * 10)
    cleaning_rules = CleaningRules("price", max_label=None)
    split_rules = SplitRules(0.2, strata=1)
    dataset = build_dataset(df, None, cleaning_rules, split_rules)
    assert dataset.feature_names == ["size"]
    assert_same_rows(
        dataset.vectors().groupBy("split").count(), [("train", 40), ("val", 10)]
    )


def test_key_column_must_exist_and_is_excluded_from_features(spark):
    df = make_df(
        spark, "ticket string, los_hours int, x int", [(t, 1, 2) for t in "abcdef"]
    )
    assert build_dataset(df, "ticket").feature_names == ["x"]
    with pytest.raises(ValueError, match="no key column 'icustay_id'"):
        build_dataset(df, "icustay_id")


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(5000).select((col("id") * 7919 % 5000).alias("rank"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df, n_rows = add_row_index(df, "place", "rank")
    assert len(indexed_df.inputFiles()) > 1
    assert (n_rows, collect_sorted_rows(indexed_df)) == (
        5000,
        [(n, n) for n in range(5000)],
    )


def test_keeps_partial_last_batch(spark):
    batches = assign_sequential_batches(spark.range(0, 1300, 10), "id").groupBy(
        "batch_no", "batch_rows"
    )
    assert_same_rows(batches.count(), [(0, 64, 64), (1, 64, 64), (2, 2, 2)])


def test_each_epoch_is_an_independent_permutation(spark, odd_dir):
    assignments = shuffled_batches(spark, odd_dir).toPandas()
    assert assignments["slot_no"].between(0, 63).all()
    assignments["place"] = assignments["batch_no"] * 64 + assignments["slot_no"]
    positions = assignments.pivot(index="icustay_id", columns="epoch", values="place")
    ids = sorted(row["icustay_id"] for row in brute_force.load_valid_site_rows(odd_dir))
    assert (list(positions.index), list(positions.columns)) == (ids, [1, 2, 3])
    for epoch in positions:
        assert sorted(positions[epoch]) == list(range(len(ids)))
    assert abs(positions.reset_index().corr() - np.eye(4)).to_numpy().max() < 0.2


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(300)
    baseline = collect_sorted_rows(assign_shuffled_batches(ids_df, "id", 2))
    assert (
        collect_sorted_rows(assign_shuffled_batches(ids_df.repartition(3), "id", 2))
        == baseline
    )
    assert (
        collect_sorted_rows(assign_shuffled_batches(ids_df, "id", 2, seed=1))
        != baseline
    )


def test_encodes_more_than_twenty_thousand_categories(spark):
    df = spark.range(21_000).selectExpr(
        "id", "1 AS los_hours", "lpad(id, 5, '0') AS code"
    )
    vectors_df = build_dataset(df, "id", split=SplitRules(strata=1)).vectors()
    for row in collect_records(vectors_df.where("id % 2999 = 0")):
        assert (len(row["features"]), *np.flatnonzero(row["features"])) == (
            21_000,
            row["id"],
        )
