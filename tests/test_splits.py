import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from stayspark.operators.splits import (
    SplitRules,
    exact_stratified_split,
    fit_label_bins,
    stable_hash_split,
    allocate_training_quotas,
)
from stayspark.plans.audits import split_overlap
from stayspark.plans.datasets import random_split, stratified_split, training_dataset
from tests.brute_force import load_valid_site_rows, usable_stays
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_query,
)


def make_labelled_df(spark, labels):
    return make_df(spark, "id bigint, y double", enumerate(map(float, labels)))


def count_by_bin_and_split(df) -> Counter:
    bins = fit_label_bins(df, "y")
    return Counter(
        collect_sorted_rows(
            df.select(bins.number(), exact_stratified_split(df, "id", bins=bins))
        )
    )


def test_uniform_labels_split_70_30_in_each_decile(spark):
    counts = count_by_bin_and_split(make_labelled_df(spark, range(1, 101)))
    assert [(counts[n, "train"], counts[n, "val"]) for n in range(10)] == [(7, 3)] * 10


def test_constant_labels_produce_single_bin(spark):
    df = make_labelled_df(spark, [5] * 10)
    assert fit_label_bins(df, "y").bounds() == [(5.0, 5.0)]
    assert count_by_bin_and_split(df) == {(0, "train"): 7, (0, "val"): 3}


@pytest.mark.parametrize(
    "labels", [[1] * 6 + [2, 3, 4, 5, 6], [1, 1, 1, 9, 9, 9], range(37)]
)
def test_bins_match_pandas_qcut(spark, labels):
    df = make_labelled_df(spark, labels)
    bins = fit_label_bins(df, "y")
    bin_numbers, edges = pd.qcut(
        list(labels), 10, labels=False, retbins=True, duplicates="drop"
    )
    assert bins.edges == pytest.approx(edges)
    assert list(bins.sizes) == np.bincount(bin_numbers).tolist()
    assert_same_rows(df.select("id", bins.number()), enumerate(bin_numbers))


@pytest.mark.parametrize(
    ("labels", "complaint"),
    [
        ([1] * 6 + [2, 3, 4, 5, 6], "only one row"),
        (range(20), "fewer rows than the 10 label bins"),
    ],
)
def test_rejects_strata_too_small_to_split(spark, labels, complaint):
    with pytest.raises(ValueError, match=complaint):
        count_by_bin_and_split(make_labelled_df(spark, labels))


def test_exact_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique key"):
        exact_stratified_split(spark.range(10).select(lit(1).alias("id")), "id")


@pytest.mark.parametrize("rules", [{"val_size": 0}, {"val_size": 1}, {"strata": 0}])
def test_rejects_invalid_split_rules(rules):
    with pytest.raises(ValueError, match=next(iter(rules))):
        SplitRules(**rules)


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=12))
def test_quotas_use_largest_remainder_method(sizes):
    total = sum(sizes)
    n_train = 7 * total // 10
    quotas = allocate_training_quotas(dict(enumerate(sizes)), SplitRules())
    assert sum(quotas.values()) == n_train
    remainders = {0: [0], 1: [total]}
    for bin_no, size in enumerate(sizes):
        base_quota, remainder = divmod(size * n_train, total)
        remainders[quotas[bin_no] - base_quota].append(remainder)
    assert max(remainders[0]) <= min(remainders[1])


def test_split_depends_on_seed_not_partitioning(spark):
    def collect_val_ids(df, seed: int) -> np.ndarray:
        split_col = exact_stratified_split(df, "id", SplitRules(seed=seed))
        return np.sort(df.where(split_col == "val").toArrow()["id"])

    ids_df = spark.range(100_001)
    val_ids = collect_val_ids(ids_df, 42)
    assert len(val_ids) == 30_001
    assert np.bincount(val_ids // 10_001) == pytest.approx([3000] * 10, abs=200)
    assert np.array_equal(
        collect_val_ids(ids_df.orderBy(desc("id")).repartition(3), 42), val_ids
    )
    assert len(np.intersect1d(collect_val_ids(ids_df, 43), val_ids)) == pytest.approx(
        9000, abs=400
    )


def test_hash_split_preserves_assignments_when_rows_are_added(spark):
    initial, extended = (
        collect_sorted_rows(spark.range(n).select("id", stable_hash_split("id")))
        for n in (100, 10_000)
    )
    assert extended[:100] == initial
    assert sum(split == "val" for _, split in extended) == pytest.approx(3000, abs=150)


def test_stratified_split_is_proportional_in_each_decile(spark, odd_dir):
    result = stratified_split(spark, odd_dir)
    assert "Exchange" not in get_physical_plan(result)
    bins = run_reference_query(odd_dir, "binned_saved_rows")
    assert_same_rows(result.select("icustay_id", "bin_no"), bins)
    counts = pd.crosstab(*result.select("bin_no", "split").toPandas().T.values)
    sizes = counts.sum(axis=1)
    assert counts["val"].sum() == math.ceil(3 * sizes.sum() / 10)
    assert (abs(counts["val"] - sizes * counts["val"].sum() / sizes.sum()) < 1).all()


def test_random_split_has_exact_sizes(spark, odd_dir):
    result = random_split(spark, odd_dir)
    valid_rows = load_valid_site_rows(odd_dir)
    assert_same_rows(
        result.drop("split"),
        [(row["icustay_id"], row["los_hours"]) for row in valid_rows],
    )
    assert result.where("split = 'val'").count() == math.ceil(3 * len(valid_rows) / 10)


def test_split_overlap_matches_training_dataset(spark, odd_dir):
    splits = dict(
        collect_sorted_rows(
            training_dataset(spark, odd_dir).select("icustay_id", "split")
        )
    )
    stays, expected = usable_stays(odd_dir), []
    for id_col in ("subject_id", "hadm_id"):
        train_ids = {
            stay[id_col] for stay in stays if splits[stay["icustay_id"]] == "train"
        } - {None}
        val_ids = [
            stay[id_col] for stay in stays if splits[stay["icustay_id"]] == "val"
        ]
        expected.append(
            (id_col, len(val_ids), sum(val_id in train_ids for val_id in val_ids))
        )
    assert_same_rows(split_overlap(spark, odd_dir), expected)
