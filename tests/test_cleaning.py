import math
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from stayspark.operators.cleaning import Cleaner, CleaningRules, fit_cleaner
from stayspark.operators.vectors import ModelInput, build_input_vector
from stayspark.plans.cleaning import custom_query_cleaning, encoded_stay_features
from tests.brute_force import SITE_CATEGORICAL_COLUMNS
from tests.support import assert_same_rows, make_df, read_arrow_table

SCHEMA = "hadm_id bigint, los_hours double, x bigint, kind string"
ROWS = [
    (1, 0.01, 1, "b"),
    (2, 24.0, 2, "a"),
    (3, 48.0, 3, None),
    (4, 720.0, 10, "b"),
    (None, 12.0, None, "a"),
    (6, 720.01, 984, "c"),
    *((7, label, 1000, "d") for label in (0.0, -1.0, None, math.nan)),
]


@pytest.fixture(scope="module")
def frame(spark):
    return make_df(spark, SCHEMA, ROWS)


def test_drops_invalid_labels_before_fitting(frame):
    cleaner = fit_cleaner(frame)
    assert cleaner.categories == {"kind": ["Unknown", "a", "b"]}
    expected = [
        (1, 0.01, 1.0, "b"),
        (2, 24.0, 2.0, "a"),
        (3, 48.0, 3.0, "Unknown"),
        (4, 720.0, 10.0, "b"),
        (None, 12.0, 2.5, "a"),
    ]
    assert_same_rows(cleaner.clean(frame), expected)


@pytest.mark.parametrize(("cap", "fill"), [(720, 4.0), (None, 200.0)])
def test_mean_imputation_with_and_without_label_cap(frame, cap, fill):
    rules = CleaningRules(max_label=cap, numeric_fill="mean")
    assert fit_cleaner(frame, rules).fills == {"x": fill}


def test_deserialized_cleaner_encodes_unseen_category_as_all_false(spark, frame):
    cleaner = Cleaner.from_json(fit_cleaner(frame).to_json())
    new_df = make_df(spark, SCHEMA, [(8, 1.0, None, "new"), (9, 1.0, 5, None)])
    encoded_df = cleaner.encode(cleaner.clean(new_df))
    assert encoded_df.columns == [
        "hadm_id",
        "los_hours",
        "x",
        "kind_Unknown",
        "kind_a",
        "kind_b",
    ]
    expected = [(8, 1.0, 2.5, False, False, False), (9, 1.0, 5.0, True, False, False)]
    assert_same_rows(encoded_df, expected)


def test_cleaning_and_encoding_match_pandas(spark, odd_dir):
    table = read_arrow_table(odd_dir, "site_extract").drop_columns(
        ["hadm_id", "intime", "outtime"]
    )
    valid_pdf = (
        table.to_pandas().astype({"weight_kg": float}).query("0 < los_hours <= 720")
    )
    imputed_pdf = valid_pdf.fillna(valid_pdf.median(numeric_only=True)).fillna(
        "Unknown"
    )
    expected = pd.get_dummies(imputed_pdf, columns=SITE_CATEGORICAL_COLUMNS)

    df = spark.createDataFrame(table)
    cleaner = fit_cleaner(df)
    assert_same_rows(cleaner.encode(cleaner.clean(df)), expected.to_numpy(object))
    assert [model_input.name for model_input in cleaner.inputs()] == list(
        expected.columns[3:]
    )


def test_one_hot_column_names_do_not_collide(spark, tmp_path):
    values = ["a", "A", "a__2", "x.`y`", "i", "\u0130", "\u0131", "ss", "\u00df"]
    df = make_df(
        spark, "los_hours int, k_a int, k string", [(1, 0, value) for value in values]
    )
    cleaner = fit_cleaner(df)
    cleaner.encode(cleaner.clean(df)).write.parquet(str(tmp_path / "wide"))
    indicators = spark.read.parquet(str(tmp_path / "wide")).toPandas().iloc[:, 2:]
    assert (
        indicators.sum().tolist()
        == indicators.sum(axis=1).tolist()
        == [1] * len(values)
    )


def test_writes_wide_feature_table_with_expected_types(spark, odd_dir, tmp_path):
    result_row = encoded_stay_features(spark, odd_dir, str(tmp_path / "wide")).first()
    dtypes = [dtype for _, dtype in spark.read.parquet(str(tmp_path / "wide")).dtypes]
    assert dtypes == ["bigint"] * 3 + ["double"] * 13 + ["boolean"] * (
        result_row.n_features - 12
    )


def test_rejects_high_cardinality_column(frame):
    with pytest.raises(ValueError, match="'kind' has 3 values"):
        fit_cleaner(frame, CleaningRules(max_indicators=2))


def test_all_missing_column_stays_null_and_is_rejected_as_feature(spark):
    rows = [(1, math.nan, Decimal("1.5")), (2, None, None)]
    df = make_df(spark, "los_hours int, empty double, price decimal(4,1)", rows)
    cleaner = fit_cleaner(df)
    assert_same_rows(cleaner.clean(df), [(1, None, 1.5), (2, None, 1.5)])
    with pytest.raises(ValueError, match="empty"):
        cleaner.inputs()


@pytest.mark.parametrize(
    "rules", [{"numeric_fill": "mode"}, {"max_label": "720"}, {"max_label": math.nan}]
)
def test_rejects_invalid_rules(rules):
    with pytest.raises(ValueError, match=next(iter(rules))):
        CleaningRules(**rules)


@pytest.mark.parametrize("selected", ["hadm_id", "insurance AS los_hours"])
def test_custom_query_requires_numeric_label(spark, odd_dir, selected):
    with pytest.raises(ValueError, match="label column 'los_hours'"):
        custom_query_cleaning(spark, odd_dir, f"SELECT {selected} FROM admissions")


def test_vector_preserves_input_order(frame):
    inputs = [
        ("kind", "b"),
        ("x", None, 0.5),
        ("kind", "Unknown"),
        ("kind", "a"),
        ("kind", "a"),
    ]
    vector = build_input_vector(frame, [ModelInput(*args) for args in inputs], "float")
    actual = frame.select(vector).toArrow()[0].to_pylist()
    assert actual[2:6] == [
        [0, 3, 1, 0, 0],
        [1, 10, 0, 0, 0],
        [0, 0.5, 0, 1, 1],
        [0, 984, 0, 0, 0],
    ]


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        (ModelInput("absent"), "lacks the feature column 'absent'"),
        (ModelInput("seen"), "'seen' is not numeric"),
        (ModelInput("flag", "yes"), "'flag' is not text"),
    ],
)
def test_schema_mismatch_error_names_feature_column(spark, entry, complaint):
    df = make_df(
        spark, "seen timestamp_ntz, flag boolean", [(datetime(2200, 1, 1), True)]
    )
    with pytest.raises(ValueError, match=complaint):
        build_input_vector(df, [entry], "float")


def test_null_without_fill_value_raises_with_column_name(spark):
    df = make_df(spark, "flag boolean", [(True,), (None,)])
    with pytest.raises(SparkRuntimeException, match="'flag' has a gap"):
        df.select(build_input_vector(df, [ModelInput("flag")], "float")).collect()
