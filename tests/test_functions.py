import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, make_dt_interval

from stayspark.functions import losses
from stayspark.functions.codes import parse_numeric_code
from stayspark.functions.columns import array_literal, as_number, column, indicator
from stayspark.functions.times import (
    elapsed_hours,
    add_hours,
    to_epoch_micros,
    year_difference,
)
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import make_df

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"
# The evening before daylight saving time (DST) starts in the session time zone.
EVENING = datetime(2021, 3, 13, 20, 0, 0, 700_000)


def evaluate(spark, schema: str, rows, expression) -> list:
    return make_df(spark, schema, rows).select(expression).toArrow()[0].to_pylist()


def test_elapsed_hours_truncates_seconds_and_rounds_half_away_from_zero(spark):
    cases = {
        17: 0.0,
        17.9: 0.0,
        18: 0.01,
        450: 0.13,
        522: 0.15,
        -17.9: 0.0,
        -18: -0.01,
        86400: 24,
    }
    rows = [(EVENING, EVENING + timedelta(seconds=seconds)) for seconds in cases]
    hours = elapsed_hours(col("a"), col("b"))
    assert evaluate(spark, TIMESTAMP_PAIR_SCHEMA, [*rows, (None, EVENING)], hours) == [
        *cases.values(),
        None,
    ]


def test_elapsed_hours_is_exact_for_every_second_of_a_month(spark):
    start = lit("2201-01-01").cast("timestamp_ntz")
    hours = elapsed_hours(start, start + make_dt_interval(secs=col("id")))
    assert (
        spark.range(2_600_000)
        .filter(hours != expr("((id + 18) div 36) / 100"))
        .isEmpty()
    )


def test_add_hours_ignores_dst_transition(spark):
    actual = evaluate(
        spark, TIMESTAMP_PAIR_SCHEMA, [(EVENING, None)], add_hours(col("a"), 24)
    )
    assert actual == [EVENING + timedelta(days=1)]


def test_to_epoch_micros_before_and_after_epoch(spark):
    rows = [
        (datetime(1970, 1, 1, 0, 0, 1, 5), None),
        (datetime(1969, 12, 31, 23, 59, 59), None),
    ]
    assert evaluate(spark, TIMESTAMP_PAIR_SCHEMA, rows, to_epoch_micros(col("a"))) == [
        1_000_005,
        -1_000_000,
    ]


def test_year_difference_ignores_month_and_day_and_is_not_clamped(spark):
    birth_dates = [
        datetime(2050, 12, 31),
        datetime(1800, 1, 1),
        datetime(2101, 1, 1),
        None,
    ]
    rows = [(birth_date, datetime(2100, 1, 1)) for birth_date in birth_dates]
    age = year_difference(col("a"), col("b"))
    assert evaluate(spark, TIMESTAMP_PAIR_SCHEMA, rows, age) == [50, 300, -1, None]


def test_parse_numeric_code_keeps_only_ascii_digits(spark):
    cases = {
        "V4581": 4581,
        "025001": 25001,
        "250.0": 2500,
        "-7": 7,
        "": None,
        "9" * 25: None,
    }
    cases |= {"\u0662\u0665": None, None: None}
    actual = evaluate(spark, "code string", zip(cases), parse_numeric_code(col("code")))
    assert actual == list(cases.values())


def test_indicator_treats_null_as_false(spark):
    rows = zip([True, False, None])
    assert evaluate(spark, "x boolean", rows, indicator(col("x"))) == [1, 0, 0]


def test_as_number_converts_nan_to_null(spark):
    rows = zip([1.5, math.nan, None, math.inf])
    assert evaluate(spark, "x float", rows, as_number(col("x"))) == [
        1.5,
        None,
        None,
        math.inf,
    ]


def test_column_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b`").select(column("a.`b`")).columns == ["a.`b`"]


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (EDGE_CASE_STRINGS, "string"),
        ([-(2**63), 2**63 - 1, None], "bigint"),
        ([0.1, 5e-324, 1e308], "double"),
    ],
)
def test_array_literal_preserves_values(spark, values, kind):
    assert evaluate(spark, "x int", [(1,)], array_literal(values, kind)) == [values]


def test_loss_functions_match_expected_values(spark):
    error = col("error")
    agg_exprs = (
        loss(error) for loss in (losses.mse, losses.rmse, losses.mae, losses.smooth_l1)
    )
    actual = (
        make_df(spark, "error double", zip([0.5, -2.0, 0.0])).agg(*agg_exprs).first()
    )
    assert list(actual) == pytest.approx(
        [1.416667, 1.190238, 0.833333, 0.541667], abs=1e-6
    )


@pytest.mark.parametrize(
    ("given", "meant"),
    [(None, "mse"), ("", "mse"), ("MSE", "mse"), ("SmoothL1", "huber"), ("L1", "mae")],
)
def test_normalizes_loss_aliases(given, meant):
    assert losses.normalize_loss_name(given) == meant


def test_rejects_unknown_loss():
    with pytest.raises(ValueError, match="hinge"):
        losses.normalize_loss_name("hinge")
