import math
import statistics
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from stayspark.operators import quantiles
from stayspark.operators.quantiles import (
    RankInterval,
    describe_groups,
    exact_medians,
    exact_quantiles,
    refine_rank_intervals,
)
from tests.support import assert_same_rows, make_df

DECILES = [Fraction(step, 10) for step in range(11)]


@pytest.fixture
def scans(monkeypatch) -> list:
    """Spy on `quantiles._cut`, recording one call for each scan after the first."""
    calls, original_cut = [], quantiles._cut
    monkeypatch.setattr(
        quantiles, "_cut", lambda *args: calls.append(args) or original_cut(*args)
    )
    return calls


def make_edge_case_columns(size: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    normal = rng.normal(size=size)
    return {
        "both_signs": normal,
        "one_value_in_a_third": np.where(rng.random(size) < 1 / 3, 0.25, normal),
        "all_magnitudes": normal * 10.0 ** rng.integers(-300, 300, size),
        "nearly_constant": 1e9 + normal * 1e-5,
        "constant": np.full(size, -4.0),
        "zeros_and_subnormals": rng.choice([0.0, -0.0, 5e-324, -5e-324, 1e-323], size),
    }


def assert_exact_deciles(spark, columns: dict[str, np.ndarray]) -> None:
    df = spark.createDataFrame(pa.table(columns))
    actual = exact_quantiles(df, list(map(col, columns)), DECILES)
    for values, deciles in zip(columns.values(), actual, strict=True):
        sorted_values = sorted(values)
        for probability, (value, cumulative_count) in zip(
            DECILES, deciles, strict=True
        ):
            rank = probability * (len(values) - 1)
            lower, upper = (
                Fraction(sorted_values[round_fn(rank)])
                for round_fn in (math.floor, math.ceil)
            )
            error = abs(Fraction(value) - lower - (upper - lower) * (rank % 1))
            assert error <= (0 if lower == upper else 4 * math.ulp(max(-lower, upper)))
            assert cumulative_count == (values <= value).sum()


@pytest.mark.parametrize("size", [1, 2, 11, 5004])
def test_deciles_are_exact_within_two_scans(spark, scans, size):
    assert_exact_deciles(spark, make_edge_case_columns(size))
    assert len(scans) <= 1


def test_multi_scan_search_converges(spark, scans, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 32)
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", 32)
    assert_exact_deciles(spark, make_edge_case_columns(5004))
    assert 2 <= len(scans) <= 3


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.floats(-1e300, 1e300)] * 8), min_size=1, max_size=40))
def test_deciles_are_exact_for_arbitrary_floats(spark, rows):
    assert_exact_deciles(
        spark, {f"x{n}": values for n, values in enumerate(np.array(rows).T)}
    )


def test_rank_search_over_a_million_int64_values_takes_two_scans(spark, scans):
    values_df = spark.range(10**6).select(
        lit(0).alias("series"), xxhash64("id").alias("value")
    )
    ranks = [0, 700_000, 10**6 - 1]
    intervals = refine_rank_intervals(
        values_df,
        [RankInterval(0, rank, -(2**63), 2**63 - 1, 0, 10**6) for rank in ranks],
    )
    assert [interval.low for interval in intervals] == np.sort(
        values_df.toArrow()["value"]
    )[ranks].tolist()
    assert len(scans) == 2


def test_raises_when_input_changes_between_scans(spark):
    values_df = spark.range(10).select(lit(0).alias("series"), col("id").alias("value"))
    with pytest.raises(ValueError, match="changed between scans"):
        refine_rank_intervals(values_df, [RankInterval(0, 3, 0, 100, 0, 11)])


def test_medians_ignore_missing_values_and_average_middle_pair(spark):
    columns = [
        [1, 2, 3, 10, None],
        [math.nan, None, math.nan, None, None],
        [-math.inf, 7.0, math.inf, math.nan, None],
        [math.inf, math.inf, 1.0, None, None],
    ]
    df = make_df(
        spark, "a bigint, b double, c float, d double", zip(*columns, strict=True)
    )
    assert exact_medians(df, list(map(col, "abcd"))) == [2.5, None, 7.0, math.inf]
    assert exact_medians(df.limit(0), [col("a")]) == [None]


def test_describe_groups_returns_exact_statistics(spark):
    rng = np.random.default_rng(5)
    groups = {
        size: rng.integers(0, 6, size).astype(float).tolist() for size in range(1, 40)
    }
    groups[None] = [1.0, 4.0]
    rows = [(name, value) for name, values in groups.items() for value in values]
    stats_df = describe_groups(
        make_df(spark, "name int, x double", rows), ["name"], "x"
    )
    expected = [
        (name, len(values), statistics.mean(values), statistics.median(values))
        for name, values in groups.items()
    ]
    assert_same_rows(stats_df, expected)
