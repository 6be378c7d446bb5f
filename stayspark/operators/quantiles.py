"""Exact order statistics and quantiles, without a global sort or buffering all values.

Spark's ``percentile`` holds every distinct value in one task. This module instead builds a
histogram, uses cumulative counts to find the bucket containing a target rank, and subdivides only
that bucket in the next scan. Millions of rows take two scans and billions take three. Equal values
always share a bucket and are only counted, so skew toward a single value adds no cost.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exists,
    first,
    floor,
    get,
    inline,
    log,
    posexplode,
    rint,
    when,
)

from stayspark.functions.columns import array_literal, as_number

# The value range is unknown in the first scan, so it uses log-scale buckets of this relative width.
INITIAL_BUCKET_WIDTH = 1 / 256
# Later scans split each interval into this many equal-width buckets.
BUCKETS = 4096
# An interval that can have at most this many distinct values is counted by exact value instead.
MAX_LISTED_VALUES = 65_536


class RankInterval(NamedTuple):
    """A value interval of a series, from ``low`` to ``high``, containing the value at ``rank``.

    The interval covers ``size`` ranks beginning at ``start``. Ranks are zero-based.
    """

    series: int
    rank: int
    low: float
    high: float
    start: int
    size: int


class Quantile(NamedTuple):
    """A quantile and the number of values less than or equal to it."""

    value: float
    n_up_to: int


def refine_rank_intervals(
    values: DataFrame, stretches: Sequence[RankInterval]
) -> list[RankInterval]:
    """Narrow each interval to the single value at its rank, sharing scans across all intervals.

    ``values`` has a small integer ``series`` column and a double or bigint ``value`` column.
    """
    intervals = {(interval.series, interval.rank): interval for interval in stretches}
    while unresolved := [
        interval for interval in intervals.values() if interval.low < interval.high
    ]:
        intervals |= {
            (interval.series, interval.rank): interval
            for interval in _cut(values, unresolved)
        }
    return [intervals[interval.series, interval.rank] for interval in stretches]


def exact_quantiles(
    frame: DataFrame, columns: Sequence[Column], probabilities: Sequence[Fraction]
) -> list[list[Quantile]]:
    """Compute linearly interpolated quantiles of each column, ignoring null and NaN.

    A column with no valid values yields an empty list.
    """
    quantiles = [[] for _ in columns]
    if not columns:
        return quantiles
    exploded = posexplode(array(*map(as_number, columns))).alias("series", "value")
    values = frame.select(exploded).filter(col("value").isNotNull())
    buckets = _collect_candidate_buckets(values, probabilities)

    def find_interval(series: int, rank: int) -> RankInterval:
        return next(
            RankInterval(
                series, rank, bucket.low, bucket.high, bucket.start, bucket.size
            )
            for bucket in buckets
            if bucket.series == series and 0 <= rank - bucket.start < bucket.size
        )

    sizes = {bucket.series: bucket.total for bucket in buckets}
    positions = [
        (series, p * (size - 1))
        for series, size in sizes.items()
        for p in probabilities
    ]
    intervals = [
        find_interval(series, round_fn(pos))
        for series, pos in positions
        for round_fn in (math.floor, math.ceil)
    ]
    refined = refine_rank_intervals(values, intervals)
    for (series, pos), lower, upper in zip(
        positions, refined[::2], refined[1::2], strict=True
    ):
        quantiles[series].append(_interpolate_quantile(lower, upper, float(pos % 1)))
    return quantiles


def exact_medians(frame: DataFrame, columns: Sequence[Column]) -> list[float | None]:
    """Return the median of each column, averaging the two middle values for an even count."""
    column_quantiles = exact_quantiles(frame, columns, [Fraction(1, 2)])
    return [quantiles[0].value if quantiles else None for quantiles in column_quantiles]


def describe_groups(frame: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and exact ``median`` of a non-null column for each group.

    Rows are pre-aggregated by value, so a group's cost depends on its number of distinct values.
    Use it for any number of groups whose values have bounded cardinality, like rounded durations.
    """
    counts = frame.groupBy(*by, value).count()
    total = F.sum(col(value) * col("count")).over(Window.partitionBy(*by))
    median_rows = get_median_rows(counts.withColumn("total", total), by, value)
    return median_rows.groupBy(*by, "n_rows").agg(
        (first("total") / col("n_rows")).alias("mean"), avg(value).alias("median")
    )


def get_median_rows(counts: DataFrame, by: Sequence[str], *order_by: str) -> DataFrame:
    """Return the one or two rows containing each group's median, weighting rows by ``count``.

    The group's total count is added as ``n_rows``.
    """
    ranked_df = counts.withColumns(
        _running_total_columns("count", by, order_by, "_start", "n_rows")
    )
    start = col("_start")
    end = col("_start") + col("count")
    return ranked_df.filter(col("n_rows").between(2 * start, 2 * end)).drop("_start")


def _interpolate_quantile(
    lower: RankInterval, upper: RankInterval, weight: float
) -> Quantile:
    value = lower.low
    if lower.low < upper.low:
        value = min(
            upper.low, max(lower.low, lower.low * (1 - weight) + upper.low * weight)
        )
    last_included = upper if value == upper.low else lower
    return Quantile(value, last_included.start + last_included.size)


def _collect_candidate_buckets(
    values: DataFrame, probabilities: Sequence[Fraction]
) -> list:
    """Build a log-scale histogram per series and collect buckets within two ranks of a quantile."""
    value = col("value")
    log_bucket = rint(log(F.abs(value)) / INITIAL_BUCKET_WIDTH)
    histogram = _build_histogram(values, ["series"], value > 0, log_bucket)
    start = col("start")
    end = col("start") + col("size")
    is_candidate = exists(
        array_literal(map(float, probabilities), "double"),
        lambda p: (p * (col("total") - 1)).between(start - 2, end + 1),
    )
    return histogram.filter(is_candidate).collect()


def _cut(values: DataFrame, stretches: Sequence[RankInterval]) -> list[RankInterval]:
    """Split each interval into buckets and narrow it to the bucket containing its rank."""
    searches_by_series = [
        [] for _ in range(max(interval.series for interval in stretches) + 1)
    ]
    for index, interval in enumerate(stretches):
        search = {
            "search": index,
            "place": interval.rank - interval.start,
            "width": _choose_bucket_width(interval),
        }
        searches_by_series[interval.series].append(
            {**search, "low": interval.low, "high": interval.high}
        )
    value_type = values.schema["value"].dataType.simpleString()
    fields = f"search: int, place: bigint, width: double, low: {value_type}, high: {value_type}"
    searches = get(
        array_literal(searches_by_series, f"array<struct<{fields}>>"), col("series")
    )

    value = col("value")
    low = col("low")
    width = col("width")
    in_range_df = values.select(value, inline(searches)).filter(
        value.between(low, col("high"))
    )
    bucket = when(width > 0, floor((value.cast("double") - low) / width)).otherwise(
        value
    )
    histogram = _build_histogram(in_range_df, ["search", "place"], bucket)
    target_buckets = sorted(
        histogram.filter("place >= start AND place < start + size").collect()
    )
    if [row.total for row in target_buckets] != [
        interval.size for interval in stretches
    ]:
        raise ValueError(
            "The rows changed between scans; save the frame before ranking it"
        )
    return [
        interval._replace(
            low=row.low, high=row.high, start=interval.start + row.start, size=row.size
        )
        for interval, row in zip(stretches, target_buckets, strict=True)
    ]


def _choose_bucket_width(interval: RankInterval) -> float:
    """Return the bucket width for splitting an interval, or 0 to count by exact value."""
    span = interval.high - interval.low
    max_distinct = (
        min(interval.size, span + 1) if isinstance(span, int) else interval.size
    )
    return 0.0 if max_distinct <= MAX_LISTED_VALUES else span / BUCKETS


def _build_histogram(
    values: DataFrame, by: list[str], *bucket_exprs: Column
) -> DataFrame:
    """Compute each bucket's ``low``, ``high``, ``size``, ``start`` rank and group ``total``."""
    counts = values.groupBy(*by, *bucket_exprs).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    totals = _running_total_columns("size", by, ["low"], "start", "total")
    return counts.select(*by, "low", "high", "size").withColumns(totals)


def _running_total_columns(
    count: str, by: Sequence[str], order_by: Sequence[str], before: str, total: str
) -> dict[str, Column]:
    """Sum ``count`` over a group's preceding rows as ``before``, and over all rows as ``total``."""
    running_window = Window.partitionBy(*by).orderBy(*order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        before: F.sum(count).over(running_window) - col(count),
        total: F.sum(count).over(full_window),
    }
