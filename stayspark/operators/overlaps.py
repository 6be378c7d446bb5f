"""Time window aggregations for owners that share a join key and whose windows may overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from stayspark.functions.times import to_epoch_micros
from stayspark.operators.joins import find_hot_keys, salted_lookup_join
from stayspark.operators.readings import (
    ReadingWindow,
    aggregate_totals,
    means_from_totals,
    merge_totals,
    get_readings_in_window,
    total_column_names,
    filter_valid_readings,
)
from stayspark.sources.storage import materialize

# Keys with up to this many windows use a direct range join between readings and windows.
MAX_DIRECT_WINDOWS = 32
# Running totals are computed within buckets of this many microseconds, then across buckets. For a
# one-day window, neither step processes more than about 300,000 rows per window partition.
RANGE_BUCKET_WIDTH = 2**18


def summarize_overlapping_windows(
    readings: DataFrame, owners: DataFrame, window: ReadingWindow, owner_id: str
) -> DataFrame:
    """Return one summary row per ``owner_id``, counting a reading in every window containing it.

    An owner without readings gets null means and a count of 0. Hot keys with many windows are
    aggregated using prefix sums, so the cost never grows as windows times readings.
    """
    windows_df = owners.select(owner_id, window.key, window.anchor).dropna()
    hot_keys = find_hot_keys(windows_df, window.key, MAX_DIRECT_WINDOWS)
    if hot_keys.isEmpty():
        totals = _totals_by_range_join(readings, windows_df, window, owner_id)
    else:
        hot_keys = materialize(hot_keys)
        regular_windows = salted_lookup_join(
            windows_df, window.key, hot_keys, how="anti"
        )
        hot_windows = salted_lookup_join(windows_df, window.key, hot_keys, how="semi")
        hot_readings = salted_lookup_join(
            filter_valid_readings(readings, window), window.key, hot_keys, how="semi"
        )
        totals = _totals_by_range_join(
            readings, regular_windows, window, owner_id
        ).unionByName(
            _totals_by_prefix_sums(hot_readings, hot_windows, window, owner_id)
        )
    reading_count = coalesce(window.count, lit(0)).alias(window.count)
    owner_totals = owners.select(owner_id).join(totals, owner_id, "left")
    return owner_totals.select(owner_id, *means_from_totals(window), reading_count)


def _totals_by_range_join(
    readings: DataFrame, windows_df: DataFrame, window: ReadingWindow, owner_id: str
) -> DataFrame:
    return aggregate_totals(
        get_readings_in_window(readings, windows_df, window, owner_id),
        window,
        [owner_id],
    )


def _totals_by_prefix_sums(
    readings: DataFrame, windows_df: DataFrame, window: ReadingWindow, owner_id: str
) -> DataFrame:
    """Compute window totals from prefix sums running outward from the boundary each one crosses.

    Boundaries are multiples of the window length, such as midnight for one-day windows. A window's
    total is the running total from its boundary back to its start plus the one forward to its end.
    Nothing is subtracted, so a huge value outside a window cannot cause precision loss.
    """
    length_micros = window.hours * 3600 * 10**6

    def get_boundaries(time_col: str) -> tuple[Column, Column, Column]:
        """Return the boundary at or before a timestamp, the timestamp, and the next boundary."""
        timestamp = to_epoch_micros(col(time_col))
        boundary = timestamp - pmod(timestamp, lit(length_micros))
        return boundary, timestamp, boundary + length_micros

    def build_position(origin: Column, direction: int, timestamp: Column) -> Column:
        """Build the partition key and distance from ``origin``, forward (1) or backward (-1)."""
        partition_key = struct(
            window.key, origin.alias("origin"), lit(direction).alias("direction")
        )
        return struct(
            partition_key.alias("_ray"), F.abs(timestamp - origin).alias("_distance")
        )

    _, start, crossed_boundary = get_boundaries(window.anchor)
    endpoints = array(
        build_position(crossed_boundary, -1, start),
        build_position(crossed_boundary, 1, start + length_micros),
    )
    endpoints_df = windows_df.select(owner_id, inline(endpoints))
    prev_boundary, reading_time, next_boundary = get_boundaries(window.time)
    positions = array(
        build_position(prev_boundary, 1, reading_time),
        build_position(next_boundary, -1, reading_time),
    )
    positions_df = readings.select("*", inline(positions))

    group_cols = ["_ray", "_distance"]
    points_df = aggregate_totals(positions_df, window, group_cols).unionByName(
        endpoints_df.select(group_cols), allowMissingColumns=True
    )
    prefix_sums = _compute_running_totals(
        merge_totals(points_df, window, group_cols), total_column_names(window)
    )
    endpoints_df, prefix_sums = (
        df.withColumn("_place", struct(*group_cols)).drop(*group_cols)
        for df in (endpoints_df, prefix_sums)
    )
    return merge_totals(
        salted_lookup_join(endpoints_df, "_place", prefix_sums), window, [owner_id]
    )


def _compute_running_totals(points_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Replace each named column with its running total per ``_ray``, ordered by ``_distance``."""
    bucketed_df = points_df.withColumn(
        "_slice", floor(col("_distance") / RANGE_BUCKET_WIDTH)
    )
    across_buckets = Window.partitionBy("_ray").orderBy("_slice")
    preceding_buckets = across_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(
            F.sum(F.sum(name)).over(preceding_buckets).alias(name)
            for name in column_names
        )
    )
    offsets_df = bucketed_df.groupBy("_ray", "_slice").agg(offsets.alias("_before"))
    within_bucket = Window.partitionBy("_ray", "_slice").orderBy("_distance")
    running_totals = {
        name: zeroifnull(col("_before")[name])
        + zeroifnull(F.sum(name).over(within_bucket))
        for name in column_names
    }
    return bucketed_df.join(offsets_df, ["_ray", "_slice"]).withColumns(running_totals)
