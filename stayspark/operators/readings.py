"""Aggregations of timestamped readings over a window that starts at their owner's anchor time.

An owner is the entity that a reading belongs to, such as an ICU stay or an admission.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from stayspark.functions.columns import is_valid_number
from stayspark.functions.times import (
    MICROSECONDS_PER_HOUR,
    elapsed_seconds,
    add_hours,
    to_epoch_micros,
)
from stayspark.operators.joins import salted_lookup_join


@dataclass(frozen=True)
class ReadingWindow:
    """Configuration for filtering readings to a time window and aggregating them.

    A reading is included if it has a valid numeric value and its ``time`` is within ``hours`` after
    the ``anchor`` of the owner with the same ``key``, both bounds inclusive. ``concepts`` maps each
    output column to the item IDs it averages, and ``count`` names the all-item row count column.
    """

    key: str
    anchor: str
    concepts: Mapping[str, tuple] = field(default_factory=dict)
    count: str = "n_readings"
    hours: int = 24
    time: str = "charttime"
    item: str = "itemid"
    value: str = "valuenum"

    def concept_value(self, concept: str) -> Column:
        """Return the reading's value if its item belongs to the concept, otherwise null."""
        return when(col(self.item).isin(*self.concepts[concept]), col(self.value))

    def spans(self, owners_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return each owner's window bounds, used by ``holds``, and the ``_owned`` match flag."""
        # Compute the window end once per owner, so each reading needs only two comparisons.
        window_end = add_hours(col(self.anchor), self.hours).alias("_end")
        return owners_df.select(
            self.key, self.anchor, window_end, lit(True).alias("_owned"), *extra_cols
        )

    def holds(self) -> Column:
        """Return whether a reading joined to ``spans`` falls within its owner's window."""
        return col(self.time).between(col(self.anchor), col("_end"))


def filter_valid_readings(readings_df: DataFrame, window: ReadingWindow) -> DataFrame:
    """Select the required columns and keep readings with a key, a timestamp and a valid number."""
    projected_df = readings_df.select(
        window.key, window.time, window.item, window.value
    )
    has_key_and_time = col(window.key).isNotNull() & col(window.time).isNotNull()
    return projected_df.filter(has_key_and_time & is_valid_number(col(window.value)))


def filter_concept_readings(readings_df: DataFrame, window: ReadingWindow) -> DataFrame:
    """Keep readings whose item belongs to a concept. Use when the all-item count is not needed."""
    item_ids = sorted(
        {item_id for item_ids in window.concepts.values() for item_id in item_ids}
    )
    return readings_df.filter(col(window.item).isin(item_ids))


def join_owners(
    readings_df: DataFrame,
    owners_df: DataFrame,
    window: ReadingWindow,
    *extra_cols: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join valid readings to their owner's window bounds and ``extra_cols``."""
    valid_df = filter_valid_readings(readings_df, window)
    bounds_df = window.spans(owners_df, *extra_cols)
    return salted_lookup_join(
        valid_df, window.key, bounds_df, how=how, source=readings_df
    )


def get_readings_in_window(
    readings_df: DataFrame,
    owners_df: DataFrame,
    window: ReadingWindow,
    *extra_cols: Column | str,
) -> DataFrame:
    """Return valid readings within the window, with their owner's anchor and ``extra_cols``."""
    joined_df = join_owners(readings_df, owners_df, window, *extra_cols)
    return joined_df.filter(window.holds()).drop("_end", "_owned")


def summarize_window(
    readings_df: DataFrame, owners_df: DataFrame, window: ReadingWindow
) -> DataFrame:
    """Return the concept means and reading count for each owner with valid in-window readings."""
    return _aggregate_means(
        get_readings_in_window(readings_df, owners_df, window), window, [window.key]
    )


def summarize_items(
    readings_df: DataFrame,
    owners_df: DataFrame,
    window: ReadingWindow,
    with_anchor: bool = False,
) -> DataFrame:
    """Return the count and ``avg_value`` of valid in-window readings per owner and item."""
    group_cols = [window.key, window.item, *([window.anchor] if with_anchor else [])]
    grouped = get_readings_in_window(readings_df, owners_df, window).groupBy(group_cols)
    return grouped.agg(
        F.count("*").alias(window.count), avg(window.value).alias("avg_value")
    )


def summarize_trends(
    readings_df: DataFrame, owners_df: DataFrame, window: ReadingWindow
) -> DataFrame:
    """Return trend statistics of valid in-window readings per owner and concept (``feature_name``).

    ``spread`` is the population standard deviation. ``slope_per_hour`` is the least-squares slope,
    or null if the readings span less than an hour, where it would be mostly noise.
    """
    item = col(window.item)
    value = col(window.value)
    concept_names = (
        when(item.isin(*item_ids), name) for name, item_ids in window.concepts.items()
    )
    elapsed_micros = to_epoch_micros(col(window.time)) - to_epoch_micros(
        col(window.anchor)
    )
    points_df = get_readings_in_window(
        filter_concept_readings(readings_df, window), owners_df, window
    ).select(
        window.key,
        value,
        elapsed_micros.alias("_elapsed"),
        explode(array_compact(array(*concept_names))).alias("feature_name"),
    )
    spans_an_hour = F.max("_elapsed") - F.min("_elapsed") >= MICROSECONDS_PER_HOUR
    slope = when(spans_an_hour, regr_slope(value, "_elapsed") * MICROSECONDS_PER_HOUR)
    return points_df.groupBy(window.key, "feature_name").agg(
        F.count("*").alias(window.count),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        stddev_pop(value).alias("spread"),
        slope.alias("slope_per_hour"),
    )


def summarize_horizons(
    readings_df: DataFrame,
    owners_df: DataFrame,
    window: ReadingWindow,
    horizons: Sequence[int],
) -> DataFrame:
    """Compute ``summarize_window`` for several window lengths (``horizon_hours``) in one scan.

    Each reading is aggregated once, under the shortest horizon that contains it. Only these partial
    aggregates are then exploded across the longer horizons.
    """
    horizons = sorted(set(horizons))
    anchor = col(window.anchor)
    time = col(window.time)
    end_cols = [add_hours(anchor, hours).alias(f"_end_{hours}") for hours in horizons]
    in_window_df = get_readings_in_window(
        readings_df, owners_df, replace(window, hours=horizons[-1]), *end_cols
    )
    shortest_horizon = coalesce(
        *(when(time <= col(f"_end_{hours}"), hours) for hours in horizons)
    )
    totals_df = aggregate_totals(
        in_window_df.withColumn("_shortest", shortest_horizon),
        window,
        [window.key, "_shortest"],
    )
    exploded_df = totals_df.withColumn("horizon_hours", explode(lit(horizons)))
    in_horizon_df = exploded_df.filter(col("horizon_hours") >= col("_shortest"))
    group_cols = [window.key, "horizon_hours"]
    return merge_totals(in_horizon_df, window, group_cols).select(
        *group_cols, *means_from_totals(window), window.count
    )


def summarize_periods(
    readings_df: DataFrame, owners_df: DataFrame, window: ReadingWindow, period_col: str
) -> DataFrame:
    """Aggregate readings in tumbling windows of ``window.hours`` that start at the anchor.

    Periods are numbered from 1. A reading on a boundary belongs to the later period.
    """
    anchor = col(window.anchor)
    time = col(window.time)
    joined_df = join_owners(readings_df, owners_df, window)
    period_number = (
        floor(elapsed_seconds(anchor, time) / (window.hours * 3600)) + 1
    ).cast("int")
    with_period_df = joined_df.filter(time >= anchor).withColumn(
        period_col, period_number
    )
    return _aggregate_means(with_period_df, window, [window.key, period_col])


def count_filter_outcomes(
    readings_df: DataFrame, owners_df: DataFrame, window: ReadingWindow
) -> DataFrame:
    """Count all readings by item and ``outcome``: ``counted`` or the first exclusion reason."""
    anchor = col(window.anchor)
    time = col(window.time)
    has_value = is_valid_number(col(window.value)).alias("_valued")
    projected_df = readings_df.select(window.key, time, window.item, has_value)
    outcome = (
        when(col(window.key).isNull(), "no_owner")
        .when(col("_owned").isNull(), "unknown_owner")
        .when(time.isNull() | anchor.isNull(), "no_time")
        .when(time < anchor, "before")
        .when(time > col("_end"), "after")
        .when(~col("_valued"), "no_value")
        .otherwise("counted")
    )
    joined_df = salted_lookup_join(
        projected_df, window.key, window.spans(owners_df), how="left"
    )
    grouped = joined_df.groupBy(window.item, outcome.alias("outcome"))
    return grouped.agg(F.count("*").alias("n_readings"))


def aggregate_totals(
    readings_df: DataFrame, window: ReadingWindow, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each concept's sum and count per group. Unlike means, these totals can be merged."""
    agg_exprs = [F.count("*").alias(window.count)]
    for concept in window.concepts:
        value = window.concept_value(concept)
        agg_exprs += [
            F.sum(value).alias(f"{concept}_sum"),
            F.count(value).alias(f"{concept}_n"),
        ]
    return readings_df.groupBy(*group_cols).agg(*agg_exprs)


def merge_totals(
    totals_df: DataFrame, window: ReadingWindow, group_cols: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates from ``aggregate_totals`` into one row per group."""
    return totals_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in total_column_names(window))
    )


def total_column_names(window: ReadingWindow) -> list[str]:
    """Return the names of the aggregate columns produced by ``aggregate_totals``."""
    return [
        window.count,
        *(f"{name}_{suffix}" for name in window.concepts for suffix in ("sum", "n")),
    ]


def means_from_totals(window: ReadingWindow) -> list[Column]:
    """Return each concept's mean, computed from the columns produced by ``aggregate_totals``."""
    return [
        try_divide(f"{name}_sum", f"{name}_n").alias(name) for name in window.concepts
    ]


def _aggregate_means(
    readings_df: DataFrame, window: ReadingWindow, group_cols: Sequence[str]
) -> DataFrame:
    mean_exprs = [
        avg(window.concept_value(name)).alias(name) for name in window.concepts
    ]
    return readings_df.groupBy(*group_cols).agg(
        *mean_exprs, F.count("*").alias(window.count)
    )
