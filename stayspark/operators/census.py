"""Midnight census: the number of episodes active at each midnight."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
)

from stayspark.functions.times import MICROSECONDS_PER_HOUR

_MICROSECONDS_PER_DAY = 24 * MICROSECONDS_PER_HOUR


def compute_midnight_census(
    episodes: DataFrame, group_col: str, start: Column, ends: Mapping[str, Column]
) -> DataFrame:
    """Count active episodes per ``group_col`` and ``census_date``, with one count per entry in ``ends``.

    Times are microseconds since the Unix epoch. An episode is active at a midnight if
    start <= midnight < end; with a null end it is never active. Midnights with no active episodes
    are omitted, and null is treated as its own group.

    Episodes are pre-aggregated into daily arrivals and departures before the shuffle, so neither
    long episodes nor a skewed group adds work.
    """

    def build_event(time: Column, delta: int, count_cols: Collection[str]) -> Column:
        deltas = (lit(delta if name in count_cols else 0).alias(name) for name in ends)
        return struct(_ceil_to_epoch_day(time).alias("_day"), *deltas)

    departures = (
        build_event(greatest(start, end), -1, [name]) for name, end in ends.items()
    )
    events = episodes.select(
        group_col, inline(array(build_event(start, 1, ends), *departures))
    )
    daily_deltas = events.groupBy(group_col, "_day").agg(
        *(F.sum(name).alias(name) for name in ends)
    )

    day_window = Window.partitionBy(group_col).orderBy("_day")
    running_totals = {name: F.sum(name).over(day_window) for name in ends}
    intervals = daily_deltas.withColumns(
        running_totals | {"_next": lead("_day").over(day_window)}
    )
    active_intervals = intervals.filter(sum(map(col, ends)) > 0)
    daily_counts = active_intervals.withColumn(
        "_day", explode(sequence("_day", col("_next") - 1))
    )
    return daily_counts.select(
        group_col, date_from_unix_date("_day").alias("census_date"), *ends
    )


def _ceil_to_epoch_day(time: Column) -> Column:
    """Return the first midnight at or after ``time``, in days since the Unix epoch."""
    return call_function(
        "div",
        time + pmod(-time, lit(_MICROSECONDS_PER_DAY)),
        lit(_MICROSECONDS_PER_DAY),
    )
