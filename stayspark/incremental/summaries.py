"""Windowed summaries that are updated incrementally from batches of readings.

State tables are filtered to a batch's keys at scan time, so the data read, shuffled and written
scales with the batch size rather than the state size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from stayspark.operators.joins import salted_lookup_join, prefilter_by_keys
from stayspark.operators.readings import (
    ReadingWindow,
    aggregate_totals,
    join_owners,
    means_from_totals,
    merge_totals,
    get_readings_in_window,
)
from stayspark.operators.sizing import estimate_size_bytes, fits_broadcast
from stayspark.sources.storage import SharedPath, held
from stayspark.sources.versioned import VersionedTable


class IncrementalSummary:
    """A persisted table with one row per owner, holding its means and running totals."""

    def __init__(self, path: SharedPath, window: ReadingWindow):
        self._window = window
        self._table = VersionedTable(path / "summary", key=[window.key])

    def add(
        self,
        batch_id: int,
        readings: DataFrame,
        owners: DataFrame,
        overwrite: bool = False,
    ) -> DataFrame:
        """Merge a batch idempotently and return the changed summaries.

        With ``overwrite``, the batch replaces all previous batches.
        """
        window = self._window
        with self._owners_of(readings, owners) as batch_owners:
            in_window = get_readings_in_window(readings, batch_owners, window)
            return self._fold_in(
                batch_id, aggregate_totals(in_window, window, [window.key]), overwrite
            )

    def last_batch(self) -> int:
        """Return the ID of the latest fully or partially committed batch, or -1 if none exists."""
        return self._table.last_version()

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the summaries of all owners, or of at least those in ``wanted`` if given."""
        return self._summaries(self._table.read(wanted))

    @contextmanager
    def _owners_of(self, readings: DataFrame, owners: DataFrame) -> Iterator[DataFrame]:
        """Yield the owners, prefiltered by key if too big to broadcast and larger than the batch."""
        key = self._window.key
        owners = owners.select(key, self._window.anchor)
        if fits_broadcast(owners) or estimate_size_bytes(owners) <= estimate_size_bytes(
            readings
        ):
            yield owners
        else:
            with held(readings.select(key).distinct()) as keys:
                yield prefilter_by_keys(owners, key, keys)

    def _fold_in(self, batch_id: int, delta: DataFrame, overwrite: bool) -> DataFrame:
        if batch_id == 0 or overwrite:
            return self._commit(batch_id, delta, overwrite)
        window, key = self._window, self._window.key
        with held(delta):
            stored = self._table.read_before(batch_id, wanted=delta)
            previous = stored.join(delta, key, "semi").select(delta.columns)
            return self._commit(
                batch_id, merge_totals(previous.unionByName(delta), window, [key])
            )

    def _commit(
        self, batch_id: int, totals: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        df = totals.select("*", *means_from_totals(self._window))
        return self._summaries(self._table.commit(batch_id, df, anew=overwrite))

    def _summaries(self, df: DataFrame) -> DataFrame:
        return df.select(self._window.key, *self._window.concepts, self._window.count)


class LateArrivingOwnerSummary(IncrementalSummary):
    """An incremental summary whose owners also arrive in batches and may be updated later.

    Readings that arrive before their owner are buffered in a separate table, aggregated by
    timestamp.
    """

    def __init__(self, path: SharedPath, window: ReadingWindow):
        super().__init__(path, window)
        self.owners = VersionedTable(path / "owners", key=[window.key])
        self._waiting = VersionedTable(path / "waiting", found_by=window.key)

    def last_batch(self) -> int:
        return self.owners.last_version()

    def admit(
        self, batch_id: int, owners: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        """Upsert new or changed owners and return them with an ``is_new`` flag.

        Owners are deduplicated within a batch by keeping the greatest row, with nulls sorting first.
        An owner's anchor must not change, because its readings have already been aggregated.
        """
        if batch_id <= self.last_batch():
            return self.owners.committed(batch_id)
        key = self._window.key
        anchor = self._window.anchor
        deduped = (
            owners.dropna(subset=key).groupBy(key).agg(F.max(struct("*")).alias("row"))
        )
        existing = (
            None if overwrite else self.owners.read_before(batch_id, wanted=owners)
        )
        if existing is None:
            new_owners = deduped.select("row.*", lit(True).alias("is_new"))
            return self.owners.commit(batch_id, new_owners, anew=overwrite)
        joined = deduped.join(
            existing.select(key, struct(*owners.columns).alias("was")), key, "left"
        )
        changed = joined.filter(~col("row").eqNullSafe(col("was")))
        anchor_error = raise_error(
            format_string(f"The {anchor} of {key} %s has changed", key)
        )
        same_anchor = col("row")[anchor].eqNullSafe(col("was")[anchor])
        is_new = (
            when(isnull("was"), True).when(same_anchor, False).otherwise(anchor_error)
        )
        return self.owners.commit(
            batch_id, changed.select("row.*", is_new.alias("is_new"))
        )

    def add(
        self,
        batch_id: int,
        readings: DataFrame,
        owners: DataFrame,
        overwrite: bool = False,
    ) -> DataFrame:
        """Merge a batch of readings and owners, and return the changed summaries."""
        window = self._window
        key = self._window.key
        time_col = self._window.time
        new_owners = self.admit(batch_id, owners, overwrite).filter("is_new")
        all_owners = self.owners.read()

        def filter_unmatched(totals: DataFrame) -> DataFrame:
            return salted_lookup_join(
                totals, key, self.owners.read(totals).select(key), how="anti"
            )

        with (
            self._owners_of(readings, all_owners) as batch_owners,
            held(self._totals(readings, batch_owners)) as totals,
        ):
            self._waiting.commit(
                batch_id,
                totals.filter(isnotnull(time_col)),
                filter_unmatched,
                overwrite,
            )
            delta = totals.filter(isnull(time_col)).drop(time_col)
            pending = (
                None
                if overwrite
                else self._waiting.read_before(batch_id, wanted=new_owners)
            )
            if pending is not None:
                matched = salted_lookup_join(
                    pending, key, window.spans(new_owners)
                ).filter(window.holds())
                delta = merge_totals(
                    delta.union(matched.select(delta.columns)), window, [key]
                )
            return self._fold_in(batch_id, delta, overwrite)

    def _totals(self, readings: DataFrame, owners: DataFrame) -> DataFrame:
        """Aggregate totals in one pass: by owner, and also by timestamp for unmatched readings."""
        window = self._window
        is_unmatched = col("_owned").isNull()
        joined = join_owners(readings, owners, window, how="left").filter(
            is_unmatched | window.holds()
        )
        keyed = joined.withColumn(window.time, when(is_unmatched, col(window.time)))
        return aggregate_totals(keyed, window, [window.key, window.time])
