"""Atomic, idempotent upserts and appends on plain Parquet directories."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from stayspark.operators.joins import salted_lookup_join, make_key_prefilter
from stayspark.sources.storage import OwnPath, SharedPath, is_complete, write_table

CHANGES, MERGED = "changes", "merged"
VERSION_COLUMN = "_version"
# Scans of sorted files skip pages with no matching key, so small pages improve data skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _Segment(NamedTuple):
    """A directory that covers commits ``first`` through ``version``, inclusive."""

    first: int
    version: int
    path: SharedPath


class VersionedTable:
    """A table stored as one Parquet directory (segment) per numbered commit.

    With a ``key``, which must never be null, a commit is an upsert that replaces all earlier rows
    for its keys; without one it appends. Set ``unique=False`` if a key can have multiple rows.
    Commits are atomic, because a segment is visible only once Spark has written its success marker.
    They are also idempotent: committing an existing version is a no-op, so replays are safe.

    Files are sorted by ``found_by``, or by the key if it is unset, which enables data skipping on
    that column. A commit writes only its own rows. When the latest ``fan_in`` segments span roughly
    equal numbers of commits they are compacted into one, so both the segment count and the write
    amplification are logarithmic in the number of commits. Compaction deletes only this writer's
    segments that an earlier compaction superseded, which gives active readers time to finish.
    Segments from earlier processes are never modified or deleted. Concurrent writers are not
    supported.
    """

    fan_in = 8

    def __init__(
        self,
        path: SharedPath,
        key: Sequence[str] = (),
        unique: bool = True,
        found_by: str | None = None,
    ):
        self.path = path
        self.key = list(key)
        self.unique = unique
        self._order = [found_by] if found_by else self.key
        self._schema = None
        self._written: list[OwnPath] = []

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((segment.version for segment in self._live_parts()), default=-1)

    def commit(
        self,
        version: int,
        df: DataFrame,
        retain: Callable[[DataFrame], DataFrame] = lambda df: df,
        anew: bool = False,
    ) -> DataFrame:
        """Commit ``df`` as ``version`` unless it already exists, and return that commit's rows.

        ``retain`` can filter out obsolete appended rows during compaction. If ``anew`` is set, the
        commit overwrites the whole table.
        """
        segments = self._live_parts()
        if segments and version <= segments[-1].version:
            return self.committed(version)
        committed_df = self._write(0 if anew else version, version, CHANGES, df)
        if len(to_compact := self._due_for_merging()) > 1:
            self._remove_own_folders(keep=[*segments, *to_compact])
            merged_df = retain(self._merge(to_compact))
            ranged_df = merged_df.repartitionByRange(
                *self._order, xxhash64(*merged_df.columns)
            )
            self._write(to_compact[0].first, version, MERGED, ranged_df)
        return committed_df

    def committed(self, version: int) -> DataFrame:
        """Return the rows written by commit ``version``."""
        commit_dirs = list(
            filter(is_complete, self.path.glob(f"{version:012d}-{CHANGES}-*"))
        )
        if not commit_dirs:
            raise ValueError(f"{self.path} is already past version {version}")
        return self._scan([_Segment(version, version, commit_dirs[-1])]).drop(
            VERSION_COLUMN
        )

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the latest snapshot of the table.

        ``wanted`` is a best-effort key filter: non-matching rows may be skipped during the scan.
        """
        segments = self._live_parts()
        if not segments:
            raise ValueError(f"Nothing has been committed to {self.path}")
        return self._merge(segments, wanted)

    def read_before(
        self, version: int, wanted: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the snapshot just before commit ``version``, or None if no commit precedes it."""
        segments = self._live_parts(before=version)
        return self._merge(segments, wanted) if segments else None

    def _merge(
        self, segments: list[_Segment], wanted: DataFrame | None = None
    ) -> DataFrame:
        prefilter = (
            (lambda df: df)
            if wanted is None
            else make_key_prefilter(self._order[0], wanted)
        )
        if len(segments) == 1 or not self.key:
            return prefilter(self._scan(segments)).drop(VERSION_COLUMN)
        join_key = col(self.key[0]) if len(self.key) == 1 else struct(*self.key)
        scans = (
            prefilter(self._scan(subset)) for subset in (segments[:1], segments[1:])
        )
        base, changes = (df.withColumn("_key", join_key) for df in scans)
        latest_versions = changes.groupBy("_key").agg(
            F.max(VERSION_COLUMN).alias("_newest")
        )

        def join_latest(df: DataFrame, how: str) -> DataFrame:
            if self.unique:
                return df.join(latest_versions, "_key", how)
            return salted_lookup_join(df, "_key", latest_versions, how=how)

        if len(segments) > 2:
            changes = join_latest(changes, "inner").filter(
                col(VERSION_COLUMN) == col("_newest")
            )
        columns = [name for name in self._schema.names if name != VERSION_COLUMN]
        return (
            join_latest(base, "anti")
            .select(columns)
            .unionByName(changes.select(columns))
        )

    def _live_parts(self, before: int | None = None) -> list[_Segment]:
        """Return the complete segments that have not been superseded, oldest first."""
        segments = []
        for segment_dir in reversed(self.path.glob("[0-9]*-*-*-*")):
            version, _, first_version, _ = segment_dir.name.split("-")
            if (before is None or int(version) < before) and is_complete(segment_dir):
                before = int(first_version)
                segments.append(_Segment(before, int(version), segment_dir))
        return segments[::-1]

    def _due_for_merging(self) -> list[_Segment]:
        """Return the latest segments spanning at least ``fan_in`` times their oldest's commits."""
        segments = self._live_parts()
        next_version = segments[-1].version + 1
        for index, segment in enumerate(segments):
            if next_version - segment.first >= self.fan_in * (
                segment.version + 1 - segment.first
            ):
                return segments[index:]
        return []

    def _write(
        self, first_version: int, version: int, kind: str, df: DataFrame
    ) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        versioned_df = sorted_df.withColumn(VERSION_COLUMN, lit(version).cast("long"))
        self._schema = versioned_df.schema
        segment_dir = self.path.new_child(f"{version:012d}-{kind}-{first_version}")
        self._written.append(segment_dir)
        return write_table(versioned_df, segment_dir, _SMALL_PAGE_OPTIONS).drop(
            VERSION_COLUMN
        )

    def _remove_own_folders(self, keep: list[_Segment]) -> None:
        retained_names = {segment.path.name for segment in keep}
        for path in self._written:
            if path.name not in retained_names:
                path.remove()
        self._written = [path for path in self._written if path.name in retained_names]

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        spark = self.path.spark
        paths = [str(segment.path) for segment in segments]
        if self._schema is None:
            self._schema = spark.read.parquet(paths[0]).schema
        return spark.read.schema(self._schema).parquet(*paths)
