"""Tracks which input a saved table has processed so that the next update can detect new data."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    try_sum,
    when,
)

from stayspark.functions.times import timestamp_ntz_literal
from stayspark.sources.schemas import SCHEMAS
from stayspark.sources.tables import HospitalTables

EVENT_TABLES = ("labevents", "chartevents")
# Tables that describe a stay but have no timestamp column for identifying new rows.
REFERENCE_TABLES = ("patients", "admissions", "d_icd_diagnoses", "diagnoses_icd")


@dataclass(frozen=True)
class Coverage:
    """Per-table checksums and an exclusive ``storetime`` high-water mark (``horizon``)."""

    horizon: datetime
    checksums: Mapping[str, str]

    def to_json(self) -> str:
        return json.dumps(
            {"horizon": self.horizon.isoformat(), **self.checksums}, indent=2
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> "Coverage":
        payload = json.loads(text)
        return cls(datetime.fromisoformat(payload.pop("horizon")), payload)

    def differs(self, other: "Coverage", table_names: tuple[str, ...]) -> bool:
        return any(
            self.checksums.get(name) != other.checksums.get(name)
            for name in table_names
        )


EMPTY_COVERAGE = Coverage(datetime.min, {})


def measure(tables: HospitalTables, cutoff: datetime) -> tuple[Coverage, Coverage]:
    """Return the current coverage and the coverage with only the readings stored before ``cutoff``.

    Scans the columns used by the features once and shuffles only partial aggregates.
    """

    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        is_event_table = name in EVENT_TABLES
        return df.select(
            lit(name).alias("table"),
            F.hash(*SCHEMAS[name].required).alias("hash"),
            (F.col("storetime") if is_event_table else lit(None))
            .cast("timestamp_ntz")
            .alias("at"),
            (
                _is_null_or_before("storetime", cutoff) if is_event_table else lit(True)
            ).alias("is_early"),
        )

    row_hashes = reduce(
        lambda a, b: a.union(b),
        (hash_rows(*table) for table in tables.by_name().items()),
    )
    pre_cutoff_hash = when(F.col("is_early"), F.col("hash"))
    checksums = (
        concat_ws(":", count(col), try_sum(col)) for col in ("hash", pre_cutoff_hash)
    )
    table_stats = row_hashes.groupBy("table").agg(F.max("at"), *checksums).collect()
    high_water_marks = (
        latest + timedelta(microseconds=1) for _, latest, _, _ in table_stats if latest
    )
    return (
        Coverage(
            max(high_water_marks, default=datetime.min),
            {name: checksum for name, _, checksum, _ in table_stats},
        ),
        Coverage(
            cutoff,
            {name: checksum for name, _, _, checksum in table_stats if checksum != "0"},
        ),
    )


def get_incremental_batch(
    tables: HospitalTables, since: datetime | None = None, until: datetime | None = None
) -> HospitalTables:
    """Filter to the stays completed and the readings stored in the range ``[since, until)``.

    Readings with a null ``storetime`` are treated as the oldest. The other tables are not filtered.
    """

    def filter_time_range(df: DataFrame, time_col: str) -> DataFrame:
        if since is not None:
            df = df.filter(F.col(time_col) >= timestamp_ntz_literal(since))
        return df if until is None else df.filter(_is_null_or_before(time_col, until))

    return replace(
        tables,
        icustays=filter_time_range(
            tables.icustays.filter(isnotnull("outtime")), "outtime"
        ),
        labevents=filter_time_range(tables.labevents, "storetime"),
        chartevents=filter_time_range(tables.chartevents, "storetime"),
    )


def _is_null_or_before(time_col: str, cutoff: datetime) -> Column:
    return isnull(time_col) | (F.col(time_col) < timestamp_ntz_literal(cutoff))
