"""Jobs that extract features from the raw hospital tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayspark import clinical
from stayspark.incremental.coverage import get_incremental_batch
from stayspark.incremental.features import FeatureStore
from stayspark.operators.codes import CodeRanges, count_code_ranges
from stayspark.operators.overlaps import summarize_overlapping_windows
from stayspark.operators.readings import (
    ReadingWindow,
    summarize_horizons,
    summarize_items,
    summarize_periods,
    summarize_trends,
    summarize_window,
)
from stayspark.plans.inputs import DEFAULT_CUTOFF
from stayspark.presets import (
    EXPLORATORY_CODE_RANGES,
    LABS_WINDOW,
    REVISED_FEATURES,
    STANDARD_FEATURES,
    VITALS_WINDOW,
    FeatureSet,
)
from stayspark.sources.cache import cached_frame
from stayspark.sources.storage import resolve_output_dir
from stayspark.sources.tables import HospitalTables, read_table, read_tables

_BEDSIDE_WINDOW = replace(VITALS_WINDOW, count="n_readings")


def stay_features(
    spark: SparkSession, tables_dir: str, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Build the feature table of completed stays: length, demographics, diagnoses, day-1 means."""
    return clinical.build_feature_table(
        HospitalTables.read(spark, tables_dir), features
    )


def custom_stay_features(
    spark: SparkSession, tables_dir: str, features: FeatureSet = REVISED_FEATURES
) -> DataFrame:
    """Build the feature table with custom item sets, code ranges and window lengths."""
    return stay_features(spark, tables_dir, features)


def cached_stay_features(
    spark: SparkSession, tables_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Populate the feature cache if needed, then read from it as a restarted run would."""
    path = resolve_output_dir(spark, cache_path, "feature-cache")

    def load_features() -> DataFrame:
        return cached_frame(spark, path, lambda: stay_features(spark, tables_dir))

    load_features()
    return load_features()


def incremental_feature_upsert(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    features: FeatureSet = STANDARD_FEATURES,
) -> DataFrame:
    """Upsert changes into the feature store, first initializing it as of ``cutoff`` if empty."""
    tables = HospitalTables.read(spark, tables_dir)
    store = FeatureStore(
        resolve_output_dir(spark, output_dir, "feature-store"), features
    )
    if store.is_empty():
        store.update(get_incremental_batch(tables, until=cutoff))
    store.update(tables)
    return store.read()


def stay_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return completed stays with their length in hours, without filtering implausible values."""
    stays = clinical.get_completed_stays(read_table(spark, tables_dir, "icustays"))
    return stays.select(
        "subject_id", "hadm_id", "icustay_id", "intime", "outtime", "los_hours"
    )


def demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the patient's age, sex flag and four categorical features for each admission."""
    return clinical.build_demographics(
        *read_tables(spark, tables_dir, "patients", "admissions")
    )


def diagnosis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count known diagnosis codes, diabetes entries and cardiac entries per admission."""
    diagnoses, icd_lookup = read_tables(
        spark, tables_dir, "diagnoses_icd", "d_icd_diagnoses"
    )
    return clinical.summarize_diagnoses(diagnoses, icd_lookup)


def code_range_counts(
    spark: SparkSession, tables_dir: str, ranges: CodeRanges = EXPLORATORY_CODE_RANGES
) -> DataFrame:
    """Count each admission's diagnoses per named code range. Ranges may overlap."""
    diagnoses, icd_lookup = read_tables(
        spark, tables_dir, "diagnoses_icd", "d_icd_diagnoses"
    )
    return count_code_ranges(diagnoses, icd_lookup, "hadm_id", "icd9_code", ranges)


def lab_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute three lab means and the result count over each admission's first 24 hours."""
    return summarize_window(
        *read_tables(spark, tables_dir, "labevents", "admissions"), LABS_WINDOW
    )


def stay_anchored_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lab means over each stay's first 24 hours, so later stays avoid stale values."""
    lab_events, stays = read_tables(spark, tables_dir, "labevents", "icustays")
    window = replace(LABS_WINDOW, anchor="intime")
    return summarize_overlapping_windows(lab_events, stays, window, "icustay_id")


def vitals_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute four vital-sign means and the reading count over each stay's first 24 hours."""
    return summarize_window(*_read_bedside_tables(spark, tables_dir), VITALS_WINDOW)


def vitals_by_horizon(
    spark: SparkSession, tables_dir: str, horizons: Sequence[int] = (6, 12, 24, 48)
) -> DataFrame:
    """Compute vital-sign means for several horizons, to assess how early prediction is viable."""
    return summarize_horizons(
        *_read_bedside_tables(spark, tables_dir), _BEDSIDE_WINDOW, horizons
    )


def vitals_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each vital sign's first-day range, spread and slope, to complement its mean."""
    return summarize_trends(*_read_bedside_tables(spark, tables_dir), _BEDSIDE_WINDOW)


def daily_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute vital-sign means for each day of a stay, so predictions can be refreshed daily."""
    return summarize_periods(
        *_read_bedside_tables(spark, tables_dir), _BEDSIDE_WINDOW, "stay_day"
    )


def first_day_item_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the first-day mean per stay and chart item, as a basis for wider feature sets."""
    return summarize_items(*_read_bedside_tables(spark, tables_dir), _BEDSIDE_WINDOW)


def user_first_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each user's first 24 hours by event type, as a non-clinical use case."""
    events = read_table(spark, tables_dir, "events")
    window = ReadingWindow(
        "user_id", "first_ts", time="ts", item="event_type", value="value"
    )
    users = events.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    return summarize_items(events, users, window, with_anchor=True)


def _read_bedside_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, "chartevents", "icustays")
