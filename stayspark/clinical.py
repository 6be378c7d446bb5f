"""DataFrame transformations that build the feature table from the hospital source tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stayspark.functions.columns import indicator
from stayspark.functions.times import elapsed_hours, year_difference
from stayspark.operators.codes import CodeRanges, summarize_codes
from stayspark.operators.joins import salted_lookup_join, prefilter_by_keys
from stayspark.operators.readings import filter_concept_readings, summarize_window
from stayspark.operators.sizing import fits_broadcast
from stayspark.presets import (
    CATEGORICAL_FEATURES,
    CONDITION_RANGES,
    DEMOGRAPHIC_FEATURES,
    STANDARD_FEATURES,
    FeatureSet,
)
from stayspark.session import run_in_parallel
from stayspark.sources.storage import materialize
from stayspark.sources.tables import HospitalTables


def length_of_stay_hours() -> Column:
    """Return the length of stay in hours, rounded to two decimals."""
    return elapsed_hours(col("intime"), col("outtime"))


def get_completed_stays(icustays: DataFrame) -> DataFrame:
    """Filter to completed stays and add ``los_hours``."""
    return icustays.filter(col("outtime").isNotNull()).withColumn(
        "los_hours", length_of_stay_hours()
    )


def build_demographics(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return age, sex flag and categorical features for each admission with a matching patient."""
    patient_attrs = patients.select("subject_id", "gender", "dob")
    admission_attrs = admissions.select(
        "subject_id", "hadm_id", "admittime", *CATEGORICAL_FEATURES
    )
    return salted_lookup_join(admission_attrs, "subject_id", patient_attrs).select(
        "subject_id",
        "hadm_id",
        year_difference(col("dob"), col("admittime")).alias("age"),
        indicator(col("gender") == "M").alias("is_male"),
        *CATEGORICAL_FEATURES,
    )


def build_demographics_for_stays(
    stays: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Run ``build_demographics`` on inputs prefiltered by ``stays``; extra admissions may remain."""
    return build_demographics(
        prefilter_by_keys(patients, "subject_id", stays),
        prefilter_by_keys(admissions, "hadm_id", stays),
    )


def summarize_diagnoses(
    diagnoses: DataFrame, code_lookup: DataFrame, ranges: CodeRanges = CONDITION_RANGES
) -> DataFrame:
    """Count each admission's distinct known codes and its rows per condition (not 0/1 flags)."""
    return summarize_codes(
        diagnoses, code_lookup, "hadm_id", "icd9_code", ranges, "num_diagnoses"
    )


def join_admission_features(
    stays: DataFrame, demographics: DataFrame, *summaries: DataFrame
) -> DataFrame:
    """Left join demographics and each admission-level summary to ``stays`` on ``hadm_id``.

    Demographics are set to null unless the admission's ``subject_id`` matches the stay's. This is
    checked after the join so that all joins share one join key and the stays are shuffled once.
    """
    demographics = demographics.withColumnRenamed("subject_id", "_admitted")
    joined = salted_lookup_join(stays, "hadm_id", demographics, *summaries, how="left")
    is_same_patient = col("subject_id") == col("_admitted")
    masked_cols = {
        name: when(is_same_patient, col(name)) for name in DEMOGRAPHIC_FEATURES
    }
    return joined.withColumns(masked_cols).drop("_admitted")


def join_features(
    stays: DataFrame,
    demographics: DataFrame,
    diagnoses: DataFrame,
    labs: DataFrame,
    vitals: DataFrame,
    features: FeatureSet,
) -> DataFrame:
    """Join the feature columns to ``stays``. Each summary must have one row per join key."""
    joined = join_admission_features(stays, demographics, diagnoses, labs)
    return joined.join(vitals, "icustay_id", "left").select(
        *stays.columns, *features.names
    )


def add_features(
    stays: DataFrame, tables: HospitalTables, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Add the feature columns to any rows of ``icustays``, whether open or completed."""
    lab_readings = filter_concept_readings(tables.labevents, features.labs)
    vital_readings = filter_concept_readings(tables.chartevents, features.vitals)
    diagnosis_tables = tables.diagnoses_icd, tables.d_icd_diagnoses
    # On large tables each summary starts with hot key detection, so build the plans in parallel.
    summaries = run_in_parallel(
        stays.sparkSession,
        [
            lambda: build_demographics(tables.patients, tables.admissions),
            lambda: summarize_diagnoses(*diagnosis_tables, features.conditions),
            lambda: summarize_window(lab_readings, tables.admissions, features.labs),
            lambda: summarize_window(vital_readings, stays, features.vitals),
        ],
    )
    return join_features(stays, *summaries, features)


def add_features_for_subset(stays: DataFrame, tables: HospitalTables) -> DataFrame:
    """Run ``add_features`` on a small subset of stays, prefiltering the source tables by key."""
    if not fits_broadcast(stays):
        # Spark cannot estimate filter selectivity, so materialize to get accurate size statistics.
        stays = materialize(stays)
    filtered_tables = replace(
        tables,
        patients=prefilter_by_keys(tables.patients, "subject_id", stays),
        admissions=prefilter_by_keys(tables.admissions, "hadm_id", stays),
        diagnoses_icd=prefilter_by_keys(tables.diagnoses_icd, "hadm_id", stays),
        labevents=prefilter_by_keys(tables.labevents, "hadm_id", stays),
        chartevents=prefilter_by_keys(tables.chartevents, "icustay_id", stays),
    )
    return add_features(stays, filtered_tables)


def build_feature_table(
    tables: HospitalTables, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Return one uncleaned row per completed stay: three IDs, ``los_hours`` and the features."""
    stays = add_features(get_completed_stays(tables.icustays), tables, features)
    return stays.select(*features.table_columns)
