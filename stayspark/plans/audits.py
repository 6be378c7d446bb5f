"""Data quality jobs that report what feature extraction drops, aggregates or imputes."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
    year,
)

from stayspark.clinical import get_completed_stays, length_of_stay_hours, add_features
from stayspark.functions.columns import is_valid_number
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES
from stayspark.operators.codes import find_irregular_codes
from stayspark.operators.drift import compute_population_stability_index
from stayspark.operators.profiles import aggregate_to_rows, count_missing
from stayspark.operators.readings import (
    ReadingWindow,
    filter_concept_readings,
    count_filter_outcomes,
)
from stayspark.operators.splits import (
    DEFAULT_SPLIT,
    VAL,
    SplitRules,
    exact_stratified_split,
    fit_label_bins,
    time_split,
)
from stayspark.plans.inputs import DEFAULT_CUTOFF, KEY_COL, LABEL_COL, usable_saved_rows
from stayspark.presets import FEATURES, LABS_WINDOW, VITALS_WINDOW
from stayspark.sources.tables import HospitalTables, read_table, read_tables


def source_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and register the seven source tables, and count rows and missing values per column."""
    tables = HospitalTables.read(spark, tables_dir)
    tables.register()

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        n_rows = count("*")
        agg_exprs = {
            name: {"n_rows": n_rows, "n_missing": count_missing(df, name)}
            for name in df.columns
        }
        counts_df = aggregate_to_rows(df, "column_name", agg_exprs)
        return counts_df.select(lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        (profile_table(*named_table) for named_table in tables.by_name().items()),
    )


def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stays and patients by care unit and outcome: ``kept`` or the exclusion reason."""
    los_hours = length_of_stay_hours()
    outcome = (
        when(col("outtime").isNull(), "open")
        .when(col("intime").isNull(), "no_start")
        .when(los_hours <= 0, "not_positive")
        .when(los_hours > DEFAULT_CLEANING_RULES.max_label, "over_cap")
        .otherwise("kept")
    )
    stays_df = read_table(spark, tables_dir, "icustays")
    return stays_df.groupBy("first_careunit", outcome.alias("outcome")).agg(
        count("*").alias("n_stays"), count_distinct("subject_id").alias("n_patients")
    )


def split_overlap(
    spark: SparkSession, tables_dir: str, rules: SplitRules = DEFAULT_SPLIT
) -> DataFrame:
    """Count validation stays that share a patient or an admission with a training stay.

    The default split is by stay, not by patient, so this leakage makes validation loss optimistic.
    """
    stays_df = DEFAULT_CLEANING_RULES.keep(
        get_completed_stays(read_table(spark, tables_dir, "icustays"))
    )
    is_val = (
        exact_stratified_split(
            stays_df, KEY_COL, rules, fit_label_bins(stays_df, LABEL_COL, rules.strata)
        )
        == VAL
    )
    ids_df = stays_df.withColumn("validates", is_val).unpivot(
        "validates", ["subject_id", "hadm_id"], "shared_column", "id"
    )
    split_membership_df = ids_df.groupBy("shared_column", "id").agg(
        count_if("validates").alias("n_val"), (~bool_and("validates")).alias("trains")
    )
    n_shared = when(col("trains") & isnotnull("id"), col("n_val")).otherwise(0)
    return split_membership_df.groupBy("shared_column").agg(
        F.sum("n_val").alias("n_val"), F.sum(n_shared).alias("n_val_shared")
    )


def reading_window_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each item's readings included in the first-day summary, and those excluded by reason."""
    labevents_df, admissions_df, chartevents_df, stays_df = read_tables(
        spark, tables_dir, "labevents", "admissions", "chartevents", "icustays"
    )
    outcomes_by_table = {
        "labevents": count_filter_outcomes(labevents_df, admissions_df, LABS_WINDOW),
        "chartevents": count_filter_outcomes(chartevents_df, stays_df, VITALS_WINDOW),
    }
    tagged_dfs = (
        df.select(lit(name).alias("source_table"), "*")
        for name, df in outcomes_by_table.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the diagnosis codes that the dictionary join drops or duplicates."""
    diagnoses_df, dictionary_df = read_tables(
        spark, tables_dir, "diagnoses_icd", "d_icd_diagnoses"
    )
    irregular_df = find_irregular_codes(
        diagnoses_df, dictionary_df, "hadm_id", "icd9_code"
    )
    return irregular_df.withColumnRenamed("n_keys", "n_admissions")


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often each feature is missing and would be imputed, by care unit and year."""
    tables = HospitalTables.read(spark, tables_dir)
    stays_df = add_features(
        DEFAULT_CLEANING_RULES.keep(get_completed_stays(tables.icustays)), tables
    )
    n_stays = count("*")
    agg_exprs = {
        name: {"n_stays": n_stays, "n_missing": n_stays - count(name)}
        for name in FEATURES
    }
    with_year_df = stays_df.withColumn("entry_year", year("intime"))
    return aggregate_to_rows(
        with_year_df, "feature_name", agg_exprs, by=["first_careunit", "entry_year"]
    )


def concept_item_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each concept's readings by item and unit to detect mixed units and wrong item IDs."""

    def profile_items(readings_df: DataFrame, window: ReadingWindow) -> DataFrame:
        valid_df = filter_concept_readings(readings_df, window).filter(
            is_valid_number(col("valuenum"))
        )
        item_stats_df = valid_df.groupBy("itemid", "valueuom").agg(
            count("*").alias("n_readings"),
            F.min("valuenum").alias("min_value"),
            avg("valuenum").alias("avg_value"),
            F.max("valuenum").alias("max_value"),
        )
        concept_names = (
            when(col("itemid").isin(*item_ids), name)
            for name, item_ids in window.concepts.items()
        )
        return item_stats_df.select(coalesce(*concept_names).alias("feature_name"), "*")

    labevents_df, chartevents_df = read_tables(
        spark, tables_dir, "labevents", "chartevents"
    )
    return profile_items(labevents_df, LABS_WINDOW).unionByName(
        profile_items(chartevents_df, VITALS_WINDOW)
    )


def feature_drift(
    spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure each saved feature's drift in stays from ``cutoff`` on, to decide when to retrain.

    A population stability index (PSI) above 0.25 is commonly considered significant drift.
    """
    valid_df = usable_saved_rows(spark, tables_dir)
    feature_cols = list(filter(DEFAULT_CLEANING_RULES.is_feature, valid_df.columns))
    numeric_cols = [
        name
        for name in DEFAULT_CLEANING_RULES.columns(valid_df, "numeric")
        if name in feature_cols
    ]
    non_numeric_cols = [name for name in feature_cols if name not in numeric_cols]
    return compute_population_stability_index(
        valid_df, time_split("intime", cutoff) == VAL, numeric_cols, non_numeric_cols
    )
