"""Exploratory jobs that relate length of stay to categories, diagnoses and numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from stayspark.clinical import (
    get_completed_stays,
    build_demographics,
    join_admission_features,
)
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES
from stayspark.operators.codes import get_known_codes
from stayspark.operators.memberships import describe_by_tag
from stayspark.operators.profiles import (
    aggregate_to_rows,
    pearson_correlation,
    stack_categories,
)
from stayspark.operators.quantiles import describe_groups
from stayspark.plans.inputs import LABEL_COL, build_valid_stay_features
from stayspark.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from stayspark.sources.tables import read_tables

# Valid lengths of stay go up to 720 hours in steps of 0.01: 72,000 values, or 288 bins of 250.
BIN_WIDTH_HOURS = 2.5
_LOS_COLUMN_RENAMES = {
    "n_rows": "n_stays",
    "mean": "mean_hours",
    "median": "median_hours",
}


def stay_length_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean and median stay by ethnicity, admission type, insurance and marital status."""
    icustays, patients, admissions = read_tables(
        spark, tables_dir, "icustays", "patients", "admissions"
    )
    stays = join_admission_features(
        _get_valid_stays(icustays), build_demographics(patients, admissions)
    )
    stacked_df = stack_categories(stays, CATEGORICAL_FEATURES, LABEL_COL)
    stats_df = describe_groups(stacked_df, ["source_column", "category"], LABEL_COL)
    return stats_df.withColumnsRenamed(_LOS_COLUMN_RENAMES)


def stay_length_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean and median stay per known diagnosis code, to find candidate feature ranges."""
    icustays, diagnoses, icd_lookup = read_tables(
        spark, tables_dir, "icustays", "diagnoses_icd", "d_icd_diagnoses"
    )
    stays = _get_valid_stays(icustays).toDF("member", "group", "value")
    codes = get_known_codes(diagnoses, icd_lookup, "hadm_id", "icd9_code").toDF(
        "group", "tag"
    )
    column_renames = {
        "tag": "icd9_code",
        "n_members": "n_patients",
        **_LOS_COLUMN_RENAMES,
    }
    return describe_by_tag(stays, codes, BIN_WIDTH_HOURS).withColumnsRenamed(
        column_renames
    )


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with length of stay, before imputation."""
    agg_exprs = {
        name: {
            "n_stays": count(name),
            "mean_value": avg(name),
            "correlation": pearson_correlation(col(name), col(LABEL_COL)),
        }
        for name in NUMERIC_FEATURES
    }
    return aggregate_to_rows(
        build_valid_stay_features(spark, tables_dir), "feature_name", agg_exprs
    )


def _get_valid_stays(icustays: DataFrame) -> DataFrame:
    return DEFAULT_CLEANING_RULES.keep(get_completed_stays(icustays)).select(
        "subject_id", "hadm_id", LABEL_COL
    )
