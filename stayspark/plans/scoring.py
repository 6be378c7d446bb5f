"""Jobs for batch scoring and evaluation of saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnull, least, lit

from stayspark import clinical
from stayspark.functions.columns import as_number, fill_unknown
from stayspark.functions.times import MICROSECONDS_PER_HOUR, to_epoch_micros
from stayspark.learning.evaluation import (
    compare_models,
    summarize_errors_by_group,
    compute_prediction_interval,
    predict_with_models,
    compute_ablation_importance,
    get_worst_predictions,
)
from stayspark.learning.model import Model, map_model_batches
from stayspark.operators.census import compute_midnight_census
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES
from stayspark.operators.joins import salted_lookup_join
from stayspark.operators.profiles import stack_categories
from stayspark.operators.readings import filter_concept_readings, summarize_periods
from stayspark.operators.sizing import repartition_if_small
from stayspark.operators.splits import VAL, fit_label_bins, time_split
from stayspark.plans.inputs import (
    DEFAULT_CUTOFF,
    KEY_COL,
    LABEL_COL,
    PREDICTION_COL,
    SAVED_FRAME_NAME,
    STANDARD_FRAME_NAME,
    read_saved_frame,
    load_saved_model,
    saved_models,
    usable_saved_rows,
)
from stayspark.presets import CATEGORICAL_FEATURES, FEATURES, VITALS_WINDOW
from stayspark.sources.storage import materialize
from stayspark.sources.tables import HospitalTables, read_tables


def score_stays(
    spark: SparkSession, tables_dir: str, model_name: str = "stay_deep"
) -> DataFrame:
    """Predict the length of every completed stay from the raw tables."""
    model = load_saved_model(spark, tables_dir, model_name)
    stays = _build_scoring_features(spark, tables_dir)
    return stays.select(
        KEY_COL, LABEL_COL, model.prediction(stays).alias(PREDICTION_COL)
    )


def score_open_stays(
    spark: SparkSession, tables_dir: str, model_name: str = "stay_deep"
) -> DataFrame:
    """Predict the total length of each open stay and count its missing features."""
    model = load_saved_model(spark, tables_dir, model_name)
    tables = HospitalTables.read(spark, tables_dir)
    stays = clinical.add_features_for_subset(
        tables.icustays.filter(col("outtime").isNull()), tables
    )
    n_missing = sum(isnull(name).cast("int") for name in FEATURES).alias("n_missing")
    prediction = model.prediction(stays).alias(PREDICTION_COL)
    return stays.select(KEY_COL, "intime", "first_careunit", n_missing, prediction)


def daily_predictions(
    spark: SparkSession, tables_dir: str, model_name: str = "stay_bedside"
) -> DataFrame:
    """Predict total length of stay for each day with vital signs, using that day's readings."""
    model = load_saved_model(spark, tables_dir, model_name)
    readings, icustays, patients, admissions = read_tables(
        spark, tables_dir, "chartevents", "icustays", "patients", "admissions"
    )
    daily_df = summarize_periods(
        filter_concept_readings(readings, VITALS_WINDOW),
        icustays,
        VITALS_WINDOW,
        "stay_day",
    )
    stay_keys = icustays.select(KEY_COL, "subject_id", "hadm_id")
    demographics_df = clinical.join_admission_features(
        stay_keys, clinical.build_demographics(patients, admissions)
    )
    features_df = salted_lookup_join(
        daily_df, KEY_COL, demographics_df, source=readings
    )
    n_vitals = col(VITALS_WINDOW.count).alias("n_vitals")
    return features_df.select(
        KEY_COL,
        "stay_day",
        n_vitals,
        model.prediction(features_df).alias(PREDICTION_COL),
    )


def bed_census(
    spark: SparkSession, tables_dir: str, model_name: str = "stay_deep"
) -> DataFrame:
    """Compute actual and predicted bed occupancy per care unit at each midnight.

    A stay counts toward predicted occupancy from ``intime`` until its predicted length has elapsed.
    The census covers stays with both ``intime`` and ``outtime`` and ends at their last ``outtime``.
    """
    model = load_saved_model(spark, tables_dir, model_name)
    tables = HospitalTables.read(spark, tables_dir)
    completed_stays = tables.icustays.dropna(subset=["intime", "outtime"])
    stays = repartition_if_small(
        clinical.add_features(completed_stays, tables), KEY_COL, source=completed_stays
    )
    start_us, end_us = (
        to_epoch_micros(col(time_col)) for time_col in ("intime", "outtime")
    )
    census_end = (completed_stays.agg(F.max(end_us)).first()[0] or 0) + 1

    duration_us = greatest(
        as_number(col(PREDICTION_COL)) * MICROSECONDS_PER_HOUR, lit(0)
    )
    end_exprs = {
        "n_present": end_us,
        "n_expected": start_us + ceil(least(duration_us, census_end - start_us)),
    }
    predictions_df = stays.withColumn(PREDICTION_COL, model.prediction(stays))
    return compute_midnight_census(
        predictions_df, "first_careunit", start_us, end_exprs
    )


def score_saved_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of the saved frame with every model trained for it."""
    df = repartition_if_small(read_saved_frame(spark, tables_dir), KEY_COL)

    def score_models(models: list[Model]) -> DataFrame:
        predictions_df = predict_with_models(df, models, PREDICTION_COL, KEY_COL)
        return predictions_df.select("model_name", KEY_COL, PREDICTION_COL)

    return map_model_batches(
        saved_models(spark, tables_dir), SAVED_FRAME_NAME, score_models
    )


def prediction_intervals(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_deep",
    coverage: float = 0.9,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute prediction intervals for post-cutoff stays, calibrated on pre-cutoff residuals."""
    model = load_saved_model(spark, tables_dir, model_name)
    valid_df = repartition_if_small(usable_saved_rows(spark, tables_dir), KEY_COL)
    is_holdout = (time_split("intime", cutoff) == VAL).alias("later")
    predictions_df = materialize(
        valid_df.select(
            KEY_COL,
            LABEL_COL,
            model.prediction(valid_df).alias(PREDICTION_COL),
            is_holdout,
        )
    )
    lower, upper = compute_prediction_interval(
        predictions_df.filter("NOT later"), LABEL_COL, PREDICTION_COL, coverage
    )
    return predictions_df.filter("later").select(
        KEY_COL,
        LABEL_COL,
        PREDICTION_COL,
        greatest(lower, lit(0.0)).alias("lower_hours"),
        greatest(upper, lit(0.0)).alias("upper_hours"),
        col(LABEL_COL).between(lower, upper).alias("is_covered"),
    )


def model_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MSE, MAE and smooth L1 loss for each stay model and a mean-prediction baseline."""
    stays = DEFAULT_CLEANING_RULES.keep(_build_scoring_features(spark, tables_dir))

    def compute_losses(models: list[Model]) -> DataFrame:
        return compare_models(stays, models, LABEL_COL).withColumnRenamed(
            "n_rows", "n_stays"
        )

    return map_model_batches(
        saved_models(spark, tables_dir), STANDARD_FRAME_NAME, compute_losses
    )


def errors_by_subgroup(
    spark: SparkSession, tables_dir: str, model_name: str = "stay_deep"
) -> DataFrame:
    """Summarize a model's errors by ethnicity, admission type, insurance and marital status."""
    model = load_saved_model(spark, tables_dir, model_name)
    stays = DEFAULT_CLEANING_RULES.keep(_build_scoring_features(spark, tables_dir))
    predictions_df = stays.withColumn(PREDICTION_COL, model.prediction(stays))
    stacked_df = stack_categories(
        predictions_df, CATEGORICAL_FEATURES, LABEL_COL, PREDICTION_COL
    )
    errors_df = summarize_errors_by_group(
        stacked_df, ["source_column", "category"], LABEL_COL, PREDICTION_COL
    )
    return errors_df.withColumnsRenamed(
        {"n_rows": "n_stays", "mean_label": "mean_hours"}
    )


def errors_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each model's errors on the saved frame by decile of actual length of stay."""
    valid_df = usable_saved_rows(spark, tables_dir)
    bin_no = fit_label_bins(valid_df, LABEL_COL).number().alias("bin_no")

    def compute_errors(models: list[Model]) -> DataFrame:
        predictions_df = predict_with_models(
            repartition_if_small(valid_df, KEY_COL),
            models,
            PREDICTION_COL,
            LABEL_COL,
            bin_no,
        )
        errors_df = summarize_errors_by_group(
            predictions_df, ["model_name", "bin_no"], LABEL_COL, PREDICTION_COL
        )
        return errors_df.withColumnRenamed("mean_label", "mean_hours")

    return map_model_batches(
        saved_models(spark, tables_dir), SAVED_FRAME_NAME, compute_errors
    )


def largest_errors(
    spark: SparkSession, tables_dir: str, model_name: str = "site_deep", count: int = 10
) -> DataFrame:
    """Return the stays with the largest prediction errors per hospital, for error analysis."""
    model = load_saved_model(spark, tables_dir, model_name)
    valid_df = repartition_if_small(usable_saved_rows(spark, tables_dir), KEY_COL)
    hospital = fill_unknown("hospital").alias("hospital")
    predictions_df = valid_df.select(
        hospital, KEY_COL, LABEL_COL, model.prediction(valid_df).alias(PREDICTION_COL)
    )
    top_errors_df = get_worst_predictions(
        predictions_df, "hospital", KEY_COL, LABEL_COL, PREDICTION_COL, count
    )
    return top_errors_df.select(
        "hospital", "error_rank", KEY_COL, LABEL_COL, PREDICTION_COL
    )


def input_reliance(
    spark: SparkSession, tables_dir: str, model_name: str = "site_deep"
) -> DataFrame:
    """Measure feature importance as the change in error when each input column is missing."""
    model = load_saved_model(spark, tables_dir, model_name)
    return compute_ablation_importance(
        repartition_if_small(usable_saved_rows(spark, tables_dir), KEY_COL),
        model,
        LABEL_COL,
    )


def _build_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = HospitalTables.read(spark, tables_dir)
    return repartition_if_small(
        clinical.build_feature_table(tables), KEY_COL, source=tables.icustays
    )
