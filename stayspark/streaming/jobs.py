"""Streaming job entry points that read from a directory of tables.

Each job processes the available files, stops, and returns its output table. When rerun with the
same ``output_dir``, it processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayspark.learning.epochs import TrainingSettings
from stayspark.learning.runs import Run
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES
from stayspark.plans.inputs import (
    KEY_COL,
    LABEL_COL,
    SAVED_FRAME_NAME,
    load_saved_model,
)
from stayspark.plans.training import ONE_EPOCH
from stayspark.presets import LABS_WINDOW, VITALS_WINDOW
from stayspark.sources.storage import resolve_output_dir
from stayspark.sources.tables import (
    BATCH_BYTES,
    HospitalTables,
    read_table,
    read_tables,
    stream_table,
)
from stayspark.streaming.features import STREAMED_TABLES, build_feature_table_job
from stayspark.streaming.predictions import (
    build_live_prediction_job,
    build_monthly_loss_job,
    build_scoring_job,
)
from stayspark.streaming.summaries import build_summary_job
from stayspark.streaming.training import build_training_job


def stream_vitals_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stay's first-day vital sign means as bedside readings arrive."""
    readings = stream_table(spark, tables_dir, "chartevents")
    stays = read_table(spark, tables_dir, "icustays")
    job_dir = resolve_output_dir(spark, output_dir, "vitals-stream")
    return build_summary_job(readings, stays, VITALS_WINDOW, job_dir).catch_up()


def stream_lab_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update first-day lab means as lab results and admissions arrive in any order."""
    lab_results = stream_table(spark, tables_dir, "labevents")
    admissions = stream_table(spark, tables_dir, "admissions")
    job_dir = resolve_output_dir(spark, output_dir, "labs-stream")
    return build_summary_job(lab_results, admissions, LABS_WINDOW, job_dir).catch_up()


def stream_stay_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the full feature table as stays, diagnoses and readings arrive."""
    tables = HospitalTables.read(spark, tables_dir, streamed=STREAMED_TABLES)
    return build_feature_table_job(
        tables, resolve_output_dir(spark, output_dir, "feature-stream")
    ).catch_up()


def stream_live_predictions(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "stay_bedside",
    output_dir: str | None = None,
) -> DataFrame:
    """Update each stay's predicted length of stay as its first-day vital signs arrive."""
    model = load_saved_model(spark, tables_dir, model_name)
    readings = stream_table(spark, tables_dir, "chartevents")
    static_tables = read_tables(spark, tables_dir, "icustays", "patients", "admissions")
    job_dir = resolve_output_dir(spark, output_dir, "live-predictions")
    return build_live_prediction_job(
        readings, *static_tables, model, job_dir
    ).catch_up()


def stream_scoring(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_deep",
    output_dir: str | None = None,
) -> DataFrame:
    """Score feature rows as they arrive, appending each prediction exactly once."""
    model = load_saved_model(spark, tables_dir, model_name)
    df = stream_table(spark, tables_dir, SAVED_FRAME_NAME)
    return build_scoring_job(
        df, KEY_COL, model, resolve_output_dir(spark, output_dir, "scoring")
    ).catch_up()


def stream_monthly_losses(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_deep",
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor a model's error metrics per hospital and month as stays complete."""
    model = load_saved_model(spark, tables_dir, model_name)
    df = stream_table(spark, tables_dir, SAVED_FRAME_NAME)
    job_dir = resolve_output_dir(spark, output_dir, "monthly-losses")
    return build_monthly_loss_job(df, "hospital", model, job_dir).catch_up()


def stream_training(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_small",
    settings: TrainingSettings = ONE_EPOCH,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Continue training a saved network on completed stays; return one history row per batch."""
    model = load_saved_model(spark, tables_dir, model_name)
    df = stream_table(
        spark, tables_dir, SAVED_FRAME_NAME, bytes_per_batch=bytes_per_batch
    )
    completed_stays = DEFAULT_CLEANING_RULES.keep(df).filter(col("outtime").isNotNull())
    run = Run(resolve_output_dir(spark, output_dir, "runs"), f"{model_name}-continued")
    return build_training_job(
        completed_stays, KEY_COL, LABEL_COL, model, settings, run
    ).catch_up()
