"""Streaming inference and error monitoring for saved models."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from stayspark import clinical
from stayspark.functions.columns import column, fill_unknown
from stayspark.incremental.summaries import IncrementalSummary
from stayspark.learning.evaluation import summarize_errors_by_group
from stayspark.learning.model import Model
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES
from stayspark.operators.readings import filter_concept_readings, filter_valid_readings
from stayspark.presets import VITALS_WINDOW
from stayspark.sources.storage import SharedPath, held
from stayspark.sources.versioned import VersionedTable
from stayspark.streaming.batches import StreamJob


def build_scoring_job(
    df: DataFrame, key_col: str, model: Model, output_dir: SharedPath
) -> StreamJob:
    """Build a job that appends one prediction per row, exactly once via the Parquet sink's log."""
    predictions = df.select(
        column(key_col), model.prediction(df).alias("predicted_hours")
    )
    path = str(output_dir / "predictions")
    writer = predictions.writeStream.format("parquet").option("path", path)
    reader = output_dir.spark.read.schema(predictions.schema)
    return StreamJob(writer, output_dir, lambda: reader.parquet(path))


def build_live_prediction_job(
    readings: DataFrame,
    icustays: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    model: Model,
    output_dir: SharedPath,
) -> StreamJob:
    """Build a job that upserts a stay's prediction whenever its first-day vital signs arrive.

    The model may use vital sign means and demographics. Only stays with new readings are scored.
    """
    window = replace(VITALS_WINDOW, count="n_vitals")
    vitals = IncrementalSummary(output_dir / "vitals", window)
    predictions = VersionedTable(output_dir / "predictions", key=["icustay_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_vitals = vitals.add(batch_id, batch_df, icustays)
        stay_keys = icustays.select("icustay_id", "subject_id", "hadm_id")
        with held(updated_vitals.join(stay_keys, "icustay_id")) as stays:
            demographics = clinical.build_demographics_for_stays(
                stays, patients, admissions
            )
            features_df = clinical.join_admission_features(stays, demographics)
            prediction = model.prediction(features_df).alias("predicted_hours")
            predictions.commit(
                batch_id, features_df.select("icustay_id", window.count, prediction)
            )

    valid_df = filter_valid_readings(filter_concept_readings(readings, window), window)
    return StreamJob(
        valid_df.writeStream.foreachBatch(process_batch), output_dir, predictions.read
    )


def build_monthly_loss_job(
    df: DataFrame, group_col: str, model: Model, output_dir: SharedPath
) -> StreamJob:
    """Build a job that updates the model's error metrics per ``group_col`` and exit month.

    The streaming state is only a few sums per group and month, so it never needs to be evicted.
    """
    completed_stays = DEFAULT_CLEANING_RULES.keep(df).filter(col("outtime").isNotNull())
    scored_df = completed_stays.select(
        fill_unknown(column(group_col)).alias(group_col),
        trunc(col("outtime").cast("date"), "month").alias("exit_month"),
        DEFAULT_CLEANING_RULES.label,
        model.prediction(completed_stays).alias("prediction"),
    )
    key_cols = [group_col, "exit_month"]
    metrics = summarize_errors_by_group(
        scored_df, key_cols, DEFAULT_CLEANING_RULES.label, "prediction"
    )
    table = VersionedTable(output_dir / "losses", key_cols)
    writer = metrics.select(*key_cols, "n_rows", "mae", "rmse").writeStream.outputMode(
        "update"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store advances only when the batch is evaluated, even if already committed.
        with held(batch_df):
            table.commit(batch_id, batch_df)

    return StreamJob(writer.foreachBatch(process_batch), output_dir, table.read)
