"""Input loaders and constants shared across jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayspark.clinical import build_feature_table
from stayspark.learning.model import Model, get_model_by_name
from stayspark.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    Cleaner,
    CleaningRules,
    fit_cleaner,
)
from stayspark.operators.datasets import Dataset, build_dataset
from stayspark.operators.splits import DEFAULT_SPLIT, TRAIN, SplitRules, time_split
from stayspark.sources.storage import SharedPath
from stayspark.sources.tables import HospitalTables, read_table

KEY_COL = "icustay_id"
LABEL_COL = DEFAULT_CLEANING_RULES.label
PREDICTION_COL = "predicted_hours"

# The two model inputs: the standard feature table and a saved frame with its own schema.
STANDARD_FRAME_NAME = "stay_features"
SAVED_FRAME_NAME = "site_extract"

# Default cutoff for jobs that split stays by time.
DEFAULT_CUTOFF = datetime(2204, 1, 1)


def read_saved_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SAVED_FRAME_NAME)


def usable_saved_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the saved frame, keeping only rows with a valid training label."""
    return DEFAULT_CLEANING_RULES.keep(read_saved_frame(spark, tables_dir))


def build_valid_stay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the standard feature table, keeping only rows with a valid training label."""
    return DEFAULT_CLEANING_RULES.keep(
        build_feature_table(HospitalTables.read(spark, tables_dir))
    )


def split_by_label(
    spark: SparkSession,
    tables_dir: str,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    split: SplitRules = DEFAULT_SPLIT,
) -> Dataset:
    """Split the saved frame, stratified by label decile, with the cleaner fitted on both splits."""
    return build_dataset(
        read_saved_frame(spark, tables_dir), KEY_COL, cleaning, split, SAVED_FRAME_NAME
    )


def split_by_time(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime,
    cleaner_path: SharedPath | None = None,
) -> Dataset:
    """Split the saved frame on ``intime``, fitting the cleaner on the training split only.

    If ``cleaner_path`` is given, rows are encoded with the cleaner saved there. It is fitted and
    saved first if it does not exist.
    """
    valid_df = usable_saved_rows(spark, tables_dir)
    split_expr = time_split("intime", cutoff)
    train_df = valid_df.filter(split_expr == TRAIN)
    if cleaner_path is None:
        cleaner = fit_cleaner(train_df)
    else:
        if not cleaner_path.exists():
            cleaner_path.publish(fit_cleaner(train_df).to_json().encode())
        cleaner = Cleaner.from_json(cleaner_path.read_bytes())
    return Dataset(
        valid_df, KEY_COL, LABEL_COL, split_expr, cleaner.inputs(), SAVED_FRAME_NAME
    )


def saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_models")


def load_saved_model(spark: SparkSession, tables_dir: str, name: str) -> Model:
    return get_model_by_name(saved_models(spark, tables_dir), name)
