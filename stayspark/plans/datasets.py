"""Jobs for train/validation splitting, feature vectorization and batching."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stayspark.operators.batches import (
    assign_sequential_batches,
    assign_shuffled_batches,
    assemble_batches,
)
from stayspark.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules
from stayspark.operators.splits import (
    DEFAULT_SPLIT,
    SplitRules,
    exact_stratified_split,
    fit_label_bins,
)
from stayspark.plans.inputs import (
    DEFAULT_CUTOFF,
    KEY_COL,
    LABEL_COL,
    split_by_label,
    split_by_time,
    usable_saved_rows,
)
from stayspark.presets import REVISED_FEATURES, FeatureSet
from stayspark.sources.storage import resolve_output_dir, write_table
from stayspark.workflow import FeatureSource, prepare_dataset

# Example of a custom data loader configuration.
LOADER_CLEANING = CleaningRules(max_label=1080, numeric_fill="mean")
LOADER_SPLIT = SplitRules(val_size=0.25, seed=7)


def training_dataset(
    spark: SparkSession,
    tables_dir: str,
    cache_path: str | None = None,
    sql: str | None = None,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    split: SplitRules = DEFAULT_SPLIT,
) -> DataFrame:
    """Build float32 train/validation vectors from the raw tables, stratified by label decile."""
    source = FeatureSource(tables_dir, sql, cache_path)
    return prepare_dataset(spark, source, cleaning, split).vectors()


def dataset_batches(
    spark: SparkSession,
    tables_dir: str,
    features: FeatureSet = REVISED_FEATURES,
    sql: str | None = None,
    cache_path: str | None = None,
    cleaning: CleaningRules = LOADER_CLEANING,
    split: SplitRules = LOADER_SPLIT,
    epochs: int = 2,
    batch_size: int = 128,
    output_dir: str | None = None,
) -> DataFrame:
    """Write shuffled training batches and fixed-order validation batches, and return their rows.

    The input is the result of ``sql`` if provided, otherwise the table built from ``features``.
    Each batch is stored as a float32 matrix with its labels, with the feature names as metadata.
    """
    source = FeatureSource(tables_dir, sql, cache_path, features=features)
    batched_df = prepare_dataset(spark, source, cleaning, split).batches(
        epochs, batch_size, split.seed
    )
    write_table(
        assemble_batches(batched_df), resolve_output_dir(spark, output_dir, "batches")
    )
    return batched_df


def saved_frame_dataset(
    spark: SparkSession,
    tables_dir: str,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    split: SplitRules = DEFAULT_SPLIT,
) -> DataFrame:
    """Build train/validation vectors from a saved frame with arbitrary feature columns."""
    return split_by_label(spark, tables_dir, cleaning, split).vectors()


def fit_then_apply_cleaning(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save imputation values and categories on pre-cutoff stays, then encode all stays."""
    cleaner_path = resolve_output_dir(spark, output_dir, "cleaning") / "cleaner.json"
    return split_by_time(spark, tables_dir, cutoff, cleaner_path).vectors()


def label_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact decile edges of the saved frame's label and the row count of each bin."""
    valid_df = usable_saved_rows(spark, tables_dir)
    bins = fit_label_bins(valid_df, LABEL_COL)
    schema = pa.schema(
        {"bin_no": "int32", "lower_edge": "double", "upper_edge": "double"}
    )
    edge_rows = [
        {"bin_no": bin_no, "lower_edge": lower, "upper_edge": upper}
        for bin_no, (lower, upper) in enumerate(bins.bounds())
    ]
    edges_df = spark.createDataFrame(pa.Table.from_pylist(edge_rows, schema))
    counts_df = valid_df.groupBy(bins.number().alias("bin_no")).agg(
        count("*").alias("n_rows")
    )
    return edges_df.join(counts_df, "bin_no", "left").fillna({"n_rows": 0})


def stratified_split(
    spark: SparkSession, tables_dir: str, rules: SplitRules = DEFAULT_SPLIT
) -> DataFrame:
    """Return a deterministic, exact-size split stratified by label decile."""
    valid_df = usable_saved_rows(spark, tables_dir)
    bins = fit_label_bins(valid_df, LABEL_COL, rules.strata)
    split_expr = exact_stratified_split(valid_df, KEY_COL, rules, bins)
    return valid_df.select(
        KEY_COL, LABEL_COL, bins.number().alias("bin_no"), split_expr.alias("split")
    )


def random_split(
    spark: SparkSession, tables_dir: str, rules: SplitRules = DEFAULT_SPLIT
) -> DataFrame:
    """Return a deterministic, exact-size, unstratified split for labels that cannot be binned."""
    valid_df = usable_saved_rows(spark, tables_dir)
    return valid_df.select(
        KEY_COL,
        LABEL_COL,
        exact_stratified_split(valid_df, KEY_COL, rules).alias("split"),
    )


def shuffled_batches(
    spark: SparkSession,
    tables_dir: str,
    epochs: int = 3,
    batch_size: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Assign each row a batch and a position within it, reshuffling every epoch."""
    keys_df = usable_saved_rows(spark, tables_dir).select(KEY_COL)
    return assign_shuffled_batches(keys_df, KEY_COL, epochs, batch_size, seed)


def ordered_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = 64
) -> DataFrame:
    """Assign each row a batch and a position within it in key order, as used for validation."""
    return assign_sequential_batches(
        usable_saved_rows(spark, tables_dir).select(KEY_COL), KEY_COL, batch_size
    )
