"""Global row numbering and assignment of rows to fixed-size batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from stayspark.functions.columns import array_literal, column, seeded_hash
from stayspark.operators.splits import TRAIN, VAL
from stayspark.session import run_in_parallel
from stayspark.sources.storage import materialize


def add_row_index(
    df: DataFrame, index_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in ``order_by`` order as ``index_col``; also return the row count.

    A global window would sort all rows in one task. Instead, each range partition numbers its own
    rows and offsets them by the sizes of the preceding partitions. Range boundaries can change
    between evaluations, so the sorted rows are materialized before they are counted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    helper_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(helper_cols))
    partition_stats = (
        materialized_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, n_rows = {}, 0
    for partition_id, first_row_id, size in sorted(partition_stats):
        offsets[partition_id] = n_rows - first_row_id
        n_rows += size
    offset_by_partition = array_literal(
        map(offsets.get, range(max(offsets, default=0) + 1)), "bigint"
    )
    row_index = col("_serial") + offset_by_partition[col("_part")]
    return materialized_df.withColumn(index_col, row_index).drop(*helper_cols), n_rows


def assign_sequential_batches(
    df: DataFrame, key: str, batch_size: int = 64
) -> DataFrame:
    """Add ``batch_no``, ``slot_no`` and ``batch_rows`` by ascending key; keep a partial last batch."""
    indexed_df, n_rows = add_row_index(df, "_place", column(key))
    remaining = n_rows - col("batch_no") * batch_size
    batch_rows = least(remaining, lit(batch_size)).cast("int")
    return _assign_batch_slots(indexed_df, col("_place"), batch_size).withColumn(
        "batch_rows", batch_rows
    )


def assign_shuffled_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int = 64, seed: int = 42
) -> DataFrame:
    """Repeat the rows for each ``epoch``, reshuffling them to assign ``batch_no`` and ``slot_no``."""
    exploded_df = _explode_epochs(df, epochs)
    shuffle_hash = seeded_hash(seed, "shuffle", col("epoch"), column(key))
    # Combine epoch and hash into one sort key, as Spark sorts much faster when the first key rarely ties.
    indexed_df, n_rows = add_row_index(
        exploded_df, "_place", col("epoch") + shuffle_hash / 2.0**65, column(key)
    )
    index_in_epoch = col("_place") - (col("epoch").cast("long") - 1) * (
        n_rows // epochs
    )
    return _assign_batch_slots(indexed_df, index_in_epoch, batch_size)


def assign_train_val_batches(
    df: DataFrame,
    key: str,
    split: Column,
    epochs: int,
    batch_size: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Assign batches, reshuffling training rows each epoch and keeping validation batches fixed."""
    if min(epochs, batch_size) < 1:
        raise ValueError("The epochs and the batch size must be at least 1")
    train_df, val_df = run_in_parallel(
        df.sparkSession,
        [
            lambda: assign_shuffled_batches(
                df.filter(split == TRAIN), key, epochs, batch_size, seed
            ),
            lambda: assign_sequential_batches(
                df.filter(split == VAL), key, batch_size
            ).drop("batch_rows"),
        ],
    )
    return train_df.unionByName(_explode_epochs(val_df, epochs))


def assemble_batches(batched_df: DataFrame) -> DataFrame:
    """Return one row per batch, with its ``features`` matrix and ``labels`` in slot order."""
    rows = sort_array(collect_list(struct("slot_no", "features", "label"))).alias(
        "rows"
    )
    batch_keys = ["epoch", "split", "batch_no"]
    features = col("rows.features").alias(
        "features", metadata=batched_df.schema["features"].metadata
    )
    labels = col("rows.label").alias("labels")
    return (
        batched_df.groupBy(*batch_keys).agg(rows).select(*batch_keys, features, labels)
    )


def _explode_epochs(df: DataFrame, epochs: int) -> DataFrame:
    return df.select(explode(sequence(lit(1), lit(epochs))).alias("epoch"), "*")


def _assign_batch_slots(
    indexed_df: DataFrame, row_index: Column, batch_size: int
) -> DataFrame:
    batch_cols = {
        "batch_no": floor(row_index / batch_size),
        "slot_no": (row_index % batch_size).cast("int"),
    }
    return indexed_df.withColumns(batch_cols).drop("_place")
