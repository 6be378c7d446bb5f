"""DataFrame helpers shared by several operators, designed to avoid skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    length,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from stayspark.functions.columns import column
from stayspark.operators.joins import salted_lookup_join
from stayspark.operators.sizing import estimate_size_bytes, is_file_scan
from stayspark.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Below this input size per core, a table has too few row groups to keep all cores busy.
SMALL_BYTES_PER_CORE = 4 * 2**20


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in the body reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def repartition_small_table(docs: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive work; leave others unchanged."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores)
        if estimate_size_bytes(docs) < n_cores * SMALL_BYTES_PER_CORE
        else docs
    )


def row_location_hash(df: DataFrame) -> Column:
    """Hash each row's file path and row index, to tell duplicates apart consistently across scans.

    If the DataFrame is not a direct file scan, all rows get the same value, so use this only for
    load balancing, never for correctness.
    """
    if not is_file_scan(df):
        return lit(0).cast("long")
    metadata = df.metadataColumn("_metadata")
    field_names = df.select(metadata).schema[0].dataType.names
    return xxhash64(
        *(metadata[name] for name in ("file_path", "row_index") if name in field_names)
    )


def repartition_and_sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Make each key's rows contiguous within one partition, for ``blocks.rebatch_by_group``."""
    return df.repartition(key).sortWithinPartitions(key)


def compute_hot_key_salt_counts(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Materialize the keys with more than ``max_rows`` rows, and their salt counts (``pieces``)."""
    hot_keys = df.groupBy(key).count().filter(col("count") > max_rows)
    return materialize(
        hot_keys.select(key, ceil(col("count") / max_rows).alias("pieces"))
    )


def add_salt_counts(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Add ``pieces``: the number of salt buckets of about ``max_rows`` rows that each key needs."""
    salt_counts = compute_hot_key_salt_counts(df, key, max_rows)
    return salted_lookup_join(df, key, salt_counts, how="left").fillna({"pieces": 1})


def add_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    order: Sequence[Column | str],
    group: Column | None = None,
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's preceding rows, sorted by ``order``.

    Rows are range-partitioned and summed within each partition. A group that continues from earlier
    partitions adds its total from them as an offset. At most one group per partition does so, which
    bounds the broadcast. Range boundaries are sampled, so the partitions are materialized first.
    """
    keyed = df.withColumns(
        {"_group": lit(0) if group is None else group, "_value": value}
    )
    partitioned = keyed.repartitionByRange("_group", *order)
    partitioned = materialize(
        partitioned.withColumn("_part", struct("_group", spark_partition_id()))
    )

    def sum_preceding(partition_col: str, *order_cols: Column | str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(*order_cols)
        return zeroifnull(
            F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    subtotals = partitioned.groupBy("_group", "_part").agg(
        F.sum("_value").alias("_value")
    )
    offsets = subtotals.select(
        "_part", sum_preceding("_group", "_part").alias("_carried")
    )
    joined = partitioned.join(
        broadcast(offsets.filter(col("_carried") != 0)), "_part", "left"
    )
    prefix_sum = sum_preceding("_part", *order) + zeroifnull("_carried")
    return joined.select(*map(column, df.columns), prefix_sum.alias("before"))


def add_file_order_index(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add ``place``, each row's zero-based index in file order.

    Spark reads files in arbitrary order, so this recovers the order of a sorted table. The index is
    null if the DataFrame is not a direct file scan.
    """
    if not is_file_scan(df):
        return df.select(*columns, lit(None).cast("long").alias("place"))
    metadata = df.metadataColumn("_metadata")
    file_path = metadata["file_path"].alias("_file")
    row_index = metadata["row_index"].alias("_row")
    rows = df.select(*columns, file_path, row_index)
    file_order = [length("_file"), "_file"]
    file_offsets = add_exclusive_prefix_sum(
        rows.groupBy("_file").count(), col("count"), file_order
    )
    joined = salted_lookup_join(rows, "_file", materialize(file_offsets.drop("count")))
    return joined.select(*columns, (col("before") + col("_row")).alias("place"))
