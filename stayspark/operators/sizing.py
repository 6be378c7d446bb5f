"""Size checks for choosing a physical execution strategy. None of them affects query results."""

from pyspark.sql import DataFrame, SparkSession

from stayspark.functions.columns import column

# Below this input size per core, a scan may have too few row groups to use every core.
BYTES_PER_CORE = 32 * 2**20
# Maximum input size per task for the build side of a hash join.
HASH_JOIN_BYTES_PER_TASK = 8 * 2**20


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the size estimate that Spark uses for join planning. Does not trigger a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def fits_hash_join(frame: DataFrame) -> bool:
    """Return whether each shuffle partition fits in a hash table, assuming few rows per key."""
    return estimate_size_bytes(
        frame
    ) <= HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(frame.sparkSession)


def is_file_scan(frame: DataFrame) -> bool:
    """Return whether a DataFrame only filters and projects a file scan and exposes file metadata."""
    plan = root_plan = frame._jdf.queryExecution().withCachedData()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and not root_plan.metadataOutput().isEmpty()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(
    frame: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    A large DataFrame is returned unchanged. Spark cannot estimate the size of a join result, so in
    that case pass the table that its rows come from as ``source``.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(frame if source is None else source)
        >= n_cores * BYTES_PER_CORE
    ):
        return frame
    return frame.repartition(n_cores, column(key))
