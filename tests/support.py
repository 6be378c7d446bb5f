"""Shared test helpers for building small tables and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayspark.plans.sql import load_duckdb_sql

# Disable automatic broadcast joins so that small tables get the same plans as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(tables_dir, name: str, table: pa.Table) -> None:
    """Atomically add a Parquet file to a table directory, so streams never read a partial file."""
    table_path = Path(tables_dir) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
    temp_path = table_path / "_draft"
    pq.write_table(table, temp_path)
    temp_path.rename(part_path)


def read_arrow_table(tables_dir, name: str) -> pa.Table:
    return pq.read_table(Path(tables_dir) / f"{name}.parquet")


def run_duckdb(tables_dir, sql: str) -> pa.Table:
    connection = duckdb.connect()
    # Parquet min/max statistics exclude NaN, so DuckDB would wrongly infer that a column has none.
    connection.sql("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(tables_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return pa.table(connection.sql(sql))


def run_reference_query(tables_dir, name: str) -> pa.Table:
    return run_duckdb(tables_dir, load_duckdb_sql(name))


def collect_sorted_rows(result) -> list[tuple]:
    """Return the sorted rows of a Spark or Arrow result, comparing floating-point columns last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        is_float = [pa.types.is_floating(dtype) for dtype in result.schema.types]
        result = list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    else:
        result = list(map(tuple, result))
        is_float = [
            any(isinstance(value, float) for value in column) for column in zip(*result)
        ]

    def sort_key(row: tuple) -> list:
        flagged_values = sorted(
            zip(is_float, row, strict=True), key=lambda pair: pair[0]
        )
        return [(value is None, value) for _, value in flagged_values]

    return sorted(result, key=sort_key)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows in any order, comparing floats with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as happens when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def rows_moved(spark: SparkSession):
    """Yield a dict that is populated on exit with the number of rows read and shuffled in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long sessions quickly evict skipped stages. These processed no rows, so they can be ignored.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(status_store.lastStageAttempt, stage_ids))
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
