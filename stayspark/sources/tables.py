"""Batch and streaming readers for Parquet and catalog tables, with schema validation."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from stayspark.functions.columns import column
from stayspark.functions.times import to_utc_timestamp_ntz
from stayspark.session import run_in_parallel
from stayspark.sources.schemas import COMPATIBLE_SOURCE_TYPES, SCHEMAS
from stayspark.sources.storage import SharedPath

# Default maximum input size per micro-batch, regardless of cluster size.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a file or a directory.

    A table with a declared schema is validated against it and its column names are lowercased.
    Other tables keep their stored schema. Raises ``ValueError`` if the table is unreadable or
    fails validation.
    """
    path = str(_get_table_path(spark, tables_dir, name))
    try:
        source_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise ValueError(
            f"Table {name!r} cannot be read from {path}: {error}"
        ) from error
    if name not in SCHEMAS:
        return source_df
    schema = _resolve_read_schema(name, source_df.schema)
    df = (
        source_df
        if schema == source_df.schema
        else spark.read.schema(schema).parquet(path)
    )
    lowercase_names = [column_name.lower() for column_name in schema.names]
    return df if lowercase_names == schema.names else df.toDF(*lowercase_names)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files in parallel."""
    return run_in_parallel(
        spark, (partial(read_table, spark, tables_dir, name) for name in names)
    )


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read ``<database>.<name>`` from the session's catalog, validated as in ``read_table``."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        raise ValueError(f"Table {name!r} is not in the database {database!r}")
    df = spark.table(f"{database}.{name}")

    def cast_to_declared(actual: StructField, declared: StructField) -> Column:
        value = column(actual.name)
        if actual != declared and isinstance(actual.dataType, TimestampType):
            value = to_utc_timestamp_ntz(value)
        return value.cast(declared.dataType).alias(actual.name.lower())

    return df.select(
        *map(cast_to_declared, df.schema, _resolve_read_schema(name, df.schema))
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a table's existing and newly arriving files in micro-batches of bounded size."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _get_table_path(spark, tables_dir, name)
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        str(path.parent / f"{{{path.name}}}" if path.is_file() else path)
    )


@dataclass(frozen=True)
class HospitalTables:
    """The seven source tables, built from DataFrames, a directory or a catalog database."""

    patients: DataFrame
    admissions: DataFrame
    icustays: DataFrame
    d_icd_diagnoses: DataFrame
    diagnoses_icd: DataFrame
    labevents: DataFrame
    chartevents: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, tables_dir: str, streamed: Collection[str] = ()
    ) -> "HospitalTables":
        """Read the tables from a directory; those named in ``streamed`` are read as streams."""

        def load(name: str) -> DataFrame:
            return (stream_table if name in streamed else read_table)(
                spark, tables_dir, name
            )

        return cls(
            *run_in_parallel(
                spark, (partial(load, field.name) for field in fields(cls))
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "HospitalTables":
        """Read the tables from a catalog database, regardless of their storage format."""
        return cls(
            *(read_catalog_table(spark, database, field.name) for field in fields(cls))
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def register(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query that references the tables by name."""
        self.register()
        return self.icustays.sparkSession.sql(sql)


def _get_table_path(spark: SparkSession, tables_dir: str, name: str) -> SharedPath:
    return SharedPath(spark, tables_dir) / f"{name}.parquet"


def _resolve_read_schema(table_name: str, source_schema: StructType) -> StructType:
    """Apply the declared types to the source schema. Raise on missing or incompatible columns."""
    required, optional = SCHEMAS[table_name]
    missing = required.keys() - {name.lower() for name in source_schema.names}
    if missing:
        raise ValueError(f"Table {table_name!r} lacks the columns {sorted(missing)}")
    declared_types = {**required, **optional}
    resolved_fields = []
    for field in source_schema:
        actual = field.dataType.simpleString()
        expected = declared_types.get(field.name.lower(), actual)
        if actual == expected:
            resolved_fields.append(field)
        elif actual in COMPATIBLE_SOURCE_TYPES.get(expected, ()):
            resolved_fields.append(StructField(field.name, DataType.fromDDL(expected)))
        else:
            raise ValueError(
                f"Column {table_name}.{field.name} must be {expected}, but is {actual}"
            )
    return StructType(resolved_fields)
