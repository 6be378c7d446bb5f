"""Jobs that process metrics logged by previous training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayspark.operators.run_logs import pivot_history, replay_early_stopping
from stayspark.sources.storage import resolve_output_dir
from stayspark.sources.tables import read_table
from stayspark.sources.versioned import VersionedTable


def training_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged metrics into the history table at ``output_dir`` and return the table.

    Existing rows are replaced for each run in the log; other runs are left unchanged.
    """
    history_table = VersionedTable(
        resolve_output_dir(spark, output_dir, "history"), ["run_id"], unique=False
    )
    metrics_df = pivot_history(read_table(spark, tables_dir, "run_scalars"))
    history_table.commit(history_table.last_version() + 1, metrics_df)
    return history_table.read()


def early_stopping_replay(
    spark: SparkSession, tables_dir: str, patiences: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Simulate early stopping, returning the stop and best epochs per logged run and patience."""
    return replay_early_stopping(
        read_table(spark, tables_dir, "run_scalars"), patiences
    )
