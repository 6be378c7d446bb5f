"""Helpers for running a function on each micro-batch of one or more streams."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayspark.sources.storage import SharedPath, held


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that is ready to start, with a reader for its current output."""

    writer: DataStreamWriter
    folder: SharedPath
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer.option(
            "checkpointLocation", str(self.folder / "checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the job's output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def for_each_multi_stream_batch(
    streams: Mapping[str, DataFrame], handler: Callable[..., None]
) -> DataStreamWriter:
    """Union several streams into one query, calling ``handler(batch_id, **dfs_by_stream_name)``.

    A single query has a single offset log, so a replayed batch has the same rows from every stream.
    """
    tagged = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            dfs = {
                name: batch_df.filter(isnotnull(name)).select(f"{name}.*")
                for name in streams
            }
            handler(batch_id, **dfs)

    return union_df.writeStream.foreachBatch(process_batch)
