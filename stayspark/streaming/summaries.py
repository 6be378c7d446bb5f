"""Windowed aggregations over streams of readings.

State is stored in tables versioned by micro-batch ID. A native stream-stream join would have to
retain every reading indefinitely, with all readings for a hot key in one partition. Instead, each
matched reading is immediately aggregated into its owner's totals, and each micro-batch uses the
same skew handling as the batch joins.
"""

from pyspark.sql import DataFrame

from stayspark.incremental.summaries import LateArrivingOwnerSummary, IncrementalSummary
from stayspark.operators.readings import ReadingWindow, filter_valid_readings
from stayspark.sources.storage import SharedPath
from stayspark.streaming.batches import StreamJob, for_each_multi_stream_batch


def build_summary_job(
    readings: DataFrame,
    owners: DataFrame,
    window: ReadingWindow,
    output_dir: SharedPath,
) -> StreamJob:
    """Build a job that incrementally computes ``summarize_window`` over a stream of readings.

    ``owners`` is a static table, or a second stream that may lead or lag by any amount.
    """
    readings = filter_valid_readings(readings, window)
    owners = owners.select(window.key, window.anchor)
    if owners.isStreaming:
        summary = LateArrivingOwnerSummary(output_dir, window)
        writer = for_each_multi_stream_batch(
            {"readings": readings, "owners": owners}, summary.add
        )
    else:
        summary = IncrementalSummary(output_dir, window)
        writer = readings.writeStream.foreachBatch(
            lambda df, batch_id: summary.add(batch_id, df, owners)
        )
    return StreamJob(writer, output_dir, summary.read)
