"""Test streaming jobs against batch results, with incremental input and restarts."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from stayspark.presets import VITALS_WINDOW
from stayspark.sources.tables import read_table, stream_table
from stayspark.sources.versioned import VersionedTable
from stayspark.streaming import jobs
from stayspark.streaming.summaries import build_summary_job
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    get_data_dir,
    collect_records,
    session_settings,
    run_reference_query,
    read_arrow_table,
)


class StreamHarness:
    """Run a streaming job on a directory of tables, appending each streamed table in three parts."""

    def __init__(self, spark, source: str, work_dir: Path):
        self.spark, self.source = spark, source
        self.tables = work_dir / "tables"
        self.output = work_dir / "output"

    def follow(self, job, *streamed_tables: str, **options):
        self.job, self.options = job, options
        for path in Path(self.source).iterdir():
            rows = read_arrow_table(self.source, path.stem)
            append_parquet_file(
                self.tables,
                path.stem,
                rows[:0] if path.stem in streamed_tables else rows,
            )

    def deliver(self, **parts: list[int]):
        """Append the given parts of each table, then run the job and return its result."""
        for table_name, part_indices in parts.items():
            for index in part_indices:
                append_parquet_file(
                    self.tables,
                    table_name,
                    read_arrow_table(self.source, table_name)[index::3],
                )
        return self.job(
            self.spark, str(self.tables), output_dir=str(self.output), **self.options
        )

    def deliver_and_die(self, fail_after_table: str, **parts: list[int]) -> None:
        """Call `deliver`, injecting a failure after the table commits but before the micro-batch completes."""
        original_commit = VersionedTable.commit

        def commit_then_fail(table, *args, **kwargs):
            committed_df = original_commit(table, *args, **kwargs)
            if table.path.name == fail_after_table:
                raise OSError("stopped on purpose")
            return committed_df

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(VersionedTable, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.deliver(**parts)


@pytest.fixture
def feed(spark, odd_dir, tmp_path, monkeypatch) -> StreamHarness:
    # Compact early so that tests with only a few micro-batches still read compacted directories.
    monkeypatch.setattr(VersionedTable, "fan_in", 2)
    return StreamHarness(spark, odd_dir, tmp_path)


def test_streams_single_file_table(spark):
    sample_dir = get_data_dir("sf0.001")
    summary = jobs.stream_vitals_summary(spark, sample_dir)
    assert_same_rows(summary, run_reference_query(sample_dir, "vitals_summary"))


def test_running_query_processes_new_files(feed, folder):
    feed.follow(None)
    tables_dir = str(feed.tables)
    readings = stream_table(feed.spark, tables_dir, "chartevents", files_per_batch=1)
    job = build_summary_job(
        readings,
        read_table(feed.spark, tables_dir, "icustays"),
        VITALS_WINDOW,
        folder / "job",
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        for part in range(3):
            append_parquet_file(
                tables_dir,
                "chartevents",
                read_arrow_table(feed.source, "chartevents")[part::50],
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), run_reference_query(tables_dir, "vitals_summary"))


def test_vitals_summary_is_idempotent_on_batch_replay(feed, odd_dir):
    feed.follow(jobs.stream_vitals_summary, "chartevents")
    feed.deliver(chartevents=[2])
    feed.deliver_and_die("summary", chartevents=[0])
    assert_same_rows(
        feed.deliver(chartevents=[1]), run_reference_query(odd_dir, "vitals_summary")
    )


def test_merges_small_batch_into_large_state(feed):
    feed.follow(jobs.stream_vitals_summary)
    feed.deliver()
    append_parquet_file(
        feed.tables, "chartevents", read_arrow_table(feed.source, "chartevents")[:20]
    )
    with session_settings(feed.spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            feed.deliver(), run_reference_query(feed.tables, "vitals_summary")
        )


def test_lab_summary_includes_results_arriving_before_or_after_admission(feed, odd_dir):
    feed.follow(jobs.stream_lab_summary, "labevents", "admissions")
    assert feed.deliver(labevents=[0]).isEmpty()
    feed.deliver_and_die("waiting", labevents=[1], admissions=[1, 2])
    summary = feed.deliver(labevents=[2], admissions=[0])
    assert_same_rows(summary, run_reference_query(odd_dir, "lab_summary"))


def test_live_predictions_converge_to_first_day_batch_predictions(feed, odd_dir):
    feed.follow(jobs.stream_live_predictions, "chartevents")
    feed.deliver_and_die("summary", chartevents=[0, 1])
    readings = collect_records(run_reference_query(odd_dir, "first_day_readings"))
    counts = Counter(
        row["owner_id"]
        for row in readings
        if row["feature_name"] in VITALS_WINDOW.concepts
    )
    stays = {
        stay["icustay_id"]: stay
        for stay in collect_records(run_reference_query(odd_dir, "described_stays"))
    }
    model = brute_force.saved_model(odd_dir, "stay_bedside")
    hours = brute_force.predict_rows(model, [stays[stay_id] for stay_id in counts])
    assert_same_rows(feed.deliver(chartevents=[2]), zip(counts, counts.values(), hours))


def test_scoring_is_idempotent_on_batch_replay(feed, odd_dir):
    feed.follow(jobs.stream_scoring, "site_extract")
    feed.deliver(site_extract=[0])
    # Delete the checkpoint's commit log so that Spark replays the completed batch.
    for commit_file in (feed.output / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    rows = collect_records(read_arrow_table(odd_dir, "site_extract"))
    hours = brute_force.predict_rows(
        brute_force.saved_model(odd_dir, "site_deep"), rows
    )
    expected = zip((row["icustay_id"] for row in rows), hours)
    assert_same_rows(feed.deliver(site_extract=[1, 2]), expected)


def test_monthly_losses_include_late_arriving_rows(feed, odd_dir):
    feed.follow(jobs.stream_monthly_losses, "site_extract")
    feed.deliver_and_die("losses", site_extract=[0])
    model = brute_force.saved_model(odd_dir, "site_deep")
    groups = brute_force.group_rows(
        [row for row in brute_force.load_valid_site_rows(odd_dir) if row["outtime"]],
        lambda row: (
            brute_force.category(row["hospital"]),
            row["outtime"].date().replace(day=1),
        ),
    )
    expected = [
        (*key, len(rows), *brute_force.compute_mae_and_rmse(model, rows))
        for key, rows in groups.items()
    ]
    assert_same_rows(feed.deliver(site_extract=[1, 2]), expected)
