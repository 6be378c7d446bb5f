from datetime import datetime

import pytest

from stayspark.operators import run_logs
from stayspark.plans.run_logs import early_stopping_replay, training_history
from tests.odd_tables import LOG_SCHEMA
from tests.support import (
    append_parquet_file,
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
)


def write_run_logs(path, **losses_by_run) -> str:
    rows = [
        (run, epoch, "Loss/val", loss, datetime(2201, 1, 1))
        for run, losses in losses_by_run.items()
        for epoch, loss in enumerate(losses, start=1)
    ]
    append_parquet_file(path, "run_scalars", make_arrow_table(LOG_SCHEMA, rows))
    return str(path)


def test_tied_loss_counts_against_early_stopping_patience(spark, tmp_path):
    replay_df = early_stopping_replay(
        spark, write_run_logs(tmp_path, a=[5, 4, 4, 4.5, 3]), [0, 1, 2, 3]
    )
    expected = [
        ("a", 0, True, 3, 2, 2, 4.0),
        ("a", 1, True, 3, 2, 2, 4.0),
        ("a", 2, True, 4, 3, 2, 4.0),
        ("a", 3, False, 5, 5, 5, 3.0),
    ]
    assert_same_rows(replay_df, expected)


@pytest.mark.parametrize("job", [training_history, early_stopping_replay])
def test_runs_spanning_multiple_epoch_blocks_match_reference(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(run_logs, "EPOCHS_PER_BLOCK", 3)
    assert_same_rows(job(spark, odd_dir), run_reference_query(odd_dir, job.__name__))


def test_reloading_run_overwrites_only_its_own_rows(spark, tmp_path):
    table_path = str(tmp_path / "history")
    training_history(
        spark, write_run_logs(tmp_path / "first", a=[3, 2, 1], b=[7]), table_path
    )
    history_df = training_history(
        spark, write_run_logs(tmp_path / "second", a=[9]), table_path
    )
    expected = [("a", 1, None, 9.0, None, True), ("b", 1, None, 7.0, None, True)]
    assert_same_rows(history_df, expected)
