"""Test job behavior on empty input tables."""

import pytest

from stayspark.catalog import JOBS
from tests.odd_tables import make_edge_case_tables
from tests.support import append_parquet_file, collect_sorted_rows

# Reports that still emit rows on empty input: job name -> (row count, trailing values of each row).
FIXED_ROW_COUNT_JOBS = {
    "source_table_load": (37, (0, 0)),
    "frame_profile": (16, (0, False)),
    "fill_statistics": (6, (0, 0, None, None)),
    "feature_names": (7, (None, 0)),
    "model_losses": (3, (0, None, None, None, None, None)),
    "input_reliance": (9, (0, None, None)),
    "feature_label_correlation": (12, (0, None, None)),
    "approx_fill_medians": (12, (0, 0, None)),
}
EMPTY_RESULT_JOBS = [
    "encoded_stay_features",
    "impute_mean_uncapped",
    "label_deciles",
    "stratified_split",
    "random_split",
    "shuffled_batches",
    "ordered_batches",
    "errors_by_decile",
    "approx_decile_edges",
    "training_history",
    "stream_vitals_summary",
    "stream_scoring",
    "stream_training",
]
RAISING_JOBS = [
    "saved_frame_dataset",
    "train_epoch",
    "loss_gradients",
    "adamw_full_batch",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in make_edge_case_tables().items():
        append_parquet_file(
            data_dir, name, table if name == "saved_models" else table[:0]
        )
    return str(data_dir)


@pytest.mark.parametrize("name", FIXED_ROW_COUNT_JOBS)
def test_reports_return_zero_counts_on_empty_input(spark, empty_dir, name):
    n_rows, expected_suffix = FIXED_ROW_COUNT_JOBS[name]
    rows = collect_sorted_rows(JOBS[name](spark, empty_dir))
    assert [row[-len(expected_suffix) :] for row in rows] == [expected_suffix] * n_rows


@pytest.mark.parametrize("name", EMPTY_RESULT_JOBS)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert collect_sorted_rows(JOBS[name](spark, empty_dir)) == []


@pytest.mark.parametrize("name", RAISING_JOBS)
def test_fitting_on_empty_input_raises(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no kept row|no training rows"):
        JOBS[name](spark, empty_dir)
