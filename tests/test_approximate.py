"""Check that single-pass approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pytest

from stayspark.plans import approximate
from tests.support import get_data_dir, collect_sorted_rows, run_reference_query


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_data_dir("sf0.1")


def assert_close_in_rank(estimate: float, values, quantile: float) -> None:
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= math.ceil((quantile + 0.001) * len(values))
    assert (values > estimate).sum() <= math.ceil((1 - quantile + 0.001) * len(values))


def test_approx_fill_medians(spark, tables_dir):
    stays = run_reference_query(tables_dir, "usable_stays")
    fill_rows = collect_sorted_rows(approximate.approx_fill_medians(spark, tables_dir))
    assert len(fill_rows) == 12
    for name, n_present, n_missing, fill_value in fill_rows:
        assert (n_present + n_missing, n_missing) == (
            len(stays),
            stays[name].null_count,
        )
        assert_close_in_rank(fill_value, stays[name].drop_null(), 0.5)


def test_approx_decile_edges(spark, tables_dir):
    labels = run_reference_query(tables_dir, "usable_saved_rows")[
        "los_hours"
    ].to_numpy()
    indices, edges, row_counts = zip(
        *collect_sorted_rows(approximate.approx_decile_edges(spark, tables_dir))
    )
    assert (indices, set(row_counts)) == (tuple(range(11)), {len(labels)})
    assert (edges[0], edges[-1], list(edges)) == (
        labels.min(),
        labels.max(),
        sorted(edges),
    )
    for index, edge in enumerate(edges):
        assert_close_in_rank(edge, labels, index / 10)


def test_approx_stratified_split_fractions(spark, tables_dir):
    bins = run_reference_query(tables_dir, "binned_saved_rows").to_pandas()
    splits = approximate.approx_stratified_split(spark, tables_dir).toPandas()
    assert sorted(splits["icustay_id"]) == sorted(bins["icustay_id"])
    for _, group in [(None, splits), *splits.merge(bins).groupby("bin_no")]:
        assert (
            abs((group["split"] == "val").sum() - 0.3 * len(group))
            <= 2.5 * len(group) ** 0.5
        )


def test_approx_reading_percentiles(spark, tables_dir):
    readings = run_reference_query(tables_dir, "readings").select(
        ["source_table", "itemid", "valuenum"]
    )
    values_by_item = (
        readings.drop_null().to_pandas().groupby(["source_table", "itemid"])["valuenum"]
    )
    actual = collect_sorted_rows(
        approximate.approx_reading_percentiles(spark, tables_dir)
    )
    for row, (item_key, values) in zip(actual, values_by_item, strict=True):
        assert row[:3] == (*item_key, len(values))
        for estimate, quantile in zip(row[3:], [0.01, 0.5, 0.99], strict=True):
            assert_close_in_rank(estimate, values, quantile)


def test_approx_item_coverage(spark, tables_dir):
    readings = run_reference_query(tables_dir, "first_day_item_means").to_pandas()
    item_counts = (
        readings.groupby("itemid")["n_readings"].agg(["sum", "size"]).itertuples()
    )
    actual = collect_sorted_rows(approximate.approx_item_coverage(spark, tables_dir))
    for row, (item_id, n_readings, n_stays) in zip(actual, item_counts, strict=True):
        assert row == (item_id, n_readings, pytest.approx(n_stays, rel=0.05))
