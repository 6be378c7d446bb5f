"""Check the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col

from stayspark.catalog import JOBS
from stayspark.operators.readings import summarize_window
from stayspark.presets import VITALS_WINDOW
from stayspark.sources.tables import read_catalog_table, read_table
from tests.odd_tables import HOT_STAY
from tests.support import NO_BROADCAST_CONF, get_physical_plan, session_settings

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    def get_job_plan(job_name: str) -> str:
        with session_settings(spark, NO_BROADCAST_CONF | UNTRUNCATED_PLAN_CONF):
            return get_physical_plan(JOBS[job_name](spark, odd_dir))

    return get_job_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


def test_feature_table_scans_large_tables_once_with_pushdown_and_pruning(plan_of):
    plan = plan_of("stay_features")
    assert len(find_table_scans(plan, "diagnoses_icd")) == 1
    for table in ("chartevents", "labevents"):
        [scan] = find_table_scans(plan, table)
        assert re.search(r"PushedFilters: \[.*In\(itemid", scan)
        assert scan.endswith("itemid:bigint,charttime:timestamp_ntz,valuenum:double>")
    assert "_salt" in plan
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_join_key_filter_is_pushed_down_through_salted_join(spark, odd_dir):
    with session_settings(spark, NO_BROADCAST_CONF | UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(
            JOBS["vitals_summary"](spark, odd_dir).filter("icustay_id = 5")
        )
    assert "_salt" in plan
    assert "EqualTo(icustay_id,5)" in find_table_scans(plan, "chartevents")[0]


def test_tables_bucketed_by_join_key_are_not_shuffled(spark, odd_dir, tmp_path):
    tables = []
    for name in ("chartevents", "icustays"):
        df = read_table(spark, odd_dir, name).filter(col("icustay_id") > HOT_STAY)
        df.write.bucketBy(4, "icustay_id").saveAsTable(name, path=str(tmp_path / name))
        tables.append(read_catalog_table(spark, "default", name))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_physical_plan(
            summarize_window(*tables, VITALS_WINDOW)
        )


def test_all_horizons_use_single_scan(plan_of):
    assert len(find_table_scans(plan_of("vitals_by_horizon"), "chartevents")) == 1


@pytest.mark.parametrize(
    "name", ["saved_frame_dataset", "impute_mean_uncapped", "ordered_batches"]
)
def test_fitted_transforms_need_no_shuffle_or_python_udf(plan_of, name):
    assert not re.search("Exchange|Python|Window", plan_of(name))


def test_all_models_are_applied_in_one_pass(plan_of):
    plan = plan_of("score_saved_frame")
    assert (
        plan.count("ArrowEvalPython"),
        len(find_table_scans(plan, "site_extract")),
    ) == (1, 1)


def test_largest_errors_applies_top_k_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("largest_errors"))
