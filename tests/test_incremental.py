from datetime import datetime

import pyarrow.compute as pc
import pytest
from pyspark.errors import SparkRuntimeException

from stayspark.clinical import build_feature_table
from stayspark.incremental.summaries import LateArrivingOwnerSummary
from stayspark.plans.extraction import incremental_feature_upsert
from stayspark.presets import VITALS_WINDOW
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    rows_moved,
    session_settings,
)

FIRST = datetime(2203, 10, 1)
SECOND = datetime(2204, 2, 1)


def stop(*args):
    raise OSError("stopped on purpose")


def make_stays_and_readings(spark, start_id: int, n_stays: int, day: int = 1):
    """Return (readings, stays), with one reading per stay plus `n_stays` for late-arriving stays."""
    timestamp_sql = f"TIMESTAMP_NTZ '2200-01-{day:02d}'"
    reading_exprs = [
        f"{timestamp_sql} AS charttime",
        "211L AS itemid",
        "80D AS valuenum",
    ]
    return (
        spark.range(start_id, start_id + 2 * n_stays).selectExpr(
            "id AS icustay_id", *reading_exprs
        ),
        spark.range(start_id, start_id + n_stays).selectExpr(
            "id AS icustay_id", f"{timestamp_sql} AS intime"
        ),
    )


def test_batch_cost_does_not_scale_with_state_size(spark, folder):
    costs = []
    for state_size in (20_000, 200_000):
        summary = LateArrivingOwnerSummary(folder / str(state_size), VITALS_WINDOW)
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with session_settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
            summary.add(0, *make_stays_and_readings(spark, 0, state_size))
            with rows_moved(spark) as row_metrics:
                changed_df = summary.add(
                    1, *make_stays_and_readings(spark, state_size - 100, 200)
                )
        assert_same_rows(changed_df.groupBy("vitals_count_24h").count(), [(2, 200)])
        costs.append(row_metrics)
    assert all(
        0 < costs[1][metric] < 2 * costs[0][metric] for metric in ("read", "shuffled")
    ), costs


def test_accepts_duplicate_owner_but_rejects_changed_anchor_time(spark, folder):
    summary = LateArrivingOwnerSummary(folder, VITALS_WINDOW)
    for batch_id, start_id in enumerate([0, 1, 1]):
        summary.add(batch_id, *make_stays_and_readings(spark, start_id, 1))
    assert_same_rows(
        summary.read().select("icustay_id", "vitals_count_24h"), [(0, 1), (1, 3)]
    )
    with pytest.raises(
        SparkRuntimeException, match="intime of icustay_id 1 has changed"
    ):
        summary.add(3, *make_stays_and_readings(spark, 1, 1, day=2))
