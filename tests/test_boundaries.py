"""Test jobs at time window and threshold boundaries against hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest

from stayspark.catalog import JOBS
from stayspark.presets import FEATURES
from stayspark.sources.schemas import SCHEMAS
from tests.support import append_parquet_file, make_arrow_table, assert_same_rows


def timestamp_at(hours: float, seconds: float = 0) -> datetime:
    return datetime(2100, 1, 1) + timedelta(hours=hours, seconds=seconds)


ONE_MICROSECOND = 1e-6
# Synthetic patient data. Stays 1, 2 and 3 have a valid length of stay.
ROWS_BY_TABLE = {
    "patients": [(7, "M", datetime(2050, 1, 1))],
    "admissions": [(10, 7, timestamp_at(0), "A", "Unknown", "", None)],
    "icustays": [
        (1, 7, 10, timestamp_at(0), timestamp_at(0, 18), "east"),
        (2, 7, 10, timestamp_at(24), timestamp_at(744, 17), "east"),
        (3, 8, 10, timestamp_at(100), timestamp_at(102), None),
        (4, 7, None, timestamp_at(0), timestamp_at(0, 17), "east"),
        (5, 7, None, timestamp_at(0), timestamp_at(720, 18), "east"),
        (6, 7, 10, None, timestamp_at(1), "east"),
        (9, 7, None, None, None, "east"),
    ],
    "d_icd_diagnoses": list(
        zip(["23999", "24000", "25099", "25099", "V25100", "unused"])
    ),
    "diagnoses_icd": [
        (10, code)
        for code in ["23999", "24000", "25099", "25099", "V25100", "250.99", None]
    ],
    "labevents": [
        (10, 50983, timestamp_at(0, -ONE_MICROSECOND), 1.0, "mg"),
        (10, 50983, timestamp_at(0), 10.0, "mg"),
        (10, 50983, timestamp_at(24), 40.0, "mg"),
        (10, 50983, timestamp_at(24, ONE_MICROSECOND), 60.0, "MG"),
        (10, 211, timestamp_at(48), 5.0, None),
        (None, 211, timestamp_at(1), 5.0, None),
        (11, 211, timestamp_at(1), 5.0, None),
    ],
    "chartevents": [
        (1, 211, timestamp_at(0, -ONE_MICROSECOND), 20.0, None),
        (1, 211, timestamp_at(0), 60.0, None),
        (1, 211, timestamp_at(6), 80.0, None),
        (1, 220045, timestamp_at(24), 100.0, None),
        (1, 211, timestamp_at(24, ONE_MICROSECOND), 120.0, None),
        (1, 211, timestamp_at(1), math.nan, None),
        (1, 50983, timestamp_at(48, ONE_MICROSECOND), 9.0, None),
        (6, 50983, timestamp_at(1), 9.0, None),
    ],
    "events": [
        (1, timestamp_at(5), "view", None),
        (1, timestamp_at(29), "view", 4.0),
        (1, timestamp_at(29, ONE_MICROSECOND), "view", 100.0),
        (1, timestamp_at(6), None, 2.0),
        (None, timestamp_at(6), "view", 2.0),
    ],
}
EXTRA_COLUMNS = {
    "icustays": "first_careunit",
    "labevents": "valueuom",
    "chartevents": "valueuom",
}
NULL_OTHER_VITALS = (None, None, None)
SUMMARY_STATS_COLUMNS = ("num_diagnoses", "has_diabetes", "has_cardiac", "avg_glucose")
EAST_NULL_COUNTS = dict.fromkeys([*FEATURES[:5], *SUMMARY_STATS_COLUMNS], 0) | {
    "avg_heart_rate": 1
}

EXPECTED = {
    "code_range_counts": [(10, "endocrine", 6, 3), (10, "diabetes", 4, 1)],
    "stay_anchored_labs": [
        (1, 25.0, None, None, 2),
        (2, 50.0, None, None, 3),
        *((stay_id, None, None, None, 0) for stay_id in (3, 4, 5, 6, 9)),
    ],
    "vitals_by_horizon": [
        (1, 6, 70.0, *NULL_OTHER_VITALS, 2),
        (1, 12, 70.0, *NULL_OTHER_VITALS, 2),
        (1, 24, 80.0, *NULL_OTHER_VITALS, 3),
        (1, 48, 90.0, *NULL_OTHER_VITALS, 4),
    ],
    "daily_vitals": [
        (1, 1, 70.0, *NULL_OTHER_VITALS, 2),
        (1, 2, 110.0, *NULL_OTHER_VITALS, 2),
        (1, 3, None, *NULL_OTHER_VITALS, 1),
    ],
    "first_day_item_means": [(1, 211, 2, 70.0), (1, 220045, 1, 100.0)],
    "user_first_day_summary": [
        (1, "view", timestamp_at(5), 1, 4.0),
        (1, None, timestamp_at(5), 1, 2.0),
    ],
    "cohort_attrition": [
        ("east", "kept", 2, 1),
        (None, "kept", 1, 1),
        *(
            ("east", reason, 1, 1)
            for reason in ("not_positive", "over_cap", "no_start", "open")
        ),
    ],
    "reading_window_audit": [
        ("labevents", 50983, "before", 1),
        ("labevents", 50983, "counted", 2),
        ("labevents", 50983, "after", 1),
        ("labevents", 211, "after", 1),
        ("labevents", 211, "no_owner", 1),
        ("labevents", 211, "unknown_owner", 1),
        ("chartevents", 211, "before", 1),
        ("chartevents", 211, "counted", 2),
        ("chartevents", 211, "after", 1),
        ("chartevents", 211, "no_value", 1),
        ("chartevents", 220045, "counted", 1),
        ("chartevents", 50983, "after", 1),
        ("chartevents", 50983, "no_time", 1),
    ],
    "unmatched_codes": [("25099", 2, 2, 1), ("250.99", 0, 1, 1), (None, 0, 1, 1)],
    "feature_coverage": [
        *(("east", 2100, name, 2, EAST_NULL_COUNTS.get(name, 2)) for name in FEATURES),
        *(
            (None, 2100, name, 1, int(name not in SUMMARY_STATS_COLUMNS))
            for name in FEATURES
        ),
    ],
    "concept_item_profile": [
        ("avg_glucose", 50983, "mg", 3, 1.0, 17.0, 40.0),
        ("avg_glucose", 50983, "MG", 1, 60.0, 60.0, 60.0),
        ("avg_heart_rate", 211, None, 4, 20.0, 70.0, 120.0),
        ("avg_heart_rate", 220045, None, 1, 100.0, 100.0, 100.0),
    ],
    "stay_length_by_category": [
        ("ethnicity", "A", 2, 360.005, 360.005),
        ("ethnicity", "Unknown", 1, 2.0, 2.0),
        ("admission_type", "Unknown", 3, 240.67, 2.0),
        ("insurance", "", 2, 360.005, 360.005),
        ("insurance", "Unknown", 1, 2.0, 2.0),
        ("marital_status", "Unknown", 3, 240.67, 2.0),
    ],
    "stay_length_by_diagnosis": [
        (code, 3, 2, 240.67, 2.0) for code in ("23999", "24000", "25099", "V25100")
    ],
}


@pytest.fixture(scope="module")
def edges_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("edges")
    for name, rows in ROWS_BY_TABLE.items():
        columns = [" ".join(field) for field in SCHEMAS[name].required.items()]
        columns += [f"{EXTRA_COLUMNS[name]} string"] if name in EXTRA_COLUMNS else []
        append_parquet_file(data_dir, name, make_arrow_table(", ".join(columns), rows))
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_results(spark, edges_dir, name):
    assert_same_rows(JOBS[name](spark, edges_dir), EXPECTED[name])
