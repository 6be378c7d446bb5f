"""Small synthetic hospital tables with a high proportion of edge-case rows.

They contain nulls, NaN, duplicate rows, orphaned foreign keys, timestamps on window boundaries and
across DST transitions, near-identical categories, and hot keys that cover a third of a table.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa

from tests.support import make_arrow_table

BIGINT_BASE = 2**33
HOT_PATIENT = BIGINT_BASE + 1
HOT_ADMISSION = BIGINT_BASE + 2
HOT_STAY = BIGINT_BASE + 3
HOT_KEY_START_TIME = datetime(2203, 12, 31, 12)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

EDGE_CASE_STRINGS = [
    None,
    "",
    "Unknown",
    "UNKNOWN",
    "ward",
    "Ward",
    "ward ",
    "a.b",
    "`x`",
    "\u00e9",
    "e\u0301",
]
EDGE_CASE_STRINGS += ["\uff5e", "\U0001f3e5", 'it\'s "so" \\', "long " * 300]
KNOWN_CODES = [
    "25000",
    "25099",
    "25100",
    "025001",
    "250.02",
    "4139",
    "41000",
    "41499",
    "V4581",
]
KNOWN_CODES += [
    "E41401",
    "NONE",
    "",
    "\u0662\u0665\u0660\u0660\u0660",
    "9" * 25,
    "58000",
    "46000",
]
UNKNOWN_CODES = [None, "25001 ", "v4581", "99999"]
LAB_ITEMS = [50983, 50868, 50912, 51001, 211]
VITAL_ITEMS = [
    211,
    220045,
    51,
    442,
    455,
    6701,
    220179,
    220050,
    456,
    443,
    220180,
    220051,
]
VITAL_ITEMS += [223761, 678, 1389, 50983]

SITE_SCHEMA = """
    icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz,
    outtime timestamp_ntz, los_hours double, age bigint, care_unit string, acuity int,
    weight_kg float, ventilated boolean, referral string, urine_litres double, peak_lactate double,
    prior_stays bigint, hospital string
"""
MODEL_SCHEMA = """
    model_name string, frame_name string,
    inputs array<struct<source_column: string, category: string, fill_value: double>>,
    layers array<struct<weights: array<array<float>>, bias: array<float>>>
"""
LOG_SCHEMA = "run_id string, epoch int, metric string, metric_value double, logged_at timestamp_ntz"


class RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def skewed(self, hot_value, values):
        return hot_value if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        # DST transitions in New York occur on the nights following these two evenings.
        pre_dst_times = datetime(2021, 3, 13, 20), datetime(2021, 11, 6, 20)
        return self.mostly(
            HOT_KEY_START_TIME + self.uniform(-200, 100) * DAY, *pre_dst_times
        )

    def near(self, anchor: datetime | None) -> datetime | None:
        boundary_offsets = [
            hours * DAY / 24 + ticks * TICK
            for hours in (0, 6, 24, 48)
            for ticks in (-1, 0, 1)
        ]
        offset = (
            self.choice(boundary_offsets)
            if self.random() < 0.4
            else self.uniform(-0.2, 2.5) * DAY
        )
        return None if self.random() < 0.03 else (anchor or HOT_KEY_START_TIME) + offset

    def measure(self) -> float | None:
        return self.mostly(self.randrange(800) / 4, None, math.nan, 0.0, -3.5, 9999.0)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = RandomDataGenerator(7)
    patients = _make_patients(rng)
    admissions = _make_admissions(rng, patients["subject_id"].to_pylist())
    stays = _make_stays(rng, admissions.to_pylist())
    codes = [
        (code, "a title")
        for code in [*KNOWN_CODES, "25000", "41499", "41499", "UNUSED"]
    ]
    return {
        "patients": patients,
        "admissions": admissions,
        "icustays": stays,
        "d_icd_diagnoses": make_arrow_table(
            "icd9_code string, long_title string", codes
        ),
        "diagnoses_icd": _make_diagnoses(rng, admissions["hadm_id"].to_pylist()),
        "labevents": _make_readings(
            rng, admissions.select(["hadm_id", "admittime"]), LAB_ITEMS
        ),
        "chartevents": _make_readings(
            rng, stays.select(["icustay_id", "intime"]), VITAL_ITEMS
        ),
        "site_extract": _make_site_extract(rng),
        "saved_models": _make_saved_models(rng),
        "run_scalars": _make_run_scalars(rng),
        "events": _make_events(rng),
    }


def _make_patients(rng: RandomDataGenerator) -> pa.Table:
    birth_dates = [
        None,
        datetime(1901, 12, 31),
        datetime(2150, 1, 1),
        datetime(2170, 6, 1),
    ]
    genders = ["M", "M", "F", "F", "m", "M ", None]
    rows = [
        (HOT_PATIENT + n, rng.choice(genders), rng.choice(birth_dates))
        for n in range(70)
    ]
    return make_arrow_table("subject_id bigint, gender string, dob timestamp_ntz", rows)


def _make_admissions(rng: RandomDataGenerator, subject_ids: list[int]) -> pa.Table:
    rows = [(HOT_ADMISSION, HOT_PATIENT, HOT_KEY_START_TIME, *EDGE_CASE_STRINGS[1:5])]
    for n in range(1, 120):
        subject_id = rng.mostly(rng.skewed(HOT_PATIENT, subject_ids), -1)
        admit_time = rng.mostly(rng.moment(), None)
        rows.append(
            (
                HOT_ADMISSION + n,
                subject_id,
                admit_time,
                *rng.choices(EDGE_CASE_STRINGS, k=4),
            )
        )
    schema = """
        hadm_id bigint, subject_id bigint, admittime timestamp_ntz, ethnicity string,
        admission_type string, insurance string, marital_status string
    """
    return make_arrow_table(schema, rows)


def _make_stays(rng: RandomDataGenerator, admissions: list[dict]) -> pa.Table:
    edge_case_seconds = [
        None,
        None,
        0,
        17.999,
        18,
        522,
        -18,
        -17.5,
        2592000,
        2592017.9,
        2592018,
        1e8,
    ]
    rows = [
        (
            HOT_STAY,
            HOT_PATIENT,
            HOT_ADMISSION,
            HOT_KEY_START_TIME,
            HOT_KEY_START_TIME + DAY / 4,
            "ward",
        )
    ]
    for n in range(1, 240):
        admission = rng.skewed(admissions[0], admissions)
        subject_id = rng.mostly(admission, *admissions)["subject_id"]
        hadm_id = rng.mostly(admission["hadm_id"], None, -1)
        start = rng.near(admission["admittime"])
        seconds = (
            rng.choice(edge_case_seconds)
            if rng.random() < 0.3
            else rng.uniform(1e4, 1e6)
        )
        end = (
            None
            if seconds is None
            else (start or HOT_KEY_START_TIME) + timedelta(seconds=seconds)
        )
        rows.append(
            (
                HOT_STAY + 3 * n,
                subject_id,
                hadm_id,
                start,
                end,
                rng.choice(EDGE_CASE_STRINGS[:6]),
            )
        )
    schema = """
        icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz,
        outtime timestamp_ntz, first_careunit string
    """
    return make_arrow_table(schema, rows)


def _make_diagnoses(rng: RandomDataGenerator, admission_ids: list[int]) -> pa.Table:
    parent_ids = [*admission_ids[:100], -1]
    codes = KNOWN_CODES + UNKNOWN_CODES
    rows = [
        (rng.skewed(HOT_ADMISSION, parent_ids), n, rng.skewed("4139", codes))
        for n in range(600)
    ]
    return make_arrow_table(
        "hadm_id bigint, seq_num int, icd9_code string", rng.with_repeats(rows)
    )


def _make_readings(
    rng: RandomDataGenerator, parent_table: pa.Table, item_ids: list[int]
) -> pa.Table:
    parent_rows = [tuple(record.values()) for record in parent_table.to_pylist()]
    rows = []
    for n in range(len(parent_rows) * 20):
        parent_id, start_time = rng.mostly(
            rng.skewed(parent_rows[0], parent_rows), (None, None), (-1, None)
        )
        chart_time = rng.near(start_time)
        store_time = rng.mostly(
            chart_time, None, None, datetime(2204, 1, 1), datetime(2204, 5, 1)
        )
        unit = rng.choice(["mg", "MG", None])
        text = rng.mostly(None, "", "see note")
        rows.append(
            (
                n,
                parent_id,
                rng.choice(item_ids),
                chart_time,
                store_time,
                rng.measure(),
                unit,
                text,
            )
        )
    schema = f"""
        row_id bigint, {parent_table.column_names[0]} bigint, itemid bigint, charttime timestamp_ntz,
        storetime timestamp_ntz, valuenum double, valueuom string, valuetext string
    """
    return make_arrow_table(schema, rng.with_repeats(rows))


def _make_site_extract(rng: RandomDataGenerator) -> pa.Table:
    rows = []
    for n in range(500):
        acuity = rng.randrange(12)
        start = rng.mostly(rng.moment(), None, datetime(2204, 1, 1))
        los_hours = rng.skewed(48.0, [5 + 20 * acuity + rng.uniform(0, 30)])
        rows.append(
            (
                *(BIGINT_BASE + 7 * n, BIGINT_BASE + n // 2, rng.mostly(n, None)),
                *(start, rng.mostly(rng.moment(), None, datetime(2204, 2, 1) - TICK)),
                rng.mostly(los_hours, None, math.nan, 0.0, -1.0, 720.0, 720.001),
                *(
                    rng.mostly(rng.randrange(18, 90), None),
                    rng.choice(EDGE_CASE_STRINGS[:7]),
                ),
                *(
                    rng.mostly(acuity, None),
                    rng.mostly(rng.uniform(40, 120), None, math.nan),
                ),
                *(rng.random() < 0.4, rng.choice(EDGE_CASE_STRINGS)),
                *(
                    rng.mostly(rng.uniform(0, 3), math.nan),
                    rng.choice([None, math.nan, 1.5, 2]),
                ),
                *(
                    rng.mostly(0, None, 1, 9),
                    rng.skewed("north", [None, "Unknown", "south"]),
                ),
            )
        )
    return make_arrow_table(SITE_SCHEMA, rng.sample(rows, len(rows)))


def _make_saved_models(rng: RandomDataGenerator) -> pa.Table:
    def make_model(
        name: str,
        frame_name: str,
        numeric_cols: list[str],
        categorical_cols: list[str],
        *hidden_sizes: int,
    ) -> tuple:
        inputs = [(column, None, rng.uniform(0, 9)) for column in numeric_cols]
        inputs += [
            (column, category, None)
            for column in categorical_cols
            for category in [*EDGE_CASE_STRINGS[1::2], "Unknown"]
        ]
        inputs = rng.with_repeats([*inputs, (categorical_cols[0], "never seen", None)])
        layers = [
            ([random_weights(n_in) for _ in range(n_out)], random_weights(n_out))
            for n_in, n_out in pairwise([len(inputs), *hidden_sizes, 1])
        ]
        return name, frame_name, inputs, layers

    def random_weights(count: int) -> list[float]:
        return [rng.uniform(-0.3, 0.4) for _ in range(count)]

    bedside_cols = [
        "avg_heart_rate",
        "avg_sbp",
        "avg_dbp",
        "avg_temp",
        "age",
        "is_male",
    ]
    stay_cols = [
        *bedside_cols,
        "num_diagnoses",
        "has_diabetes",
        "has_cardiac",
        "avg_glucose",
        "avg_lactate",
    ]
    site_cols = [
        "age",
        "acuity",
        "weight_kg",
        "ventilated",
        "urine_litres",
        "peak_lactate",
    ]
    rows = [
        make_model(
            "stay_deep", "stay_features", stay_cols, ["ethnicity", "insurance"], 9, 7, 5
        ),
        make_model("stay_small", "stay_features", stay_cols, ["marital_status"]),
        make_model(
            "stay_bedside", "stay_features", bedside_cols, ["admission_type"], 4
        ),
        make_model(
            "site_deep",
            "site_extract",
            site_cols,
            ["care_unit", "referral", "hospital"],
            9,
            7,
            5,
        ),
        make_model("site_small", "site_extract", site_cols, ["care_unit"], 4, 3),
    ]
    return make_arrow_table(MODEL_SCHEMA, rows)


def _make_run_scalars(rng: RandomDataGenerator) -> pa.Table:
    run_ids = ["a/b=c", "", "A", "a", "short"]
    metrics = ["Loss/train", "Loss/val", "RMSE/val"]
    rows = [
        ("diverged", epoch, "Loss/val", math.nan, HOT_KEY_START_TIME)
        for epoch in range(1, 5)
    ]
    rows += [
        ("endless", 1, "Loss/val", math.inf, HOT_KEY_START_TIME),
        ("other", 1, "lr", 0.1, HOT_KEY_START_TIME),
    ]
    for _ in range(700):
        run_id, epoch = rng.skewed("busy", run_ids), rng.randrange(1, 30)
        value = rng.mostly(float(rng.randrange(4) - epoch // 3), math.nan)
        logged_at = HOT_KEY_START_TIME + rng.randrange(2) * DAY
        rows.append(
            (
                run_id,
                epoch,
                rng.mostly(rng.choice(metrics), "loss/val"),
                value,
                logged_at,
            )
        )
    return make_arrow_table(LOG_SCHEMA, rng.with_repeats(rows))


def _make_events(rng: RandomDataGenerator) -> pa.Table:
    user_ids = [None, *range(20)]
    event_types = [None, "view", "View", "buy"]
    rows = [
        (
            n,
            rng.near(HOT_KEY_START_TIME),
            rng.skewed(1, user_ids),
            rng.choice(event_types),
            rng.measure(),
        )
        for n in range(400)
    ]
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
    return make_arrow_table(schema, rng.with_repeats(rows))
