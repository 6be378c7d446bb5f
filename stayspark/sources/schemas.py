"""Schema definitions for the input tables."""

from collections.abc import Mapping
from typing import NamedTuple


class TableSchema(NamedTuple):
    """Column types by name. Optional columns may be missing, and extra columns are allowed."""

    required: Mapping[str, str]
    optional: Mapping[str, str] = {}


def _build_readings_schema(key_col: str) -> TableSchema:
    return TableSchema(
        {
            key_col: "bigint",
            "itemid": "bigint",
            "charttime": "timestamp_ntz",
            "valuenum": "double",
        },
        {
            "row_id": "bigint",
            "storetime": "timestamp_ntz",
            "valueuom": "string",
            "valuetext": "string",
        },
    )


SCHEMAS = {
    "patients": TableSchema(
        {"subject_id": "bigint", "gender": "string", "dob": "timestamp_ntz"}
    ),
    "admissions": TableSchema(
        {
            "hadm_id": "bigint",
            "subject_id": "bigint",
            "admittime": "timestamp_ntz",
            "ethnicity": "string",
            "admission_type": "string",
            "insurance": "string",
            "marital_status": "string",
        }
    ),
    "icustays": TableSchema(
        {
            "icustay_id": "bigint",
            "subject_id": "bigint",
            "hadm_id": "bigint",
            "intime": "timestamp_ntz",
            "outtime": "timestamp_ntz",
        },
        {"first_careunit": "string"},
    ),
    "d_icd_diagnoses": TableSchema({"icd9_code": "string"}, {"long_title": "string"}),
    "diagnoses_icd": TableSchema(
        {"hadm_id": "bigint", "icd9_code": "string"}, {"seq_num": "int"}
    ),
    "labevents": _build_readings_schema("hadm_id"),
    "chartevents": _build_readings_schema("icustay_id"),
    "saved_models": TableSchema(
        {
            "model_name": "string",
            "frame_name": "string",
            "inputs": "array<struct<source_column:string,category:string,fill_value:double>>",
            "layers": "array<struct<weights:array<array<float>>,bias:array<float>>>",
        }
    ),
    "run_scalars": TableSchema(
        {
            "run_id": "string",
            "epoch": "int",
            "metric": "string",
            "metric_value": "double",
            "logged_at": "timestamp_ntz",
        }
    ),
    "events": TableSchema(
        {
            "user_id": "bigint",
            "ts": "timestamp_ntz",
            "event_type": "string",
            "value": "double",
        }
    ),
}

# Source types that cast losslessly to each declared type. Zoned timestamps are read in UTC.
COMPATIBLE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp", "date"},
}
