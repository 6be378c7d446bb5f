"""Clinical presets for the standard feature table, and support for custom feature sets."""

from dataclasses import dataclass, field, replace

from stayspark.operators.codes import CodeRanges
from stayspark.operators.readings import ReadingWindow

# Lab item IDs averaged for each feature over an admission's first 24 hours.
LABS_WINDOW = ReadingWindow(
    key="hadm_id",
    anchor="admittime",
    count="lab_count_24h",
    concepts={
        "avg_glucose": (50983,),
        "avg_lactate": (50868,),
        "avg_creatinine": (50912,),
    },
)

# Chart item IDs averaged together for each feature over a stay's first 24 hours.
VITALS_WINDOW = ReadingWindow(
    key="icustay_id",
    anchor="intime",
    count="vitals_count_24h",
    concepts={
        "avg_heart_rate": (211, 220045),
        "avg_sbp": (51, 442, 455, 6701, 220179, 220050),
        "avg_dbp": (456, 443, 220180, 220051),
        "avg_temp": (223761, 678),
    },
)

# Inclusive ICD-9 code ranges. Each feature counts the diagnosis entries in its range.
CONDITION_RANGES = {"has_diabetes": (25000, 25099), "has_cardiac": (41000, 41499)}

# Broader, overlapping ICD-9 ranges for feature exploration.
EXPLORATORY_CODE_RANGES = {
    "endocrine": (24000, 27999),
    "diabetes": (25000, 25099),
    "circulatory": (39000, 45999),
    "cardiac": (41000, 41499),
    "respiratory": (46000, 51999),
    "renal": (58000, 58999),
}

CATEGORICAL_FEATURES = ("ethnicity", "admission_type", "insurance", "marital_status")
DEMOGRAPHIC_FEATURES = ("age", "is_male", *CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class FeatureSet:
    """The code ranges to count and the readings to average. Defaults to the standard features.

    Ranges and item sets may overlap.
    """

    conditions: CodeRanges = field(default_factory=CONDITION_RANGES.copy)
    labs: ReadingWindow = LABS_WINDOW
    vitals: ReadingWindow = VITALS_WINDOW

    def __post_init__(self):
        names = [name.lower() for name in self.table_columns]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"The column names {duplicates} are used more than once")

    @property
    def groups(self) -> dict[str, tuple[str, ...]]:
        """Non-demographic feature names, grouped by source."""
        return {
            "diagnoses": ("num_diagnoses", *self.conditions),
            "labs": tuple(self.labs.concepts),
            "vitals": tuple(self.vitals.concepts),
        }

    @property
    def names(self) -> tuple[str, ...]:
        return (
            *DEMOGRAPHIC_FEATURES,
            *(name for group in self.groups.values() for name in group),
        )

    @property
    def table_columns(self) -> tuple[str, ...]:
        return ("icustay_id", "subject_id", "hadm_id", "los_hours", *self.names)


STANDARD_FEATURES = FeatureSet()
FEATURE_GROUPS = STANDARD_FEATURES.groups
FEATURES = STANDARD_FEATURES.names
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Example of a custom feature set with different code ranges, items and window lengths.
REVISED_FEATURES = FeatureSet(
    {
        f"n_{name}": EXPLORATORY_CODE_RANGES[name]
        for name in ("circulatory", "cardiac", "renal")
    },
    replace(
        LABS_WINDOW,
        hours=48,
        concepts={
            "avg_glucose": (51001,),
            "avg_sodium": (50983,),
            "avg_creatinine": (50912,),
        },
    ),
    replace(
        VITALS_WINDOW,
        hours=12,
        concepts={
            "avg_heart_rate": VITALS_WINDOW.concepts["avg_heart_rate"],
            "avg_sbp": VITALS_WINDOW.concepts["avg_sbp"],
            "avg_cuff_sbp": (455, 220179),
            "avg_breathing": (1389, 224000),
        },
    ),
)
