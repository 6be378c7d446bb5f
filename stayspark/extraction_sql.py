"""Feature extraction as a Spark SQL query that can be edited and run instead of the built-in one."""

from stayspark.operators.readings import ReadingWindow
from stayspark.presets import STANDARD_FEATURES, FeatureSet

_FEATURE_QUERY_TEMPLATE = """\
WITH stays AS (
    SELECT icustay_id, subject_id, hadm_id,
        CAST(round(CAST(outtime - intime AS BIGINT) / 3600.0, 2) AS DOUBLE) AS los_hours
    FROM icustays
    WHERE outtime IS NOT NULL
), people AS (
    SELECT subject_id, hadm_id, ethnicity, admission_type, insurance, marital_status,
        CAST(year(admittime) - year(dob) AS BIGINT) AS age,
        if(gender = 'M', 1L, 0L) AS is_male
    FROM admissions JOIN patients USING (subject_id)
), codes AS (
    SELECT hadm_id, icd9_code, try_cast(regexp_replace(icd9_code, '[^0-9]', '') AS BIGINT) AS number
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd9_code)
), diagnoses AS (
    SELECT hadm_id,
        count(DISTINCT icd9_code) AS num_diagnoses{conditions}
    FROM codes
    GROUP BY hadm_id
), labs AS (
{labs}
), vitals AS (
{vitals}
)
SELECT {columns}
FROM stays
LEFT JOIN people USING (subject_id, hadm_id)
LEFT JOIN diagnoses USING (hadm_id)
LEFT JOIN labs USING (hadm_id)
LEFT JOIN vitals USING (icustay_id)
"""
_WINDOW_MEANS_TEMPLATE = """\
    SELECT {window.key}{means}
    FROM {readings} JOIN {owners} USING ({window.key})
    WHERE charttime BETWEEN {window.anchor} AND {window.anchor} + INTERVAL {window.hours} HOURS
        AND itemid IN ({items})
        AND NOT isnan(valuenum)
    GROUP BY {window.key}"""


def build_extraction_sql(features: FeatureSet = STANDARD_FEATURES) -> str:
    """Build a query over the seven source tables equivalent to ``clinical.build_feature_table``.

    The joins are not salted, so skew handling is left to adaptive query execution (AQE).
    """
    condition_exprs = "".join(
        f",\n        count_if(number BETWEEN {low} AND {high}) AS {name}"
        for name, (low, high) in features.conditions.items()
    )
    return _FEATURE_QUERY_TEMPLATE.format(
        conditions=condition_exprs,
        labs=_build_window_means_sql(features.labs, "labevents", "admissions"),
        vitals=_build_window_means_sql(features.vitals, "chartevents", "icustays"),
        columns=",\n    ".join(features.table_columns),
    )


def _build_window_means_sql(
    window: ReadingWindow, readings_table: str, owner_table: str
) -> str:
    ids_by_concept = {
        name: ", ".join(map(str, item_ids)) or "NULL"
        for name, item_ids in window.concepts.items()
    }
    mean_exprs = "".join(
        f",\n        avg(valuenum) FILTER (WHERE itemid IN ({item_ids})) AS {name}"
        for name, item_ids in ids_by_concept.items()
    )
    all_item_ids = ", ".join(ids_by_concept.values()) or "NULL"
    return _WINDOW_MEANS_TEMPLATE.format(
        window=window,
        means=mean_exprs,
        readings=readings_table,
        owners=owner_table,
        items=all_item_ids,
    )
