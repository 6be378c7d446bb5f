"""Check feature drift, prediction intervals and the midnight census against reference values."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from stayspark.functions.times import MICROSECONDS_PER_HOUR
from stayspark.operators.census import compute_midnight_census
from stayspark.operators.drift import compute_population_stability_index
from stayspark.plans.audits import feature_drift
from stayspark.plans.inputs import DEFAULT_CUTOFF
from stayspark.plans.scoring import prediction_intervals
from tests import brute_force
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def stays(odd_dir) -> pd.DataFrame:
    rows = brute_force.load_valid_site_rows(odd_dir)
    predictions = brute_force.predict_rows(
        brute_force.saved_model(odd_dir, "site_deep"), rows
    )
    pdf = pd.DataFrame(rows)
    return pdf.assign(predicted=predictions, later=pdf["intime"] >= DEFAULT_CUTOFF)


def test_psi_matches_hand_computed_values(spark):
    rows = [
        (False, 1.0, "a"),
        (False, None, "a"),
        (True, 1.0, "a"),
        (True, math.nan, "new"),
    ]
    df = make_df(spark, "later boolean, steady double, unit string", rows)
    actual = compute_population_stability_index(df, col("later"), ["steady"], ["unit"])
    assert_same_rows(
        actual, [("steady", 2, 0.0, 0.0), ("unit", 2, 0.75 * math.log(2), 0.5)]
    )


def test_feature_drift_matches_reference(spark, odd_dir, stays):
    expected = []
    for name in [
        *brute_force.SITE_NUMERIC_COLUMNS,
        *brute_force.SITE_CATEGORICAL_COLUMNS,
    ]:
        bins = stays[name].map(repr)
        if name not in ["ventilated", *brute_force.SITE_CATEGORICAL_COLUMNS]:
            edges = np.nanpercentile(stays[name][~stays["later"]], range(10, 100, 10))
            bins = np.where(stays[name].isna(), -1, np.searchsorted(edges, stays[name]))
        baseline, current = pd.crosstab(stays["later"], bins).to_numpy()
        baseline_frac, current_frac = (
            counts.clip(0.5) / counts.sum() for counts in (baseline, current)
        )
        psi = (current_frac - baseline_frac) @ np.log(current_frac / baseline_frac)
        n_unseen = current[baseline == 0].sum()
        expected.append((name, len(current), psi, n_unseen / current.sum()))
    assert_same_rows(feature_drift(spark, odd_dir), expected)


def test_prediction_intervals_match_reference(spark, odd_dir, stays):
    residuals = (stays["los_hours"] - stays["predicted"])[~stays["later"]]
    low, high = np.quantile(residuals, [0.05, 0.95])
    holdout = stays.loc[stays["later"], ["icustay_id", "los_hours", "predicted"]]
    expected = [
        (
            stay_id,
            label,
            pred,
            max(pred + low, 0.0),
            pred + high,
            low <= label - pred <= high,
        )
        for stay_id, label, pred in holdout.itertuples(index=False)
    ]
    assert_same_rows(prediction_intervals(spark, odd_dir), expected)


@pytest.mark.parametrize("job", [feature_drift, prediction_intervals])
def test_raises_without_stays_before_cutoff(spark, job, odd_dir, monkeypatch):
    monkeypatch.setattr(f"{job.__module__}.time_split", lambda *_: lit("val"))
    with pytest.raises(ValueError, match="A side is empty|no rows"):
        job(spark, odd_dir)


def test_midnight_census_includes_start_and_excludes_end(spark):
    day_micros = 24 * MICROSECONDS_PER_HOUR
    rows = [
        (None, -day_micros, day_micros),
        (None, 1 - day_micros, 1),
        ("a", 1, day_micros),
        ("a", day_micros, 0),
        ("a", 0, None),
    ]
    episodes_df = make_df(spark, "unit string, start long, end long", rows)
    actual = compute_midnight_census(
        episodes_df, "unit", col("start"), {"n": col("end")}
    )
    assert_same_rows(
        actual, [(None, date(1969, 12, 31), 1), (None, date(1970, 1, 1), 2)]
    )
