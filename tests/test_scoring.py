"""Test scoring and evaluation jobs against a reference forward pass on the same rows."""

import math
from collections import Counter
from dataclasses import replace
from datetime import datetime, time, timedelta

import numpy as np
import pyarrow as pa
import pytest
from stayspark.learning.model import Model, get_model_by_name
from stayspark.learning.network import Network
from stayspark.operators.vectors import ModelInput
from stayspark.plans import scoring
from stayspark.plans.inputs import load_saved_model
from stayspark.presets import CATEGORICAL_FEATURES, FEATURES, VITALS_WINDOW
from tests import brute_force
from tests.brute_force import (
    category,
    group_rows,
    get_labels,
    compute_mae_and_rmse,
    predict_rows,
)
from tests.support import (
    NO_BROADCAST_CONF,
    append_parquet_file,
    assert_same_rows,
    get_data_dir,
    make_df,
    collect_records,
    collect_sorted_rows,
    session_settings,
    run_reference_query,
    read_arrow_table,
)


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_data_dir("sf0.001")


def zip_with_predictions(tables_dir: str, model_name: str, rows: list[dict]):
    return zip(
        rows,
        predict_rows(brute_force.saved_model(tables_dir, model_name), rows),
        strict=True,
    )


def compute_group_metrics(model: dict, rows: list[dict]) -> tuple:
    means = get_labels(rows).mean(), predict_rows(model, rows).mean()
    return len(rows), *means, *compute_mae_and_rmse(model, rows)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_score_open_stays(spark, odd_dir, settings):
    stays = [
        row
        for row in collect_records(run_reference_query(odd_dir, "described_stays"))
        if not row["outtime"]
    ]
    expected = [
        (
            *(stay[name] for name in ("icustay_id", "intime", "first_careunit")),
            sum(stay[name] is None for name in FEATURES),
            hours,
        )
        for stay, hours in zip_with_predictions(odd_dir, "stay_deep", stays)
    ]
    with session_settings(spark, settings):
        assert_same_rows(scoring.score_open_stays(spark, odd_dir), expected)


def test_daily_predictions(spark, odd_dir):
    stays = {
        stay["icustay_id"]: stay
        for stay in collect_records(run_reference_query(odd_dir, "described_stays"))
    }
    days = [
        stays[day["icustay_id"]] | day
        for day in collect_records(run_reference_query(odd_dir, "daily_vitals"))
        if any(day[name] is not None for name in VITALS_WINDOW.concepts)
    ]
    n_vitals = Counter(
        (reading["owner_id"], 1 + reading["micros"] // 86_400_000_000)
        for reading in collect_records(run_reference_query(odd_dir, "readings"))
        if reading["feature_name"] in VITALS_WINDOW.concepts
        and None not in (reading["valuenum"], reading["micros"])
    )
    expected = [
        (
            day["icustay_id"],
            day["stay_day"],
            n_vitals[day["icustay_id"], day["stay_day"]],
            hours,
        )
        for day, hours in zip_with_predictions(odd_dir, "stay_bedside", days)
    ]
    assert_same_rows(scoring.daily_predictions(spark, odd_dir), expected)


def test_score_saved_frame_applies_each_matching_model(spark, tables_dir):
    rows = collect_records(read_arrow_table(tables_dir, "site_extract"))
    expected = [
        (name, row["icustay_id"], hours)
        for name in ("site_deep", "site_small")
        for row, hours in zip_with_predictions(tables_dir, name, rows)
    ]
    assert_same_rows(scoring.score_saved_frame(spark, tables_dir), expected)


def test_model_losses(spark, odd_dir):
    stays = brute_force.usable_stays(odd_dir)
    expected = []
    for name in ("stay_deep", "stay_small", "stay_bedside"):
        errors = predict_rows(
            brute_force.saved_model(odd_dir, name), stays
        ) - get_labels(stays)
        mse, mae, huber = (
            loss(errors).mean() for loss in brute_force.ELEMENTWISE_LOSSES.values()
        )
        expected.append(
            (name, len(stays), mse, math.sqrt(mse), mae, huber, get_labels(stays).std())
        )
    assert_same_rows(scoring.model_losses(spark, odd_dir), expected)


def test_errors_by_subgroup(spark, odd_dir):
    model = brute_force.saved_model(odd_dir, "stay_deep")
    stays = brute_force.usable_stays(odd_dir)
    stacked = [
        stay | {"in": (name, category(stay[name]))}
        for name in CATEGORICAL_FEATURES
        for stay in stays
    ]
    groups = group_rows(stacked, lambda stay: stay["in"])
    expected = [
        (*group, *compute_group_metrics(model, rows)) for group, rows in groups.items()
    ]
    assert_same_rows(scoring.errors_by_subgroup(spark, odd_dir), expected)


def test_errors_by_decile(spark, odd_dir):
    bins = dict(collect_sorted_rows(run_reference_query(odd_dir, "binned_saved_rows")))
    groups = group_rows(
        brute_force.load_valid_site_rows(odd_dir), lambda row: bins[row["icustay_id"]]
    )
    expected = [
        (
            name,
            bin_no,
            *compute_group_metrics(brute_force.saved_model(odd_dir, name), rows),
        )
        for name in ("site_deep", "site_small")
        for bin_no, rows in groups.items()
    ]
    assert_same_rows(scoring.errors_by_decile(spark, odd_dir), expected)


def test_largest_errors(spark, odd_dir):
    predictions = zip_with_predictions(
        odd_dir, "site_deep", brute_force.load_valid_site_rows(odd_dir)
    )
    rows = [row | {"predicted": hours} for row, hours in predictions]
    rows.sort(
        key=lambda row: (-abs(row["predicted"] - row["los_hours"]), row["icustay_id"])
    )
    expected = [
        (hospital, rank, row["icustay_id"], row["los_hours"], row["predicted"])
        for hospital, ranked_rows in group_rows(
            rows, lambda row: category(row["hospital"])
        ).items()
        for rank, row in enumerate(ranked_rows[:10], start=1)
    ]
    assert_same_rows(scoring.largest_errors(spark, odd_dir), expected)


def test_input_reliance(spark, tables_dir):
    model = brute_force.saved_model(tables_dir, "site_deep")
    rows = brute_force.load_valid_site_rows(tables_dir)
    baseline_rmse = compute_mae_and_rmse(model, rows)[1]
    expected = [
        (
            name,
            len(rows),
            baseline_rmse,
            compute_mae_and_rmse(model, [row | {name: None} for row in rows])[1],
        )
        for name in {model_input["source_column"] for model_input in model["inputs"]}
    ]
    assert_same_rows(scoring.input_reliance(spark, tables_dir), expected)


def test_model_round_trips_as_saved_models_row(spark, odd_dir, folder):
    model = load_saved_model(spark, odd_dir, "site_deep")
    model.save(folder / "model.parquet")
    [row] = collect_records(spark.read.parquet(str(folder / "model.parquet")))
    assert row == brute_force.saved_model(odd_dir, "site_deep")
    loaded = Model.load(folder / "model.parquet")
    assert loaded.inputs == model.inputs
    assert np.array_equal(loaded.network.parameters, model.network.parameters)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda model: model["inputs"].pop(), "Layer 0"),
        (lambda model: model["layers"][1]["bias"].pop(), "Layer 1"),
        (lambda model: model["layers"][1]["weights"][0].pop(), "Layer 1"),
        (lambda model: model["layers"][2].update(weights=None), "Layer 2"),
        (lambda model: model["layers"].pop(), "one unit"),
        (lambda model: model["layers"].clear(), "one unit"),
        (lambda model: model["layers"][2].update(bias=[None]), "not finite"),
    ],
)
def test_rejects_model_with_invalid_layers(spark, odd_dir, damage, complaint):
    model = brute_force.saved_model(odd_dir, "site_small")
    damage(model)
    table = pa.Table.from_pylist(
        [model], read_arrow_table(odd_dir, "saved_models").schema
    )
    with pytest.raises(ValueError, match=complaint):
        get_model_by_name(spark.createDataFrame(table), "site_small")


def test_rejects_unknown_model_and_missing_feature_columns(spark, odd_dir):
    with pytest.raises(ValueError, match="named 'absent'"):
        scoring.largest_errors(spark, odd_dir, "absent")
    with pytest.raises(ValueError, match="lacks the feature column"):
        scoring.largest_errors(spark, odd_dir, "stay_deep")


def test_score_saved_frame_supports_many_models(spark, odd_dir, tmp_path):
    base_model = brute_force.saved_model(odd_dir, "site_small")
    rows = read_arrow_table(odd_dir, "site_extract")
    models = [base_model | {"model_name": f"copy {i}"} for i in range(65)]
    schema = read_arrow_table(odd_dir, "saved_models").schema
    append_parquet_file(tmp_path, "saved_models", pa.Table.from_pylist(models, schema))
    append_parquet_file(tmp_path, "site_extract", rows[:1])
    [(row, hours)] = zip_with_predictions(
        odd_dir, "site_small", collect_records(rows[:1])
    )
    expected = [(model["model_name"], row["icustay_id"], hours) for model in models]
    assert_same_rows(scoring.score_saved_frame(spark, str(tmp_path)), expected)


def test_model_supports_duplicate_inputs(spark):
    inputs = (
        ModelInput("unit", "a"),
        ModelInput("beds", fill_value=2.0),
        ModelInput("unit", "b"),
    )
    model = Model("twice", "frame", inputs * 2, Network((6, 1), 10.0 ** np.arange(7)))
    df = make_df(spark, "unit string, beds int", [("a", None), ("b", 3), ("c", 0)])
    assert collect_sorted_rows(df.select(model.prediction(df))) == [
        (1e6,),
        (1021021,),
        (1130130,),
    ]


def test_bed_census(spark, tables_dir):
    stays = collect_records(run_reference_query(tables_dir, "described_stays"))
    stays = [stay for stay in stays if stay["intime"] and stay["outtime"]]
    max_outtime = max(stay["outtime"] for stay in stays)
    observed = Counter()
    predicted = Counter()
    for stay, hours in zip_with_predictions(tables_dir, "stay_deep", stays):
        end_times = (observed, stay["outtime"]), (
            predicted,
            stay["intime"] + timedelta(hours=hours),
        )
        for counts, end_time in end_times:
            midnight = datetime.combine(stay["intime"], time())
            while midnight < end_time and midnight <= max_outtime:
                counts[stay["first_careunit"], midnight.date()] += (
                    midnight >= stay["intime"]
                )
                midnight += timedelta(days=1)
    expected = [(*key, observed[key], predicted[key]) for key in observed + predicted]
    assert_same_rows(scoring.bed_census(spark, tables_dir), expected)
