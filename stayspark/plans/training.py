"""Model training jobs. Each run writes its history and model under ``output_dir``."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from stayspark.learning.epochs import TrainingSettings
from stayspark.learning.evaluation import predict_with_models
from stayspark.learning.full_batch import compute_gradient_table, refine
from stayspark.learning.linear import fit_least_squares
from stayspark.learning.runs import Run
from stayspark.learning.training import (
    Fit,
    all_for_training,
    continue_training,
    fit,
    fit_each,
    scored,
)
from stayspark.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    fit_cleaner,
)
from stayspark.operators.datasets import Dataset
from stayspark.operators.run_logs import mark_best_epoch
from stayspark.operators.sizing import repartition_if_small
from stayspark.operators.splits import (
    DEFAULT_SPLIT,
    TRAIN,
    SplitRules,
    stable_hash_split,
)
from stayspark.plans.inputs import (
    DEFAULT_CUTOFF,
    KEY_COL,
    LABEL_COL,
    PREDICTION_COL,
    STANDARD_FRAME_NAME,
    load_saved_model,
    split_by_label,
    split_by_time,
    usable_saved_rows,
)
from stayspark.presets import FEATURE_GROUPS
from stayspark.sources.storage import SharedPath, resolve_output_dir
from stayspark.workflow import (
    FULL_TRAINING,
    FeatureSource,
    prepare_dataset,
    train_stay_length,
)

DEFAULT_TRAINING = TrainingSettings()
ONE_EPOCH = TrainingSettings(epochs=1)
EARLY_STOPPING_SETTINGS = TrainingSettings(epochs=200, patience=5)
WEIGHT_DECAY_SETTINGS = TrainingSettings(weight_decay=0.01)
HYPERPARAMETER_GRID = tuple(
    TrainingSettings(hidden=hidden, learning_rate=rate)
    for hidden in (DEFAULT_TRAINING.hidden, (64, 32))
    for rate in (0.001, 0.01)
)


def stay_length_training(
    spark: SparkSession,
    tables_dir: str,
    sql: str | None = None,
    cache_path: str | None = None,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    split: SplitRules = DEFAULT_SPLIT,
    settings: TrainingSettings = FULL_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a network end to end from the raw tables and return its prediction for each stay."""
    source = FeatureSource(tables_dir, sql, cache_path)
    dataset, result = train_stay_length(
        spark, source, cleaning, split, settings, output_dir
    )
    return _predict_at_best_epoch(dataset, result)


def mlp_fit(
    spark: SparkSession,
    tables_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the default network on the saved frame and return its loss history."""
    result = fit(
        split_by_label(spark, tables_dir),
        settings,
        Run(_get_runs_dir(spark, output_dir)),
    )
    loss_cols = ("train_loss", "val_loss", "val_rmse")
    return result.epochs().select("epoch", "n_train", "n_val", *loss_cols, "is_best")


def fit_early_stopping(
    spark: SparkSession,
    tables_dir: str,
    settings: TrainingSettings = EARLY_STOPPING_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train with early stopping on validation loss and return one row per completed epoch."""
    result = fit(
        split_by_label(spark, tables_dir),
        settings,
        Run(_get_runs_dir(spark, output_dir)),
    )
    flag_cols = ("improved", "in_history", "is_best")
    return result.epochs().select("epoch", "train_loss", "val_loss", *flag_cols)


def resume_training(
    spark: SparkSession,
    tables_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    pause_after: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Pause a training run, resume it using only its run ID, and return the history."""
    runs_dir = _get_runs_dir(spark, output_dir)
    paused = fit(
        split_by_label(spark, tables_dir),
        settings,
        Run(runs_dir),
        stop_after=pause_after,
    )
    resumed = fit(
        split_by_label(spark, tables_dir), settings, Run(runs_dir, paused.run.run_id)
    )
    return mark_best_epoch(resumed.run.history()).drop("run_id", "val_rmse")


def fit_robust_losses(
    spark: SparkSession,
    tables_dir: str,
    losses: Sequence[str | None] = ("huber", "mae"),
    settings: TrainingSettings = WEIGHT_DECAY_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train with losses that are robust to very long stays and return each model's predictions."""
    dataset = split_by_label(spark, tables_dir)
    candidates = [replace(settings, loss=loss) for loss in losses]
    results = fit_each(dataset, candidates, _get_runs_dir(spark, output_dir))
    loss_names = [candidate.loss for candidate in candidates]
    return _predict_with_each_model(
        dataset, dict(zip(loss_names, results, strict=True)), "loss_type"
    )


def settings_search(
    spark: SparkSession,
    tables_dir: str,
    candidates: Sequence[TrainingSettings] = HYPERPARAMETER_GRID,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a hyperparameter search on one split and save the best model by validation RMSE."""
    search_run = Run(_get_runs_dir(spark, output_dir))
    results = fit_each(
        split_by_label(spark, tables_dir), candidates, search_run.folder.parent
    )
    best_result = min(results, key=lambda result: result.best.val_rmse)
    search_run.deliver(best_result.model)
    summary_rows = [
        {
            "setting_no": pa.scalar(setting_no, pa.int32()),
            "n_parameters": result.model.network.parameters.size,
            "n_val": result.best.n_val,
            "best_epoch": pa.scalar(result.best.epoch, pa.int32()),
            "val_rmse": result.best.val_rmse,
            "is_chosen": result is best_result,
        }
        for setting_no, result in enumerate(results, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(summary_rows))


def time_holdout_fit(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the cleaner and the model on pre-cutoff stays only, and validate on later stays."""
    dataset = split_by_time(spark, tables_dir, cutoff)
    result = fit(dataset, settings, Run(_get_runs_dir(spark, output_dir)))
    return _predict_at_best_epoch(dataset, result)


def patient_holdout_fit(
    spark: SparkSession,
    tables_dir: str,
    split: SplitRules = DEFAULT_SPLIT,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Train with a patient-level holdout to measure generalization to unseen patients.

    All of a patient's stays share one split, and the cleaner is fitted on the training split only.
    """
    valid_df = DEFAULT_CLEANING_RULES.keep(FeatureSource(tables_dir).load(spark))
    split_expr = stable_hash_split("subject_id", split)
    inputs = fit_cleaner(valid_df.filter(split_expr == TRAIN)).inputs()
    dataset = Dataset(
        valid_df, KEY_COL, LABEL_COL, split_expr, inputs, STANDARD_FRAME_NAME
    )
    result = fit(dataset, settings, Run(_get_runs_dir(spark, output_dir)))
    return _predict_at_best_epoch(dataset, result)


def feature_group_ablation(
    spark: SparkSession,
    tables_dir: str,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Train with all features and again without each group, to measure its contribution."""
    dataset = prepare_dataset(spark, FeatureSource(tables_dir))
    ablations = {"none": (), **groups}
    candidates = [replace(settings, left_out=columns) for columns in ablations.values()]
    results = dict(
        zip(
            ablations,
            fit_each(dataset, candidates, _get_runs_dir(spark, output_dir)),
            strict=True,
        )
    )
    feature_counts = (
        when(col("left_out") == name, len(results[name].model.inputs))
        for name in results
    )
    return _predict_with_each_model(dataset, results, "left_out").select(
        "left_out",
        KEY_COL,
        coalesce(*feature_counts).alias("n_features"),
        "split",
        LABEL_COL,
        PREDICTION_COL,
    )


def linear_fit(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a least-squares model on pre-cutoff stays as a baseline for deeper networks."""
    dataset = split_by_time(spark, tables_dir, cutoff)
    run = Run(_get_runs_dir(spark, output_dir))
    model = fit_least_squares(dataset, run.run_id)
    run.deliver(model)
    *weights, bias = model.network.parameters.tolist()
    feature_weights = list(zip(dataset.feature_names, weights, strict=True))
    _save_report(
        run.folder / "weights.json", {"bias": bias, "weights": feature_weights}
    )
    return scored(dataset, model, PREDICTION_COL)


def train_epoch(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_small",
    settings: TrainingSettings = ONE_EPOCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a saved network for one more epoch and return its predictions before and after."""
    base_model = load_saved_model(spark, tables_dir, model_name)
    valid_df = usable_saved_rows(spark, tables_dir)
    tuned_model, losses = continue_training(
        valid_df, KEY_COL, LABEL_COL, base_model, settings
    )
    run = Run(_get_runs_dir(spark, output_dir))
    run.deliver(replace(tuned_model, name=run.run_id))
    _save_report(
        run.folder / "losses.json", {"started_from": model_name, "train_loss": losses}
    )
    return valid_df.select(
        KEY_COL,
        LABEL_COL,
        base_model.prediction(valid_df).alias("predicted_before"),
        tuned_model.prediction(valid_df).alias("predicted_after"),
    )


def loss_gradients(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_small",
    losses: Sequence[str] = ("mse", "mae", "huber"),
) -> DataFrame:
    """Compute each loss's full-batch gradient on the saved frame for every weight and bias."""
    model = load_saved_model(spark, tables_dir, model_name)
    dataset = all_for_training(
        usable_saved_rows(spark, tables_dir), KEY_COL, LABEL_COL, model
    )
    return compute_gradient_table(dataset, model.network, losses)


def adamw_full_batch(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = "site_small",
    steps: int = 20,
    learning_rate: float = 0.001,
    weight_decay: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Fine-tune a saved network with full-batch AdamW, which is reproducible across clusters."""
    model = load_saved_model(spark, tables_dir, model_name)
    dataset = all_for_training(
        usable_saved_rows(spark, tables_dir), KEY_COL, LABEL_COL, model
    )
    tuned_model, history_df = refine(dataset, model, steps, learning_rate, weight_decay)
    run = Run(_get_runs_dir(spark, output_dir))
    run.deliver(replace(tuned_model, name=run.run_id))
    return history_df


def _get_runs_dir(spark: SparkSession, output_dir: str | None) -> SharedPath:
    return resolve_output_dir(spark, output_dir, "runs")


def _save_report(path: SharedPath, report: dict) -> None:
    path.publish(json.dumps(report, indent=2).encode())


def _predict_at_best_epoch(dataset: Dataset, result: Fit) -> DataFrame:
    repartitioned = replace(
        dataset, frame=repartition_if_small(dataset.frame, dataset.key)
    )
    predictions_df = scored(repartitioned, result.model, PREDICTION_COL)
    return predictions_df.withColumn("best_epoch", lit(result.best.epoch))


def _predict_with_each_model(
    dataset: Dataset, results: Mapping[str, Fit], name_col: str
) -> DataFrame:
    """Score every row with each named model in a single scan."""
    models = [replace(result.model, name=name) for name, result in results.items()]
    df = repartition_if_small(dataset.frame, KEY_COL)
    split_expr = dataset.side.alias("split")
    predictions_df = predict_with_models(
        df, models, PREDICTION_COL, KEY_COL, split_expr, LABEL_COL
    )
    return predictions_df.select(
        col("model_name").alias(name_col), KEY_COL, "split", LABEL_COL, PREDICTION_COL
    )
