"""Analysis of the metrics logged by training runs.

A log has one row per value: ``run_id``, ``epoch``, ``metric``, ``metric_value`` and ``logged_at``.
It is aggregated to one row per run and epoch before any window function is applied, so repeated
epochs do not inflate window partitions. Runs with very many epochs are processed in blocks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    row_number,
    struct,
    when,
)

from stayspark.functions.columns import as_number
from stayspark.operators.joins import salted_lookup_join
from stayspark.operators.profiles import aggregate_to_rows

# Maps each training history column to its metric name in the log.
LOGGED_METRICS = {
    "train_loss": "Loss/train",
    "val_loss": "Loss/val",
    "val_rmse": "RMSE/val",
}
# Maximum number of a run's epochs in a single window partition.
EPOCHS_PER_BLOCK = 65_536


def pivot_history(log_df: DataFrame) -> DataFrame:
    """Pivot the log to one row per run and epoch, with a column per metric and ``is_best``."""
    metric_cols = [
        _latest_metric_value(metric).alias(name)
        for name, metric in LOGGED_METRICS.items()
    ]
    return mark_best_epoch(log_df.groupBy("run_id", "epoch").agg(*metric_cols))


def mark_best_epoch(history_df: DataFrame) -> DataFrame:
    """Add ``is_best``, which is true only for each run's first epoch with the lowest ``val_loss``."""
    loss = as_number(col("val_loss"))
    best_epoch = F.min(when(loss.isNotNull(), struct(loss.alias("loss"), "epoch")))
    if _fits_in_one_block(history_df):
        with_best_df = history_df.withColumn(
            "_best", best_epoch.over(Window.partitionBy("run_id"))
        )
    else:
        with_best_df = salted_lookup_join(
            history_df,
            "run_id",
            history_df.groupBy("run_id").agg(best_epoch.alias("_best")),
        )
    is_best = col("epoch").eqNullSafe(col("_best.epoch")).alias("is_best")
    return with_best_df.select(*history_df.columns, is_best)


def replay_early_stopping(
    log_df: DataFrame, patience_values: Sequence[int]
) -> DataFrame:
    """Simulate early stopping and return the last and best epoch for each run and patience value.

    An epoch is an improvement if its loss is strictly lower than all earlier losses. A run stops
    after ``patience`` consecutive epochs without improvement.
    """
    metric = LOGGED_METRICS["val_loss"]
    val_loss_df = log_df.filter(col("metric") == metric)
    running_best_df = _add_running_best(
        val_loss_df.groupBy("run_id", "epoch").agg(
            _latest_metric_value(metric).alias("loss")
        )
    )

    steps_since_best = col("step") - coalesce("best.step", lit(0))
    stop_conditions = {
        patience: steps_since_best == max(patience, 1) for patience in patience_values
    }
    state = struct("step", "epoch", "best")
    agg_exprs = {
        patience: {"stop": F.min(when(should_stop, state)), "last": F.max(state)}
        for patience, should_stop in stop_conditions.items()
    }
    stopped = col("stop").isNotNull()
    final_state = coalesce("stop", "last")
    return aggregate_to_rows(
        running_best_df, "patience", agg_exprs, by=["run_id"]
    ).select(
        "run_id",
        "patience",
        stopped.alias("stopped"),
        final_state["epoch"].alias("last_epoch"),
        (final_state["step"] - stopped.cast("int")).alias("history_rows"),
        final_state["best"]["epoch"].alias("best_epoch"),
        final_state["best"]["loss"].alias("best_val_loss"),
    )


def _add_running_best(losses: DataFrame) -> DataFrame:
    """Add each epoch's 1-based ``step`` within its run and the ``best`` epoch up to that step."""
    is_single_block = _fits_in_one_block(losses)
    block = lit(0) if is_single_block else floor(col("epoch") / EPOCHS_PER_BLOCK)
    running_window = Window.partitionBy("run_id", "block").orderBy("epoch")
    candidate = when(col("loss") < math.inf, struct("loss", "step", "epoch"))
    running_best_df = (
        losses.withColumn("block", block)
        .withColumn("step", row_number().over(running_window))
        .withColumn("best", F.min(candidate).over(running_window))
    )
    return (
        running_best_df
        if is_single_block
        else _propagate_across_blocks(running_best_df)
    )


def _propagate_across_blocks(running_best_df: DataFrame) -> DataFrame:
    """Propagate each block's step count and best epoch to the later blocks of the same run."""
    block_window = Window.partitionBy("run_id").orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    adjusted_best = col("best").withField("step", col("best.step") + col("offset"))
    block_offsets_df = (
        running_best_df.groupBy("run_id", "block")
        .agg(F.max("step").alias("steps"), F.min("best").alias("best"))
        .withColumn(
            "offset", (F.sum("steps").over(block_window) - col("steps")).cast("int")
        )
        .select(
            "run_id",
            "block",
            "offset",
            F.min(adjusted_best).over(preceding_window).alias("earlier_best"),
        )
    )
    return running_best_df.join(block_offsets_df, ["run_id", "block"]).withColumns(
        {
            "step": col("step") + col("offset"),
            "best": least(adjusted_best, col("earlier_best")),
        }
    )


def _fits_in_one_block(epochs: DataFrame) -> bool:
    # The filter is pushed down to the scan, where Parquet statistics usually avoid reading any data.
    return epochs.filter(~col("epoch").between(0, EPOCHS_PER_BLOCK - 1)).isEmpty()


def _latest_metric_value(metric: str) -> Column:
    """Aggregate to the metric's latest value (the smallest on a tie), or null if it is NaN."""
    # NaN becomes null, which sorts below every negated number and so loses ties.
    sort_key = struct("logged_at", (-as_number(col("metric_value"))).alias("negated"))
    return -F.max(when(col("metric") == metric, sort_key))["negated"]
