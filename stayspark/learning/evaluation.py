"""Score DataFrames with saved models and analyze their prediction errors."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
)

from stayspark.functions import losses
from stayspark.functions.columns import column
from stayspark.learning.model import Model
from stayspark.learning.packing import PackedRowLayout, arrow_to_matrix
from stayspark.operators.profiles import aggregate_to_rows
from stayspark.operators.quantiles import exact_quantiles


def predict_with_models(
    df: DataFrame,
    models: Sequence[Model],
    output_col: str,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Predict into ``output_col`` in one scan, returning a row per input row and ``model_name``."""
    outputs = array(
        *(struct(lit(model.name), model.prediction(df)) for model in models)
    )
    typed_outputs = outputs.cast(
        "array<struct<model_name: string, prediction: double>>"
    )
    return df.select(
        *passthrough_cols, inline(typed_outputs).alias("model_name", output_col)
    )


def compare_models(df: DataFrame, models: Sequence[Model], label_col: str) -> DataFrame:
    """Compute each model's losses over all rows, plus the RMSE of a mean-label baseline."""
    predictions = predict_with_models(
        df, models, "prediction", column(label_col).alias("label")
    )
    # Null-label placeholder rows don't affect the metrics, but keep models listed on empty input.
    model_names = pa.table(
        {"model_name": pa.array([model.name for model in models], pa.string())}
    )
    padded = predictions.unionByName(df.sparkSession.createDataFrame(model_names), True)
    error = col("prediction") - col("label")
    return padded.groupBy("model_name").agg(
        count("label").alias("n_rows"),
        losses.mse(error).alias("mse"),
        losses.rmse(error).alias("rmse"),
        losses.mae(error).alias("mae"),
        losses.smooth_l1(error).alias("smooth_l1"),
        stddev_pop("label").alias("baseline_rmse"),
    )


def summarize_errors_by_group(
    df: DataFrame, group_cols: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the row count, mean label, mean prediction, MAE and RMSE for each group."""
    error = column(prediction_col) - column(label_col)
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        avg(column(label_col)).alias("mean_label"),
        avg(column(prediction_col)).alias("mean_predicted"),
        losses.mae(error).alias("mae"),
        losses.rmse(error).alias("rmse"),
    )


def get_worst_predictions(
    df: DataFrame,
    group_col: str,
    key_col: str,
    label_col: str,
    prediction_col: str,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` rows per group by absolute error, with an ``error_rank`` column.

    Ties are broken by ascending key. Spark applies the rank limit within each partition before the
    shuffle, so even a skewed group sends only ``top_n`` rows per partition to its task.
    """
    error = F.abs(column(prediction_col) - column(label_col))
    rank = row_number().over(
        Window.partitionBy(column(group_col)).orderBy(error.desc(), column(key_col))
    )
    return df.withColumn("error_rank", rank).filter(col("error_rank") <= top_n)


def compute_prediction_interval(
    calibration_df: DataFrame, label_col: str, prediction_col: str, coverage: float
) -> tuple[Column, Column]:
    """Return lower and upper bounds that contain the label in ``coverage`` of the calibration rows.

    The bounds offset the prediction by exact quantiles of the residuals, which also corrects for
    model bias. The calibration rows are scanned several times and should be held out from training.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage!r}")
    tail_prob = (1 - Fraction(str(coverage))) / 2
    residual = column(label_col) - column(prediction_col)
    [quantiles] = exact_quantiles(
        calibration_df, [residual], [tail_prob, 1 - tail_prob]
    )
    if not quantiles:
        raise ValueError("There are no rows to calibrate on")
    return (
        column(prediction_col) + quantiles[0].value,
        column(prediction_col) + quantiles[1].value,
    )


def compute_ablation_importance(
    df: DataFrame, model: Model, label_col: str
) -> DataFrame:
    """Compute the model's RMSE with all features, and with each ``source_column`` null in turn.

    Each row is read and packed once. The task then ablates one column at a time and rescores only
    the rows that change. A column without a fill value cannot be missing, so its ablated RMSE is
    null.
    """
    layout = PackedRowLayout(model.inputs)
    packed = layout.pack(df, "double")
    network = model.network
    unpack = layout.unpacker()
    missing_row = layout.all_missing()
    imputable_cols = list(
        dict.fromkeys(compress(layout.source_columns, ~np.isnan(missing_row)))
    )
    masks = [np.equal(layout.source_columns, name) for name in imputable_cols]

    @arrow_udf("array<double>")
    def predict_with_ablations(arrays: pa.Array) -> pa.Array:
        rows = arrow_to_matrix(arrays)
        network_f64 = network.astype(np.float64)
        predictions = np.tile(
            network_f64.predict(rows, unpack)[:, None], 1 + len(masks)
        )
        for i, mask in enumerate(masks, start=1):
            ablated = np.where(mask, missing_row, rows)
            changed = (ablated != rows).any(axis=1)
            predictions[changed, i] = network_f64.predict(ablated[changed], unpack)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * predictions.shape[1]
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    scored_df = df.select(predict_with_ablations(packed), column(label_col)).toDF(
        "predictions", "label"
    )
    full_rmse, *ablated_rmses = (
        losses.rmse(col("predictions")[i] - col("label")) for i in range(1 + len(masks))
    )
    rmse_by_column = dict.fromkeys(layout.source_columns, lit(None).cast("double"))
    rmse_by_column.update(zip(imputable_cols, ablated_rmses, strict=True))
    metrics = {
        name: {"n_rows": count("*"), "rmse_full": full_rmse, "rmse_withheld": rmse}
        for name, rmse in rmse_by_column.items()
    }
    return aggregate_to_rows(scored_df, "source_column", metrics)
