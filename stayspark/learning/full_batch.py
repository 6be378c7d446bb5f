"""Full-batch training from whole-table sums, so results do not depend on partitioning."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from stayspark.functions.columns import column
from stayspark.functions.losses import normalize_loss_name
from stayspark.learning.model import Model
from stayspark.learning.network import BLOCK_ROWS, AdamW, Network, Vectors
from stayspark.learning.packing import PackedRowLayout, RowUnpacker, arrow_to_matrix
from stayspark.learning.shards import Rows, Shard, Shards, Totals
from stayspark.operators.datasets import Dataset
from stayspark.operators.sizing import repartition_if_small
from stayspark.operators.splits import TRAIN

# Gradients below this magnitude are rounding noise and are reported as zero.
GRADIENT_TOLERANCE = 1e-9
# Rows aggregated per task. Affects the sums only through floating-point rounding.
SHARD_ROWS = 2**15

# Maps input vectors and their labels to a vector of sums over those rows.
RowSumFn = Callable[[Vectors, np.ndarray], np.ndarray]


def compute_gradient_table(
    dataset: Dataset, network: Network, losses: Sequence[str]
) -> DataFrame:
    """Compute the per-parameter ``gradient`` of each mean training loss in a single pass.

    Parameters are identified by ``layer_no``, ``unit_no`` and ``input_no`` (-1 for a bias).
    """
    network = network.astype(np.float64)
    losses = [normalize_loss_name(name) for name in losses]

    def sum_gradients(features: Vectors, labels: np.ndarray) -> np.ndarray:
        mean_gradients = [
            network.gradient(features, labels, loss)[1] for loss in losses
        ]
        return np.concatenate(mean_gradients) * len(labels)

    param_index = _build_parameter_index(network)
    table = pa.concat_tables(
        param_index.add_column(0, "loss_type", pa.repeat(loss, len(param_index)))
        for loss in losses
    )
    indexed_table = table.append_column("place", [range(len(table))])
    index_df = dataset.frame.sparkSession.createDataFrame(indexed_table)
    mean = col("mean")
    gradient = (
        when(F.abs(mean) < GRADIENT_TOLERANCE, 0.0).otherwise(mean).alias("gradient")
    )
    return (
        _compute_training_means(dataset, sum_gradients)
        .join(index_df, "place")
        .select(*table.column_names, gradient)
    )


def refine(
    dataset: Dataset,
    model: Model,
    steps: int,
    learning_rate: float,
    weight_decay: float,
) -> tuple[Model, DataFrame]:
    """Fine-tune a model with full-batch AdamW on the training MSE, in double precision.

    Returns the updated model and a history of ``mse`` and ``weight_norm`` by ``step_no``, from 0.
    """
    optimizer = AdamW.fresh(model.network, np.float64)
    history = []
    with Shards(dataset, SHARD_ROWS, element_type="double") as shards:
        if not shards.n_train:
            raise ValueError("There are no training rows")
        unpack = shards.packing.unpacker()
        for step in range(steps + 1):
            totals = shards.total(
                partial(_compute_shard_gradient, optimizer.network, unpack)
            )
            means = totals["loss_and_gradient"] / shards.n_train
            history.append(
                (step, means[0], np.linalg.norm(optimizer.network.parameters))
            )
            if step < steps:
                optimizer.step(means[1:], learning_rate, weight_decay)
    schema = pa.schema(
        {"step_no": pa.int32(), "mse": pa.float64(), "weight_norm": pa.float64()}
    )
    table = pa.table(list(zip(*history, strict=True)), schema=schema)
    refined = replace(model, network=optimizer.network)
    return refined, dataset.frame.sparkSession.createDataFrame(table)


def _compute_training_means(dataset: Dataset, sum_fn: RowSumFn) -> DataFrame:
    """Compute the training ``mean`` at each index (``place``) of ``sum_fn``'s output in one scan."""
    train_df = dataset.frame.filter(dataset.side == TRAIN)
    if train_df.isEmpty():
        raise ValueError("There are no training rows")
    layout = PackedRowLayout(dataset.inputs)
    packed = layout.pack(train_df, "double")
    label = column(dataset.label).cast("double")
    unpack = layout.unpacker()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_rows = 0.0, 0
        for batch in batches:
            total += _sum_in_blocks(
                sum_fn, unpack, Rows(arrow_to_matrix(batch[0]), batch[1].to_numpy())
            )
            n_rows += len(batch)
        if n_rows:
            yield pa.record_batch({"n_rows": [n_rows], "sums": [total]})

    packed_df = repartition_if_small(train_df, dataset.key).select(
        packed.alias("packed"), label.alias("label")
    )
    partial_sums = packed_df.mapInArrow(
        sum_partition, "n_rows bigint, sums array<double>"
    )
    by_index = partial_sums.select(
        "n_rows", posexplode("sums").alias("place", "sum")
    ).groupBy("place")
    return by_index.agg((F.sum("sum") / F.sum("n_rows")).alias("mean"))


def _sum_in_blocks(sum_fn: RowSumFn, unpack: RowUnpacker, rows: Rows) -> np.ndarray:
    blocks = (
        slice(start, start + BLOCK_ROWS)
        for start in range(0, len(rows.labels), BLOCK_ROWS)
    )
    return sum(
        sum_fn(unpack(rows.packed[block]), rows.labels[block]) for block in blocks
    )


def _compute_shard_gradient(
    network: Network, unpack: RowUnpacker, shard: Shard
) -> Totals:
    def sum_loss_and_gradient(features: Vectors, labels: np.ndarray) -> np.ndarray:
        loss, gradient = network.gradient(features, labels, "mse")
        return np.append(loss, gradient * len(labels))

    return {
        "loss_and_gradient": _sum_in_blocks(sum_loss_and_gradient, unpack, shard.train)
    }


def _build_parameter_index(network: Network) -> pa.Table:
    """Map each index of the network's flat parameter vector to its layer, unit and input."""
    layer_no, unit_no, input_no = np.empty((3, network.parameters.size), np.int32)
    indices_by_layer = network.layers(np.arange(network.parameters.size))
    for layer_idx, (weights, bias) in enumerate(indices_by_layer):
        layer_no[weights] = layer_no[bias] = layer_idx
        unit_no[weights], input_no[weights] = np.indices(weights.shape)
        unit_no[bias], input_no[bias] = np.arange(len(bias)), -1
    return pa.table({"layer_no": layer_no, "unit_no": unit_no, "input_no": input_no})
