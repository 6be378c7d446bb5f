"""A network bundled with the feature definitions needed to score a DataFrame."""

import io
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stayspark.learning.network import Network
from stayspark.learning.packing import PackedRowLayout, arrow_to_matrix
from stayspark.operators.vectors import ModelInput
from stayspark.sources.storage import SharedPath, materialize

# Models are collected to the driver and shipped to every task, so limit how many one job applies.
MODELS_PER_JOB = 32

_INPUT_TYPE = pa.struct(
    {"source_column": pa.string(), "category": pa.string(), "fill_value": pa.float64()}
)
_LAYER_TYPE = pa.struct(
    {"weights": pa.list_(pa.list_(pa.float32())), "bias": pa.list_(pa.float32())}
)
_MODEL_SCHEMA = pa.schema(
    {
        "model_name": pa.string(),
        "frame_name": pa.string(),
        "inputs": pa.list_(_INPUT_TYPE),
        "layers": pa.list_(_LAYER_TYPE),
    }
)


@dataclass(frozen=True, eq=False)
class Model:
    """A named network for the ``frame_name`` dataset, with its fill values and categories."""

    name: str
    frame_name: str
    inputs: tuple[ModelInput, ...]
    network: Network

    def prediction(self, df: DataFrame) -> Column:
        """Return the prediction column for a raw batch or streaming DataFrame.

        Rows are packed in the JVM and scored in double precision, one Arrow batch at a time.
        Raises ``ValueError`` if a required input column is missing.
        """
        layout = PackedRowLayout(self.inputs)
        packed = layout.pack(df, "double")
        network, unpack = self.network, layout.unpacker()

        @arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(
                network.astype(np.float64).predict(arrow_to_matrix(rows), unpack)
            )

        return predict(packed)

    def save(self, path: SharedPath) -> None:
        """Write the model to a new Parquet file as a single row of a saved-models table."""
        layers = [
            {"weights": list(weights), "bias": bias}
            for weights, bias in self.network.astype(np.float32).layers()
        ]
        inputs = [model_input._asdict() for model_input in self.inputs]
        table = pa.table(
            [[self.name], [self.frame_name], [inputs], [layers]], schema=_MODEL_SCHEMA
        )
        buffer = io.BytesIO()
        pq.write_table(table, buffer, use_dictionary=False)
        path.publish(buffer.getvalue())

    @classmethod
    def load(cls, path: SharedPath) -> "Model":
        """Read a file written by ``save``."""
        if not path.is_file():
            raise ValueError(f"There is no model file at {path}")
        [model] = _models_from_arrow(pq.read_table(io.BytesIO(path.read_bytes())))
        return model


def get_model_by_name(saved_models: DataFrame, name: str) -> Model:
    """Load the named model from a saved-models table. Exactly one row must match."""
    matches = _models_from_arrow(
        saved_models.filter(col("model_name") == name).toArrow()
    )
    if len(matches) != 1:
        raise ValueError(
            f"Expected one saved model named {name!r}, but found {len(matches)}"
        )
    return matches[0]


def map_model_batches(
    saved_models: DataFrame,
    frame_name: str,
    batch_fn: Callable[[list[Model]], DataFrame],
) -> DataFrame:
    """Apply ``batch_fn`` to batches of the saved models for ``frame_name`` and union the results.

    Each result is materialized before the next batch is loaded, so this scales to any number of
    models.
    """
    models_df = saved_models.filter(col("frame_name") == frame_name)
    names = sorted({name for (name,) in models_df.select("model_name").collect()})

    def process_batch(batch: tuple[str, ...]) -> DataFrame:
        return batch_fn(
            _models_from_arrow(
                models_df.filter(col("model_name").isin(*batch)).toArrow()
            )
        )

    *earlier_batches, last_batch = list(batched(names, MODELS_PER_JOB)) or [()]
    materialized = [materialize(process_batch(batch)) for batch in earlier_batches]
    return reduce(
        lambda left, right: left.union(right), materialized, process_batch(last_batch)
    )


def _models_from_arrow(table: pa.Table) -> list[Model]:
    models = []
    for name, frame_name, input_specs, layers in zip(
        *table.select(_MODEL_SCHEMA.names).columns, strict=True
    ):
        inputs = tuple(ModelInput(**spec) for spec in input_specs.as_py())
        network = _build_validated_network(name.as_py(), len(inputs), layers.values)
        models.append(Model(name.as_py(), frame_name.as_py(), inputs, network))
    return models


def _build_validated_network(
    name: str, n_inputs: int, layers: pa.StructArray
) -> Network:
    widths, param_arrays = [n_inputs], []
    for layer_idx, layer in enumerate(layers):
        weights = layer["weights"].values
        bias = layer["bias"].values
        has_valid_shape = (
            weights
            and bias
            and weights.value_lengths().to_pylist() == widths[-1:] * len(bias)
        )
        if not has_valid_shape:
            raise ValueError(
                f"Layer {layer_idx} of model {name!r} does not fit: each unit needs a bias and "
                f"{widths[-1]} weights"
            )
        widths.append(len(bias))
        param_arrays += [weights.flatten(), bias]
    if not param_arrays or widths[-1] != 1:
        raise ValueError(f"Model {name!r} must end in a layer of one unit")
    parameters = pa.concat_arrays(param_arrays).to_numpy(zero_copy_only=False)
    if not np.isfinite(parameters).all():
        raise ValueError(f"Model {name!r} has weights that are missing or not finite")
    return Network(tuple(widths), parameters)
