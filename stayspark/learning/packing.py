"""Compact row encoding for network inputs.

An input vector consists mostly of one-hot features. A packed row instead stores a single number per
source column, which a task uses to look up the relevant weights. As a result, neither the per-row
cost nor the data shuffled, cached and sent through Arrow grows with the number of categories.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from stayspark.functions.columns import UNKNOWN
from stayspark.learning.network import BLOCK_ROWS, Vectors
from stayspark.operators.vectors import (
    ModelInput,
    category_index,
    validate_input_columns,
    filled_number,
)


class RowUnpacker(NamedTuple):
    """Decodes packed rows into input vectors.

    The numeric value at ``number_sources[n]`` maps to input ``number_places[n]``. The category code
    at ``code_sources[n]`` sets the one-hot input at ``code_places[n][code]``, unless that is -1.
    """

    number_sources: np.ndarray
    number_places: np.ndarray
    code_sources: np.ndarray
    code_places: np.ndarray

    def __call__(self, packed: np.ndarray) -> Vectors:
        codes = packed[:, self.code_sources].astype(int)
        one_hot_indices = self.code_places[np.arange(len(self.code_places)), codes]
        row_indices = np.nonzero(one_hot_indices >= 0)[0]
        n_numeric = len(self.number_places)
        active_indices, col_indices = np.unique(
            one_hot_indices[one_hot_indices >= 0], return_inverse=True
        )
        values = np.zeros((len(packed), n_numeric + len(active_indices)), packed.dtype)
        values[:, :n_numeric] = packed[:, self.number_sources]
        values[row_indices, n_numeric + col_indices] = 1
        return Vectors(values, np.concatenate([self.number_places, active_indices]))

    def batches(self, packed: np.ndarray, batch_size: int) -> Iterator[Vectors]:
        """Yield mini-batches of vectors. Small batches are unpacked together to amortize overhead."""
        block_rows = batch_size * max(1, BLOCK_ROWS // batch_size)
        for block_start in range(0, len(packed), block_rows):
            values, indices = self(packed[block_start : block_start + block_rows])
            for batch_start in range(0, len(values), batch_size):
                batch = values[batch_start : batch_start + batch_size]
                is_active = batch.any(axis=0)
                is_active[: len(self.number_places)] = True
                yield Vectors(batch.compress(is_active, axis=1), indices[is_active])


class PackedRowLayout:
    """Packed row layout: numeric values, then one code per categorical column (0 if unseen)."""

    def __init__(self, inputs: Sequence[ModelInput]):
        self.inputs = tuple(inputs)
        self._numbers = list(
            dict.fromkeys(
                model_input for model_input in inputs if model_input.category is None
            )
        )
        self._codes = {}
        for name, category, _ in inputs:
            if category is not None:
                codes = self._codes.setdefault(name, {})
                codes.setdefault(category, len(codes) + 1)

    @property
    def source_columns(self) -> list[str]:
        """The source column for each position in a packed row."""
        return [
            *(model_input.source_column for model_input in self._numbers),
            *self._codes,
        ]

    def pack(self, df: DataFrame, element_type: str) -> Column:
        """Return a column that packs each row of a raw DataFrame into a float or double array."""
        validate_input_columns(df, self.inputs)
        codes = (
            category_index(name, list(codes)) for name, codes in self._codes.items()
        )
        values = (*map(filled_number, self._numbers), *codes)
        return array(*(value.cast(element_type) for value in values))

    def all_missing(self) -> np.ndarray:
        """Return the packed form of an all-null row, with NaN where there is no fill value."""
        unknown_codes = (codes.get(UNKNOWN, 0) for codes in self._codes.values())
        return np.array(
            [
                *(model_input.fill_value for model_input in self._numbers),
                *unknown_codes,
            ],
            np.float64,
        )

    def unpacker(self, inputs: Sequence[ModelInput] | None = None) -> RowUnpacker:
        """Build a decoder from packed rows to input vectors, for all inputs or the given subset."""
        categorical_sources = {
            name: len(self._numbers) + i for i, name in enumerate(self._codes)
        }
        numeric_sources = {}
        one_hot_maps = {}
        occurrences = Counter()
        for input_idx, model_input in enumerate(inputs or self.inputs):
            if model_input.category is None:
                numeric_sources[input_idx] = self._numbers.index(model_input)
            else:
                source = categorical_sources[model_input.source_column]
                code = self._codes[model_input.source_column][model_input.category]
                # A category that a model lists twice sets two inputs, so its code is read twice.
                occurrences[source, code] += 1
                one_hot_maps.setdefault((source, occurrences[source, code]), {})[
                    code
                ] = input_idx

        n_codes = 1 + max(map(len, self._codes.values()), default=0)
        code_lookup = np.full((len(one_hot_maps), n_codes), -1, np.int32)
        for row, index_by_code in zip(code_lookup, one_hot_maps.values(), strict=True):
            row[list(index_by_code)] = list(index_by_code.values())
        index_iterables = (
            numeric_sources.values(),
            numeric_sources,
            (source for source, _ in one_hot_maps),
        )
        return RowUnpacker(
            *(np.fromiter(indices, int) for indices in index_iterables), code_lookup
        )


def arrow_to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, zero-copy where possible."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
