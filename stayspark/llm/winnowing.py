"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from stayspark.llm.blocks import (
    mark_group_starts,
    to_code_points,
    to_list_array,
    iter_decoded_texts,
)
from stayspark.llm.rolling import rolling_hashes, sliding_window_argmin

FINGERPRINT_TYPE = "struct<hashes: array<bigint>, positions: array<int>>"
_MAX_WINDOWS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Winnowing:
    """Hash each n-gram of ``gram`` code points and keep the minimum per ``window`` consecutive hashes.

    Texts that share a passage of ``guarantee`` code points share a hash from that passage, and the
    hash's positions locate it in both texts. Matches shorter than ``gram`` are never detected.
    """

    gram: int = 16
    window: int = 25

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("The gram length and the window must be at least 1")

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct of the selected ``hashes`` and their code point ``positions``, in text order.

        Ties within a window go to the rightmost hash. A text shorter than an n-gram is treated as
        one n-gram, and a text shorter than a window as one window. Null and empty texts have empty
        fingerprints. The result depends only on the text, so no shuffle is needed and duplicate
        rows get identical fingerprints.
        """

        def fingerprints(texts: pa.Array) -> pa.Array:
            hashes, positions = zip(
                *map(self._winnow, iter_decoded_texts(texts)), strict=True
            )
            fields = [
                to_list_array(hashes, np.int64),
                to_list_array(positions, np.int32),
            ]
            return pa.StructArray.from_arrays(fields, ["hashes", "positions"])

        return arrow_udf(fingerprints, FINGERPRINT_TYPE)(text)

    def _winnow(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ngram_size = min(self.gram, len(text))
        window_size = min(self.window, len(text) - ngram_size + 1)
        overlap = ngram_size + window_size - 2
        hashes, positions = [], []
        for start in range(0, len(text) - overlap, _MAX_WINDOWS_PER_BATCH):
            code_points = to_code_points(
                text[start : start + _MAX_WINDOWS_PER_BATCH + overlap]
            )
            ngram_hashes = rolling_hashes(code_points, ngram_size)
            min_indices = sliding_window_argmin(ngram_hashes, window_size)
            min_indices = min_indices[mark_group_starts(min_indices)]
            hashes.append(ngram_hashes[min_indices])
            positions.append(min_indices + start)
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        is_new_position = mark_group_starts(positions)
        return hashes[is_new_position], positions[is_new_position]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))
