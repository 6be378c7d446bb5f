"""An index of reference blocks, used to find the candidate blocks to parse each document against.

Documents are split into blocks of ``WINDOWS_PER_BLOCK`` windows. Each window is keyed by its anchor
(minimizer), the minimum hash of the shorter word n-grams inside it. Identical windows share an
anchor, as do most adjacent ones, so one shuffled row can hold a whole run of windows at eight bytes
each.

Skewed anchors, those with many runs, are resolved in two stages. Their runs are first salted by
document and block. The first occurrences of each window within a salt bucket are then
repartitioned by window hash and resolved in document order.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64
from xxhash import xxh3_64_intdigest

from stayspark.llm.blocks import (
    mark_group_starts,
    lengths_to_offsets,
    iter_text_blocks,
    iter_utf8_bytes,
    rebatch_by_group,
)
from stayspark.llm.frames import repartition_and_sort_by_key, add_salt_counts
from stayspark.llm.rolling import rolling_hashes, sliding_window_argmin
from stayspark.sources.storage import materialize

WINDOWS_PER_BLOCK = 128
# A block id stores its position in the text in these low bits, and the row's ``part`` above them.
POSITION_BITS = 32

_RUNS_SCHEMA = "anchor long, doc_id long, block long, codes array<long>"
# Each row is either a match, or the unresolved windows of one ``source_id`` for a second-stage group.
_MATCHES_SCHEMA = (
    "doc_id long, part long, source_id long, block long, group long, windows binary"
)
_WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("group", "code", "doc_id", "block")]
)


def find_candidate_blocks(
    docs: DataFrame, window_words: int, piece_runs: int = 1024
) -> DataFrame:
    """Return the candidate ``reference`` (``source_id``, ``block``) rows per ``doc_id`` and ``part``.

    ``part`` is a number below 2**31 that distinguishes rows with the same id. For each window that
    also occurs in a document with a smaller id, one block containing that occurrence is returned.
    Windows are compared by hash, so the caller must still verify that the words match.
    """
    valid_docs = docs.select("doc_id", "part", "text").dropna(subset=["doc_id", "text"])
    runs = valid_docs.mapInArrow(
        partial(_extract_window_runs, window_words), _RUNS_SCHEMA
    )
    salt = pmod(xxhash64("doc_id", "block"), col("pieces"))
    salted_runs = add_salt_counts(runs, "anchor", piece_runs).withColumn(
        "group", xxhash64("anchor", salt)
    )
    first_stage = materialize(
        repartition_and_sort_by_key(salted_runs, "group").mapInArrow(
            _match_window_runs, _MATCHES_SCHEMA
        )
    )
    unresolved = first_stage.select("group", "source_id", "windows").dropna()
    sorted_unresolved = unresolved.repartition("group").sortWithinPartitions(
        "group", "source_id"
    )
    second_stage = sorted_unresolved.mapInArrow(_match_skewed_groups, _MATCHES_SCHEMA)
    matches = first_stage.union(second_stage).filter(col("doc_id").isNotNull())
    reference = struct("source_id", "block").alias("reference")
    return materialize(matches.select("doc_id", "part", reference).distinct())


def _extract_window_runs(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(1, window_words // 3)
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_text_blocks(batch["text"], 2**19)
    ):
        texts = iter_utf8_bytes(docs["text"])
        hashes_by_doc = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        word_hashes = np.concatenate(hashes_by_doc)
        offsets = lengths_to_offsets(list(map(len, hashes_by_doc)))
        row_indices = np.arange(len(docs)).repeat(np.diff(offsets))
        window_starts = np.flatnonzero(
            np.arange(len(word_hashes)) + window_words <= offsets[row_indices + 1]
        )
        row_indices = row_indices[window_starts]

        ngram_hashes = rolling_hashes(word_hashes, anchor_words)
        anchors = ngram_hashes[
            sliding_window_argmin(ngram_hashes, window_words - anchor_words + 1)[
                window_starts
            ]
        ]
        blocks = (window_starts - offsets[row_indices]) // WINDOWS_PER_BLOCK
        run_starts = np.flatnonzero(mark_group_starts(anchors, row_indices, blocks))
        window_hashes = rolling_hashes(word_hashes, window_words)[window_starts].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts].view(np.int64),
                "doc_id": docs["doc_id"].take(row_indices[run_starts]).cast(pa.int64()),
                "block": docs["part"].to_numpy()[row_indices[run_starts]]
                << POSITION_BITS
                | blocks[run_starts],
                "codes": pa.ListArray.from_arrays(
                    np.append(run_starts, len(window_starts)), window_hashes
                ),
            }
        )


def _match_window_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "group"):
        is_group_start = mark_group_starts(batch["group"].to_numpy())
        is_singleton = (
            is_group_start
            & np.append(is_group_start[1:], True)
            & (batch["pieces"].to_numpy() == 1)
        )
        runs = batch.filter(~is_singleton)
        run_indices = runs["codes"].value_parent_indices().to_numpy()
        anchors, salt_counts = (
            runs[name].to_numpy()[run_indices] for name in ("anchor", "pieces")
        )
        windows = np.empty(len(run_indices), _WINDOW_DTYPE)
        for name in ("group", "doc_id", "block"):
            windows[name] = runs[name].to_numpy()[run_indices]
        windows["code"] = runs["codes"].flatten().to_numpy()

        first_occurrences = _find_first_occurrences(windows)
        yield _build_matches(windows, first_occurrences)
        is_unresolved = (salt_counts > 1) & (
            windows["doc_id"] == first_occurrences["doc_id"]
        )
        windows["group"] = anchors + windows["code"] % salt_counts
        yield _pack_windows_by_doc(windows[is_unresolved])


def _match_skewed_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the unresolved windows, carrying only each window's first occurrence across batches.

    A group's rows are sorted by id, so a later batch cannot contain a source for an earlier window.
    """
    carryover = b""
    for batch in batches:
        for rows in iter_text_blocks(batch["windows"], 2**23):
            windows = np.frombuffer(
                b"".join([carryover, *batch["windows"][rows].to_pylist()]),
                _WINDOW_DTYPE,
            )
            first_occurrences = _find_first_occurrences(windows)
            yield _build_matches(windows, first_occurrences)
            in_last_group = windows["group"] == windows["group"][-1]
            carryover = windows[
                in_last_group & (windows == first_occurrences)
            ].tobytes()


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Return each window's first occurrence within its group, ordered by ``doc_id`` and ``block``."""
    order = np.lexsort([windows[name] for name in reversed(_WINDOW_DTYPE.names)])
    is_first = mark_group_starts(windows["group"][order], windows["code"][order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_first][is_first.cumsum() - 1]
    return windows.take(first_indices)


def _build_matches(
    windows: np.ndarray, first_occurrences: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "doc_id": windows["doc_id"],
        "part": windows["block"] >> POSITION_BITS,
        "source_id": first_occurrences["doc_id"],
        "block": first_occurrences["block"],
    }
    is_new_match = mark_group_starts(*columns.values()) & (
        first_occurrences["doc_id"] < windows["doc_id"]
    )
    return _build_match_batch(
        **{name: values[is_new_match] for name, values in columns.items()}
    )


def _pack_windows_by_doc(windows: np.ndarray) -> pa.RecordBatch:
    """Serialize the windows into one row per ``group`` and ``doc_id``."""
    windows = windows.take(np.lexsort([windows["doc_id"], windows["group"]]))
    doc_starts = np.flatnonzero(mark_group_starts(windows["group"], windows["doc_id"]))
    data = windows.tobytes()
    offsets = np.append(doc_starts, len(windows)) * _WINDOW_DTYPE.itemsize
    packed = pa.array(
        [data[start:stop] for start, stop in pairwise(offsets.tolist())], pa.binary()
    )
    groups = windows["group"][doc_starts]
    doc_ids = windows["doc_id"][doc_starts]
    return _build_match_batch(group=groups, source_id=doc_ids, windows=packed)


def _build_match_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = max(map(len, columns.values()))
    int_column_names = "doc_id", "part", "source_id", "block", "group"
    null_columns = dict.fromkeys(int_column_names, pa.nulls(n_rows, pa.int64()))
    return pa.record_batch(
        null_columns | {"windows": pa.nulls(n_rows, pa.binary())} | columns
    )
