"""Helpers for splitting a task's Arrow batches into blocks of bounded size and building results."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_blocks(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**16
) -> Iterator[slice]:
    """Yield consecutive slices covering all rows. A text over ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def count_keys(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys across all chunks, and their counts."""
    partial_counts = [np.unique(chunk, return_counts=True) for chunk in chunks]
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )
