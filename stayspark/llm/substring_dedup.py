"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference consists of all blocks of all documents with a smaller id. An index prunes
the blocks that cannot produce a long match. The remaining blocks are joined to the document, which
is parsed against them greedily at the word level. Long matches (LZ factors) are duplicate spans.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    inline,
    lit,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stayspark.llm.blocks import iter_text_blocks, iter_utf8_bytes
from stayspark.llm.frames import WORD_PATTERN, bind_once, row_location_hash
from stayspark.llm.rolling import rolling_hashes
from stayspark.llm.window_index import (
    WINDOWS_PER_BLOCK,
    POSITION_BITS,
    find_candidate_blocks,
)
from stayspark.operators.joins import salted_lookup_join
from stayspark.operators.sizing import get_shuffle_partitions

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.binary(),
    }
)
# Sentinel for the end of a reference block, and for any word that is not in the document.
_NO_MATCH = -1
# Partition by these columns so that an id with many rows does not end up in a single task.
_ROW_KEY = ["doc_id", "part"]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, piece_runs: int = 1024
) -> DataFrame:
    """Remove words covered by any window that also occurs in a document with a smaller ``doc_id``.

    For each row, return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets,
    end exclusive) and ``kept_text``, the remaining words joined by single spaces. Windows are
    matched against the original input, and repeats within a document are kept. A null ``text`` has
    no words. Rows with the same id are not deduplicated against each other, and rows with a null id
    are neither deduplicated nor used as references.

    ``piece_runs`` limits how many index entries a task compares at once; it does not affect results.
    """
    if window_words < 1:
        raise ValueError(f"A window must have at least one word, not {window_words}")
    part = shiftrightunsigned(
        xxhash64("text", row_location_hash(docs)), POSITION_BITS + 1
    )
    docs = docs.select("doc_id", part.alias("part"), "text")
    candidates = find_candidate_blocks(docs, window_words, piece_runs)

    # Block extraction and parsing both reuse this single shuffle of the texts.
    has_id = col("doc_id").isNotNull()
    partitioned_docs = docs.where(has_id).repartition(
        get_shuffle_partitions(docs.sparkSession), *_ROW_KEY
    )
    blocks = _extract_reference_blocks(partitioned_docs, candidates, window_words)
    references = salted_lookup_join(candidates, "reference", blocks).groupBy(_ROW_KEY)
    blocks_by_row = references.agg(
        collect_set(col("words").cast("binary")).alias("blocks")
    )
    docs_with_blocks = partitioned_docs.join(
        blocks_by_row, _ROW_KEY, "left"
    ).unionByName(docs.where(~has_id), True)
    deduplicated = docs_with_blocks.mapInArrow(
        partial(_deduplicate_batches, window_words), from_arrow_schema(_RESULT_SCHEMA)
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def find_long_matches(
    words: Sequence[bytes], blocks: Sequence[Sequence[bytes]], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each greedy match of at least ``min_length`` words, in order.

    A standard parse resumes where a match ends and would miss a window spanning that boundary.
    Instead, the next match starts at the last window that begins at or before the boundary and
    occurs in the reference.
    """
    word_ids = {}
    document = np.fromiter(map(word_ids.setdefault, words, count()), np.int64)
    delimited_words = chain.from_iterable((*block, None) for block in blocks)
    reference = np.fromiter(
        map(word_ids.get, delimited_words, repeat(_NO_MATCH)), np.int64
    )
    max_block_length = max(map(len, blocks), default=0)

    ref_hashes = rolling_hashes(reference, min_length)
    doc_hashes = rolling_hashes(document, min_length)
    ref_order = np.argsort(ref_hashes)
    lower, upper = (
        np.searchsorted(ref_hashes[ref_order], doc_hashes, side)
        for side in ("left", "right")
    )
    starts = np.flatnonzero(lower < upper).tolist()
    end = 0
    while (first_uncovered := bisect_right(starts, end - min_length)) < len(starts):
        start = starts.pop(max(first_uncovered, bisect_right(starts, end) - 1))
        lookahead = document[start : start + max_block_length]
        ref_indices = ref_order[lower[start] : upper[start], None] + np.arange(
            len(lookahead)
        )
        prefix_matches = np.logical_and.accumulate(
            reference.take(ref_indices, mode="clip") == lookahead, 1
        )
        if (length := int(prefix_matches.any(0).sum())) >= min_length:
            end = start + length
            yield start, end


def _extract_reference_blocks(
    docs: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``words`` of each distinct ``reference`` in ``candidates``."""
    part = shiftright("reference.block", POSITION_BITS).alias("part")
    required_blocks = candidates.groupBy(
        col("reference.source_id").alias("doc_id"), part
    ).agg(collect_set("reference.block").alias("wanted"))

    def extract_block(words: Column, block: Column) -> Column:
        reference = struct(
            col("doc_id").cast("long").alias("source_id"), block.alias("block")
        )
        position = block % 2**POSITION_BITS
        block_words = F.slice(
            words,
            position * WINDOWS_PER_BLOCK + 1,
            WINDOWS_PER_BLOCK + window_words - 1,
        )
        return struct(
            reference.alias("reference"), array_join(block_words, " ").alias("words")
        )

    all_words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    blocks = bind_once(
        all_words,
        lambda words: transform("wanted", lambda block: extract_block(words, block)),
    )
    return docs.join(required_blocks, _ROW_KEY).select(inline(blocks))


def _deduplicate_batches(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_text_blocks(batch["text"], 2**21)
    ):
        references = (blocks.as_py() for blocks in docs["blocks"])
        results = map(
            partial(_remove_duplicate_spans, window_words),
            iter_utf8_bytes(docs["text"]),
            references,
        )
        doc_ids = docs["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            [doc_ids, *zip(*results, strict=True)], schema=_RESULT_SCHEMA
        )


def _remove_duplicate_spans(
    window_words: int, text: bytes, blocks: list[bytes] | None
) -> tuple:
    words, spans = text.split(), []
    if blocks:
        for start, end in find_long_matches(
            words, [block.split() for block in blocks], window_words
        ):
            overlaps = spans and start <= spans[-1][1]
            spans.append((spans.pop()[0] if overlaps else start, end))
    kept_spans = batched([0, *chain.from_iterable(spans), len(words)], 2)
    kept_words = list(
        chain.from_iterable(words[start:end] for start, end in kept_spans)
    )
    return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)
