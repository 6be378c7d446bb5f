"""A byte-level language model trained on a whole corpus by online logistic context mixing.

One pass aggregates the corpus into a table of n-gram counts, which grows with the corpus and stays
distributed. That table is used to compute the hashed bit counts and then to train the mixer: each
shard trains online, and the resulting parameters are averaged. Only the bit count table and the
mixer are collected and broadcast, and their sizes are fixed by ``ContextConfig``.

Texts are normalized by lowercasing A-Z, joining the words with single spaces and appending an end
marker. Null and empty texts become just the end marker.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from stayspark.llm.bit_mixer import (
    ContextConfig,
    Mixer,
    AdaptiveScorer,
    extract_target_bits,
    iter_ngrams,
    train_online,
    compute_logits_and_confidence,
)
from stayspark.llm.blocks import count_keys, iter_text_blocks, iter_utf8_bytes
from stayspark.operators.sizing import get_shuffle_partitions
from stayspark.sources.storage import materialize

END_MARKER = b"\n"
_COUNTING_BYTES, _SCORING_BYTES = 2**24, 3_800_000
_NGRAMS_PER_SHARD = 2**16
# The bit count table is shuffled in this many chunks, each summed independently.
_N_TABLE_CHUNKS = 64


@dataclass(frozen=True)
class ContextModel:
    """A fitted model. ``predictors`` holds each slot's logit and confidence level."""

    contexts: ContextConfig
    predictors: Broadcast
    mixer: Mixer

    def cost(self, text: Column | str) -> Column:
        """Return a struct of each text's total cost in ``bits`` and its normalized ``bytes``."""

        def compute_costs(texts: pa.Array) -> pa.Array:
            scorer = AdaptiveScorer(self.contexts, *self.predictors.value, self.mixer)
            bits = np.zeros(len(texts))
            sizes = np.zeros(len(texts), np.int64)
            for block in iter_text_blocks(texts, _SCORING_BYTES):
                normalized = _normalize_texts(texts[block])
                bits[block], sizes[block] = scorer.bits(normalized), list(
                    map(len, normalized)
                )
            return pa.StructArray.from_arrays([bits, sizes], ["bits", "bytes"])

        return arrow_udf(compute_costs, "struct<bits: double, bytes: long>")(text)


def fit_context_model(
    docs: DataFrame, contexts: ContextConfig = ContextConfig()
) -> ContextModel:
    """Fit a model to the ``text`` column. Duplicate rows are counted each time they occur.

    With empty input, the model assigns a cost of eight bits to every byte.
    """
    sc = docs.sparkSession.sparkContext
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_ngrams, contexts), "gram long, n long"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    count_table = _count_context_bits(ngram_counts, contexts)
    broadcast_table = sc.broadcast(count_table)
    mixer = _train_mixer(ngram_counts, contexts, broadcast_table)
    broadcast_table.destroy()
    return ContextModel(
        contexts, sc.broadcast(compute_logits_and_confidence(*count_table.T)), mixer
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        b" ".join(text.lower().split()) + END_MARKER for text in iter_utf8_bytes(texts)
    ]


def _count_ngrams(
    contexts: ContextConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"], _COUNTING_BYTES):
            ngrams, counts = count_keys(
                iter_ngrams(contexts, _normalize_texts(batch["text"][block]))
            )
            yield pa.record_batch({"gram": ngrams.view(np.int64), "n": counts})


def _count_context_bits(ngram_counts: DataFrame, contexts: ContextConfig) -> np.ndarray:
    """Count the occurrences of each ``[slot, bit]`` in the corpus."""
    schema = "slab long, counts binary"
    table_size = 2 << contexts.table_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(table_size, np.int64)
        for batch in batches:
            ngrams = batch["gram"].to_numpy().view(np.uint64)
            for indices in (
                2 * contexts.slots(ngrams) + extract_target_bits(ngrams)
            ).reshape(-1, len(ngrams)):
                np.add.at(counts, indices, batch["n"].to_numpy())
        for chunk_id, chunk in enumerate(counts.reshape(_N_TABLE_CHUNKS, -1)):
            if chunk.any():
                yield pa.record_batch({"slab": [chunk_id], "counts": [chunk.tobytes()]})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(table_size // _N_TABLE_CHUNKS, np.int64)
        for batch in batches:
            for chunk in batch["counts"]:
                total += np.frombuffer(chunk.as_buffer(), np.int64)
        counts = total.astype(np.float32).tobytes()
        yield pa.record_batch({"slab": batch["slab"][:1], "counts": [counts]})

    count_table = np.zeros((_N_TABLE_CHUNKS, table_size // _N_TABLE_CHUNKS), np.float32)
    chunks = (
        ngram_counts.mapInArrow(count_partition, schema)
        .groupBy("slab")
        .applyInArrow(sum_chunks, schema)
    )
    for chunk_id, counts in chunks.collect():
        count_table[chunk_id] = np.frombuffer(counts, np.float32)
    return count_table.reshape(-1, 2)


def _train_mixer(
    ngram_counts: DataFrame, contexts: ContextConfig, broadcast_table: Broadcast
) -> Mixer:
    """Train one mixer per shard and average their parameters.

    Shard assignment and training order are deterministic: both come from the n-gram's hash.
    """
    untrained = Mixer.untrained(contexts)
    n_shards = math.ceil(ngram_counts.count() / _NGRAMS_PER_SHARD)
    if not n_shards:
        return untrained

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        ngrams = shard["gram"].to_numpy().view(np.uint64)
        counts = shard["n"].to_numpy()
        params = np.concatenate(
            train_online(contexts, broadcast_table.value, ngrams, counts), axis=None
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    ngram_hash = xxhash64("gram")
    sharded = ngram_counts.withColumns(
        {"turn": ngram_hash, "shard": pmod(ngram_hash, lit(n_shards))}
    )
    shards = sharded.repartition(
        get_shuffle_partitions(ngram_counts.sparkSession), "shard"
    ).groupBy("shard")
    means = (
        shards.applyInArrow(train_shard, "place long, value double")
        .groupBy("place")
        .avg("value")
    )
    avg_params = means.toArrow().sort_by("place")[1].to_numpy()
    weights, corrections = np.split(avg_params, [untrained.weights.size])
    return Mixer(
        weights.reshape(untrained.weights.shape),
        corrections.reshape(untrained.refine.shape),
    )
