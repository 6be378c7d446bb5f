"""A full-vocabulary unigram model with add-one smoothing, the baseline for other language models.

A text is tokenized into its words, with A-Z lowercased, followed by one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from stayspark.llm.blocks import lengths_to_offsets, iter_text_blocks
from stayspark.operators.joins import salted_lookup_join
from stayspark.sources.storage import materialize

# Words are never empty, so the empty string can mark the end of a text.
END_TOKEN = ""
# Maximum length, in bytes, of a token in the broadcast part of the vocabulary.
_MAX_COMMON_TOKEN_LENGTH = 32
_BLOCK_BYTES = 2**23
_PARTIAL_SCORE_TYPE = (
    "struct<n_tokens: long, n_known: long, log_counts: double, rare: array<string>>"
)


@dataclass(frozen=True)
class UnigramModel:
    """A materialized ``token``/``count`` table, with the total token count and vocabulary size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(
        self, docs: DataFrame, *keep_cols: Column | str, common: int = 2**19
    ) -> DataFrame:
        """Return ``keep_cols``, ``n_tokens``, ``n_known`` and ``log10_probability`` for each row.

        A token's probability is (count + 1) / (total tokens + distinct tokens + 1). A null ``text``
        is treated as empty. Up to ``common`` frequent tokens are broadcast and looked up locally so
        that they cannot skew the join used for the rest. Duplicate rows are scored separately.
        """
        passthrough = struct(*keep_cols).alias("kept")
        partial_scores = docs.select(
            passthrough, self._score_common(common).alias("part")
        ).select("kept", "part.*")
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
        rare_scores = (
            salted_lookup_join(rare_tokens, "token", self.counts)
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("log_rare"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("log_rare")
        log_total = log10(lit(self.n_tokens + self.n_distinct + 1))
        return partial_scores.join(rare_scores, "row", "left").select(
            "kept.*",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("log10_probability"),
        )

    def _common_tokens(self, limit: int) -> pa.Table:
        """Return the short tokens above a count threshold chosen to keep at most ``limit`` of them."""
        short_tokens = self.counts.filter(
            octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH
        )
        count_bucket = floor(8 * log2("count"))
        cutoff_bucket = -1
        for bucket, size in sorted(
            short_tokens.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if (limit := limit - size) < 0:
                cutoff_bucket = bucket
                break
        return (
            short_tokens.filter(count_bucket > cutoff_bucket).toArrow().combine_chunks()
        )

    def _score_common(self, limit: int) -> Column:
        broadcast_vocab = self.counts.sparkSession.sparkContext.broadcast(
            self._common_tokens(limit)
        )

        def score_block(texts: pa.Array) -> pa.Array:
            tokens, row_indices = _tokenize(texts)
            vocab_indices = pc.index_in(tokens, broadcast_vocab.value["token"])
            is_common = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
            token_log_counts = np.log10(broadcast_vocab.value["count"].to_numpy() + 1)[
                vocab_indices.drop_null().to_numpy()
            ]
            n_tokens = np.bincount(row_indices)
            n_known = np.bincount(row_indices[is_common], minlength=len(texts))
            rare_tokens = pa.ListArray.from_arrays(
                lengths_to_offsets(n_tokens - n_known), tokens.filter(~is_common)
            )
            log_counts = np.bincount(
                row_indices[is_common], token_log_counts, len(texts)
            ).astype(np.float64)
            fields = {
                "n_tokens": n_tokens,
                "n_known": n_known,
                "log_counts": log_counts,
            }
            return pa.record_batch(fields | {"rare": rare_tokens}).to_struct_array()

        def score_common(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks(texts, _BLOCK_BYTES)
            return pa.concat_arrays([score_block(texts[block]) for block in blocks])

        return arrow_udf(score_common, _PARTIAL_SCORE_TYPE)("text")


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Count the tokens in ``text``. Nulls are treated as empty, and duplicate rows all count."""
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    return UnigramModel(
        counts, *counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts, in order, and the row index of each token."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    # A trailing space makes the split emit the empty end token; an empty text already emits one.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.value_parent_indices().to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            tokens, _ = _tokenize(batch["text"][block])
            yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])
