"""Exact top-k inner product search over a bit-sliced index stored as a table of blocks.

Indexed rows and queries are both hash-partitioned into blocks of bounded size, and every index
block is paired with every query block. Neither side is broadcast, so both can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from stayspark.llm.bit_slices import SlicedBlock
from stayspark.llm.blocks import to_list_array
from stayspark.operators.sizing import get_shuffle_partitions
from stayspark.sources.storage import materialize

INDEX_SCHEMA = (
    "block long, ids array<long>, lowest array<long>, bits long, slices binary"
)
# Queries are batched up to this many (query, row) scores, so that the sums fit in the CPU cache.
_MAX_SCORES_PER_BATCH = 2**15


def quantize_vectors(
    df: DataFrame,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A vector
    whose inner products could overflow 64 bits fails the job instead of being ranked incorrectly.
    """
    vectors = df.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = transform("vector", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(col("vec_id").isNotNull() & is_finite).withColumn(
        "vector", quantized
    )


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a materialized index of the quantized vectors, with one row per block."""

    def encode_block(rows: pa.Table) -> pa.Table:
        block = SlicedBlock.of(
            rows["vec_id"].to_numpy(),
            _vectors_to_matrix(rows["vector"].combine_chunks()),
        )
        return pa.table(
            {
                "block": rows["block"][:1],
                "ids": to_list_array([block.ids], np.int64),
                "lowest": to_list_array([block.lowest], np.int64),
                "bits": [len(block.slices)],
                "slices": [block.slices.tobytes()],
            }
        )

    bucketed = vectors.withColumn("block", _block_id(_block_count(vectors, block_rows)))
    return materialize(
        bucketed.groupBy("block").applyInArrow(encode_block, INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    block_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` rows per quantized query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns
    all of them. With ``exclude_own``, rows with the query's id are excluded. Shorter vectors are
    zero-padded. Duplicate indexed rows are each listed, duplicate queries are deduplicated, and
    different queries with the same id share one ranking. If either side is empty, so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = materialize(queries.select("vec_id", "vector").distinct())
    n_query_blocks = _block_count(queries, block_rows)
    n_index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    query_blocks = queries.groupBy(_block_id(n_query_blocks).alias("query_block")).agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )

    def replicate_blocks(
        blocks: DataFrame, other_block_col: str, n_copies: int
    ) -> DataFrame:
        block_ids = sequence(lit(0), lit(n_copies - 1).cast("long"))
        replicated = blocks.withColumn(other_block_col, explode(block_ids))
        return replicated.repartition(
            get_shuffle_partitions(index.sparkSession), "block", "query_block"
        )

    block_pairs = replicate_blocks(index, "query_block", n_query_blocks).join(
        replicate_blocks(query_blocks, "block", n_index_blocks).hint("merge"),
        ["block", "query_block"],
    )
    local_top_k = block_pairs.mapInArrow(
        partial(_search_block_pairs, k, exclude_own),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _block_count(vectors: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(vectors.count() / block_rows))


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_blocks))


def _vectors_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if np.square(matrix, dtype=np.float64).sum(1).max() >= 2**63:
        raise ValueError(
            "A vector is too long for 64-bit scores; quantize it with a smaller scale"
        )
    return matrix


def _search_block_pairs(
    k: int, exclude_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        ids = pair["ids"].values.to_numpy()
        min_values = pair["lowest"].values.to_numpy()
        slices = np.frombuffer(pair["slices"].as_py(), np.uint64)
        block = SlicedBlock(
            ids, min_values, slices.reshape(pair["bits"].as_py(), len(min_values), -1)
        )
        query_ids, vectors = pair["queries"].values.flatten()
        query_ids = query_ids.to_numpy()
        queries = np.pad(_vectors_to_matrix(vectors), [(0, 0), (0, len(min_values))])[
            :, : len(min_values)
        ]

        results = []
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(ids))
        for start in range(0, len(queries), batch_size):
            batch_query_ids = query_ids[start : start + batch_size]
            excluded = (batch_query_ids[:, None] == ids) & exclude_own
            query_indices, top_ids, scores = block.top(
                queries[start : start + batch_size], excluded, k
            )
            results.append((batch_query_ids[query_indices], top_ids, scores))
        columns = map(np.concatenate, zip(*results, strict=True))
        yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])
