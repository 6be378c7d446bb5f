import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stayspark.llm.bit_slices import SlicedBlock
from stayspark.llm.jobs import nearest_vectors
from stayspark.llm.vector_search import build_index, quantize_vectors, search_top_k
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    collect_sorted_rows,
    read_arrow_table,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, query_every: int, k: int = 10) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbors = []
    for query_id, query in dict(vectors).items():
        if query_id % query_every == 0:
            candidates = [
                (-sum(x * y for x, y in zip(query, v)), vec_id) for vec_id, v in vectors
            ]
            top_k = sorted(
                candidate for candidate in candidates if candidate[1] != query_id
            )[:k]
            neighbors += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]
    return neighbors


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([1, 3, 2**29]),
)
def test_bit_sliced_top_k_is_exact(seed, n_rows, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs, (n, n_dims)) for n in (n_rows, 4)
    )
    block = SlicedBlock.of(np.arange(n_rows)[::-1], vectors[::-1])
    query_indices, ids, scores = block.top(queries, np.zeros((4, n_rows), bool), 5)
    for query_index, dot_products in enumerate(queries @ vectors.T):
        expected_ids = np.sort(np.argsort(-dot_products, kind="stable")[:5])
        assert ids[query_indices == query_index].tolist() == expected_ids.tolist()
        assert (
            scores[query_indices == query_index].tolist()
            == dot_products[expected_ids].tolist()
        )


def test_job_matches_brute_force(spark):
    tables_dir = get_data_dir("sf0.01")
    rows = collect_sorted_rows(
        read_arrow_table(tables_dir, "embeddings").select(["vec_id", "embedding"])
    )
    assert_same_rows(nearest_vectors(spark, tables_dir), brute_force_knn(rows, 100))


def test_handles_edge_case_vectors_and_ties_across_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [
        (vec_id, (rng.integers(-2, 3, 4) / 4).tolist()) for vec_id in range(-30, 120)
    ]
    edge_cases = [
        None,
        [],
        [0.5],
        [1.0] * 6,
        [0.0] * 4,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [-(2**-20)],
    ]
    rows += (
        [(300 + 3 * n, vector) for n, vector in enumerate(edge_cases)]
        + [(None, [9.0])]
        + rows[:9]
    )
    vectors_df = quantize_vectors(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    result_df = search_top_k(
        build_index(vectors_df, 25), vectors_df.filter("vec_id % 3 = 0"), block_rows=16
    )
    assert_same_rows(result_df, brute_force_knn(rows, 3))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, n_rows):
    rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(n_rows)]
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS vector", "2 AS block"
    )
    vectors_df = quantize_vectors(df)
    assert_same_rows(
        search_top_k(build_index(vectors_df), vectors_df), brute_force_knn(rows, 1)
    )


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(PythonException, match="too long"):
        build_index(quantize_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1e9])])))
