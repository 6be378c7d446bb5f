import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayspark.llm.blocks import to_code_points
from stayspark.llm.rolling import rolling_hashes, sliding_window_argmin
from stayspark.llm.winnowing import Winnowing, jaccard_similarity
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, get_physical_plan


def compute_fingerprints(spark, texts: list[str | None]) -> list[list[tuple[int, int]]]:
    result_df = make_df(spark, "text string", zip(texts)).select(
        Winnowing().fingerprint("text")
    )
    assert "Exchange" not in get_physical_plan(result_df)
    return [list(zip(*row[0], strict=True)) for row in result_df.collect()]


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(symbols, length):
    hashes = rolling_hashes(np.array(symbols), length).tolist()
    ngrams = [tuple(symbols[n : n + length]) for n in range(len(symbols) - length + 1)]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 11))
def test_sliding_window_argmin_returns_rightmost_minimum(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    expected = [min(reversed(window), key=values.__getitem__) for window in windows]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


def test_long_text_matches_single_pass_winnowing(spark):
    text = generate_text(1, 100_000, "fr")
    ngram_hashes = rolling_hashes(to_code_points(text), Winnowing.gram)
    positions = np.unique(sliding_window_argmin(ngram_hashes, Winnowing.window))
    expected = zip(
        ngram_hashes[positions].view(np.int64).tolist(), positions.tolist(), strict=True
    )
    assert compute_fingerprints(spark, [text]) == [list(expected)]


def test_locates_shared_passage_at_guarantee_threshold(spark):
    source = generate_text(2, 400, "de")
    length = Winnowing().guarantee
    starts = range(0, 1500, 37)
    texts = [
        f"😀{'#' * n}{source[start : start + length]}###"
        for n, start in enumerate(starts)
    ]
    source_fingerprints, *excerpt_fingerprints = compute_fingerprints(
        spark, [source, *texts]
    )
    for n, (start, fingerprints) in enumerate(
        zip(starts, excerpt_fingerprints, strict=True)
    ):
        assert {
            (hash_value, position - n - 1 + start)
            for hash_value, position in fingerprints
        } & set(source_fingerprints)


def test_handles_short_and_null_texts(spark):
    actual = dict(
        zip(
            EDGE_CASE_TEXTS,
            compute_fingerprints(spark, list(EDGE_CASE_TEXTS)),
            strict=True,
        )
    )
    assert actual.pop(None) == actual.pop("") == []
    assert len(actual["one"]) == 1
    assert len(
        {tuple(fingerprints) for fingerprints in actual.values() if fingerprints}
    ) == len(actual)


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 2000) for seed in range(3))
    pairs_df = make_df(
        spark, "x string, y string", [(a, a), (a + b, a + c), (b, c), (None, "")]
    )
    similarity = jaccard_similarity(
        *(Winnowing().fingerprint(col(name)) for name in "xy")
    )
    actual = [row[0] for row in pairs_df.select(similarity).collect()]
    assert actual == pytest.approx([1, 1 / 3, 0, 1], abs=0.05)
