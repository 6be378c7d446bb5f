import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from stayspark.llm.jobs import repeated_passages
from stayspark.llm.rolling import rolling_hashes
from stayspark.llm.substring_dedup import find_long_matches, remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_windows, sha256, split_words
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, make_df, session_settings

INPUT_SCHEMA = "doc_id long, text string"
WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b"]), max_size=30)


@given(WORD_LIST_STRATEGY, st.lists(WORD_LIST_STRATEGY, max_size=4), st.integers(1, 6))
def test_long_matches_cover_exactly_the_shared_windows(words, blocks, min_length):
    block_windows = {
        tuple(block[n : n + min_length]) for block in blocks for n in range(len(block))
    }
    starts = [
        n
        for n in range(len(words) - min_length + 1)
        if tuple(words[n : n + min_length]) in block_windows
    ]
    covered = {
        position
        for span in find_long_matches(words, blocks, min_length)
        for position in range(*span)
    }
    assert covered == {
        position for start in starts for position in range(start, start + min_length)
    }


def test_job_matches_brute_force(spark, corpus_dir, documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in documents]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(
            rows, remove_duplicate_windows(rows, 50), strict=True
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(repeated_passages(spark, corpus_dir).drop("n_spans"), expected)


@pytest.mark.parametrize(("window", "piece_runs"), [(1, 50), (9, 4), (9, 1024)])
def test_matches_brute_force_with_skewed_anchors(spark, window, piece_runs):
    rng = random.Random(window)
    doc_ids = [*range(60), 5, 5, None, None]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 300))))
        for doc_id in doc_ids
    ]
    result_df = remove_repeated_passages(
        make_df(spark, INPUT_SCHEMA, rows), window, piece_runs
    )
    expected = zip(
        doc_ids, map(" ".join, remove_duplicate_windows(rows, window)), strict=True
    )
    assert_same_rows(result_df.select("doc_id", "kept_text"), expected)


@pytest.mark.parametrize("batch_rows", [1, 5])
def test_removes_earlier_passage_from_every_row_of_duplicate_id(spark, batch_rows):
    passages = [" ".join(f"{letter}{n}" for n in range(9)) for letter in "abcd"]
    rows = list(enumerate(passages)) * 2
    rows += [(7, f"{passage} own{n}") for passage in passages for n in range(40)]
    # Use a small batch size so that duplicates of one window span multiple Arrow batches.
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = remove_repeated_passages(
            make_df(spark, INPUT_SCHEMA, rows), 9, piece_runs=2
        ).collect()
    assert sum(row["n_removed"] == 9 for row in actual) == 160
    expected = [*enumerate(passages)] * 2 + [(7, f"own{n}") for n in range(40)] * 4
    assert sorted((row["doc_id"], row["kept_text"]) for row in actual) == sorted(
        expected
    )


def test_detects_duplicate_despite_32_bit_hash_collision(spark):
    prefix = " ".join(f"w{n}" for n in range(49))
    colliding_text = f"{prefix} end40998"
    duplicate_text = f"{prefix} end27450"
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, f"{colliding_text} {duplicate_text}".encode().split()),
        np.uint64,
    )
    first_hash, second_hash = rolling_hashes(word_hashes, 50)[::50].astype(np.uint32)
    assert first_hash == second_hash

    result_df = remove_repeated_passages(
        make_df(
            spark,
            INPUT_SCHEMA,
            enumerate([colliding_text, duplicate_text, duplicate_text]),
        )
    )
    assert_same_rows(result_df.select("doc_id", "n_removed"), [(0, 0), (1, 0), (2, 50)])


def test_removal_requires_full_window_in_single_earlier_document(spark):
    passage = [f"w{n}" for n in range(120)]
    excerpts = {
        1: passage[:60],
        2: passage[30:85],
        3: passage[71:],
        4: passage,
        5: passage[71:],
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 7)} start{doc_id} {' '.join(excerpt)}")
        for doc_id, excerpt in excerpts.items()
    ]
    rows += [(0, " ".join([generate_text(9, 60)] * 2))]
    actual = remove_repeated_passages(
        make_df(spark, "doc_id int, text string", rows)
    ).collect()
    spans_by_id = {row["doc_id"]: list(map(tuple, row["spans"])) for row in actual}
    assert spans_by_id == {0: [], 1: [], 2: [], 3: [], 4: [(8, 93)], 5: []}
