"""Data skew tests: a heavily duplicated ID or row in a stored table must not end up in one task."""

from collections import Counter

import pytest
from stayspark.llm.frames import row_location_hash
from stayspark.llm.substring_dedup import remove_repeated_passages
from stayspark.sources.tables import read_table
from tests.llm.brute_force import remove_duplicate_windows
from tests.llm.corpus import generate_text, write_documents
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
)

SHARED_PASSAGE = generate_text(0, 300)
ROWS = [
    (1, SHARED_PASSAGE, "en", "web", 0),
    *(
        (7, f"{generate_text(1, 200)} {SHARED_PASSAGE}", "en", "web", n)
        for n in range(20)
    ),
    *(
        (7, f"{generate_text(n, 140 + n)} {SHARED_PASSAGE[: 60 * n]}", "en", "web", 0)
        for n in range(2, 22)
    ),
    *((n + 10, generate_text(n, 250), "en", "web", 0) for n in range(1, 19)),
    (None, SHARED_PASSAGE, "en", "web", 0),
]


@pytest.fixture
def docs(spark, tmp_path):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield read_table(spark, write_documents(tmp_path, ROWS), "documents")


def test_row_location_hash_is_unique_and_stable_across_file_splits(spark, docs):
    hash_counts = Counter(
        collect_sorted_rows(docs.select("n_chars", row_location_hash(docs)))
    )
    assert len({location_hash for _, location_hash in hash_counts}) == len(ROWS)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert (
            Counter(
                collect_sorted_rows(docs.select("n_chars", row_location_hash(docs)))
            )
            == hash_counts
        )


def test_row_location_hash_supports_files_without_row_index(spark, tmp_path):
    spark.range(0, 6, 1, 2).write.json(str(tmp_path / "rows"))
    df = spark.read.json(str(tmp_path / "rows"))
    assert len(set(collect_sorted_rows(df.select(row_location_hash(df))))) == 2


def test_passages_are_removed_per_row_for_duplicate_ids(docs):
    kept_words = remove_duplicate_windows([row[:2] for row in ROWS], 50)
    expected = [
        (row[0], " ".join(words)) for row, words in zip(ROWS, kept_words, strict=True)
    ]
    result_df = remove_repeated_passages(docs, piece_runs=8)
    assert_same_rows(result_df.select("doc_id", "kept_text"), expected)
