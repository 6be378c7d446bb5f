from collections import Counter

import pytest

from stayspark.llm.jobs import source_mixture
from tests.llm.brute_force import compute_mixture_targets, split_words
from tests.llm.corpus import make_edge_case_documents
from tests.support import get_physical_plan, collect_records

INPUT_SCHEMA = "doc_id long, source string, text string"


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, corpus_dir, documents
):
    mixture_df = source_mixture(spark, corpus_dir)
    assert "Python" not in get_physical_plan(mixture_df)
    rows_by_id = {row["doc_id"]: row for row in collect_records(mixture_df)}
    assert len(rows_by_id) == len(documents)
    source_sizes = Counter()
    for doc in documents:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
        assert rows_by_id[doc["doc_id"]]["size"] == len(split_words(doc["text"]))
    for source, target in compute_mixture_targets(source_sizes).items():
        source_rows = [
            rows_by_id[doc["doc_id"]] for doc in documents if doc["source"] == source
        ]
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] in [n_copies * row["size"] for n_copies in range(4)]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
