"""PII detection tests. All addresses and numbers are synthetic or published test values."""

import random

import pytest

from stayspark.llm.jobs import personal_data_spans
from tests.llm.brute_force import PII_PATTERNS, find_pii_spans, sha256
from tests.support import assert_same_rows, make_df, get_physical_plan

PII_EDGE_CASES = [
    "a@b.c_d@e.f x@y.z.@ @a.b a@b a@@b.c é.a@b-.c-é",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000001.2.3.255 99999999999.1.1.1 😀10.0.0.1😀",
    "4111111111111111 4111-1111-1111-1111  4111 1111 1111 1112, 1 4111111111111111, 4222222222222",
    "+1 (555) 010-9999. +12 +1234567890123456 ++49.30.12.34.56.78 +30569309025904",
    "30569309025904@10.1.2.3",
]


def evaluate_on_texts(spark, expression, texts) -> list:
    result_df = make_df(spark, "text string", zip(texts)).select(expression)
    return [row[0] for row in result_df.collect()]


def test_job_matches_brute_force(spark, corpus_dir, documents):
    expected = []
    for doc in documents:
        spans = find_pii_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        ]
        expected.append(
            (doc["doc_id"], *counts, sha256(serialized_spans), serialized_spans)
        )
    result_df = personal_data_spans(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert "Python" not in get_physical_plan(result_df)
