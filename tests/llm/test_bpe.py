import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer
from stayspark.llm.jobs import default_tokenizer_path, token_round_trip
from tests.llm.brute_force import sha256
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *"  \n\t\x1c\x85\u00a0'.1eΣİ\u0301\u1100\u1161😀",
    "ll",
    "the",
    "<|endoftext|>",
]


def byte_level_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=[default_tokenizer_path, byte_level_path])
def tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(str(request.param()))


def test_job_matches_reference_tokenizer(spark, corpus_dir, documents):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    expected = []
    for doc in documents:
        token_ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append((doc["doc_id"], len(token_ids), *map(sha256, hash_inputs)))
    assert_same_rows(token_round_trip(spark, corpus_dir), expected)
