import math
import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from stayspark.llm.bit_mixer import PAD_BYTE, ContextConfig, AdaptiveScorer
from stayspark.llm.context_mixing import fit_context_model
from stayspark.llm.jobs import language_model_scores
from stayspark.llm.unigrams import fit_unigrams
from tests.llm.brute_force import held_out, lower, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    make_df,
    collect_records,
    session_settings,
)

TRAINING_TEXTS = [generate_text(seed, 1500) for seed in range(40)]


def build_unigram_scorer(training_texts: list[str | None]):
    counts = Counter(
        token for text in training_texts for token in [*split_words(lower(text)), None]
    )
    denominator = counts.total() + len(counts) + 1

    def score(text: str | None) -> tuple[int, int, float]:
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        log_probs = (math.log10((count + 1) / denominator) for count in token_counts)
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            sum(log_probs),
        )

    return score, counts.total()


def bits_per_byte(spark, model, texts: list[str | None]) -> list[float]:
    costs_df = (
        make_df(spark, "text string", zip(texts)).coalesce(1).select(model.cost("text"))
    )
    return [row[0]["bits"] / row[0]["bytes"] for row in costs_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        make_df(spark, "text string", zip(TRAINING_TEXTS)), ContextConfig(table_bits=18)
    )


def test_job_matches_brute_force_and_compresses_held_out_text(
    spark, corpus_dir, documents
):
    score, train_tokens = build_unigram_scorer(
        [d["text"] for d in documents if not held_out(d["doc_id"], 7)]
    )
    expected = [
        (doc["doc_id"], held_out(doc["doc_id"], 7), train_tokens, *score(doc["text"]))
        for doc in documents
    ]
    actual = language_model_scores(spark, corpus_dir).toArrow()
    exact_columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    assert_same_rows(actual.select(exact_columns), expected)
    assert all(-math.inf < row["score"] < 0 for row in collect_records(actual))
    held_out_bpb = [
        r["bits_per_byte"]
        for r in collect_records(actual)
        if r["held_out"] and r["n_tokens"] > 40
    ]
    assert mean(held_out_bpb) < 2.8


@pytest.mark.parametrize("common", [0, 12])
def test_rare_tokens_are_scored_via_join(spark, common):
    training_texts = [*TRAINING_TEXTS[:3], *EDGE_CASE_TEXTS]
    texts = [generate_text(77, 300), *EDGE_CASE_TEXTS] * 2
    score, _ = build_unigram_scorer(training_texts)
    with session_settings(spark, NO_BROADCAST_CONF):
        unigram_model = fit_unigrams(make_df(spark, "text string", zip(training_texts)))
        result_df = unigram_model.score(
            make_df(spark, "text string", zip(texts)), "text", common=common
        )
        assert_same_rows(result_df, [(text, *score(text)) for text in texts])


def test_bits_per_byte_of_unseen_text_is_close_to_entropy(spark, model):
    text = generate_text(99, 3000)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    # Each word has one of four lengths (2 bits) and averages 2.5 syllables, each drawn from ten.
    entropy = 3000 * (2 + 2.5 * math.log2(10)) / len(text)
    unseen_bpb, shuffled_bpb, foreign_bpb = bits_per_byte(
        spark, model, [text, shuffled_text, generate_text(9, 500, "de")]
    )
    assert 0.9 * entropy < unseen_bpb < 1.12 * entropy
    assert min(shuffled_bpb, foreign_bpb) > 2 * unseen_bpb


def test_next_byte_probabilities_sum_to_one(model):
    scorer = AdaptiveScorer(model.contexts, *model.predictors.value, model.mixer)
    prefix = generate_text(5, 100).encode()
    continuations = [
        prefix + bytes([byte]) for byte in range(256) if byte != ord(PAD_BYTE)
    ]
    prefix_bits, *continuation_bits = scorer.bits([prefix, *continuations])
    assert np.exp2(prefix_bits - np.array(continuation_bits)).sum() == pytest.approx(
        1, abs=0.002
    )


def test_model_adapts_within_document(spark, model):
    foreign_text = generate_text(3, 100, "de")
    single_bpb, repeated_bpb = bits_per_byte(
        spark, model, [foreign_text, " ".join([foreign_text] * 20)]
    )
    assert repeated_bpb < 0.9 * single_bpb


def test_score_is_independent_of_other_rows(spark, model):
    # The random text has more distinct n-grams than the scorer holds in memory at once.
    noise = random.Random(1).randbytes(700_000).decode("latin-1")
    texts = [generate_text(50, 400), *EDGE_CASE_TEXTS]
    bpb_with_noise = bits_per_byte(spark, model, [noise, *reversed(texts)])
    assert bits_per_byte(spark, model, texts) == pytest.approx(
        bpb_with_noise[:0:-1], rel=1e-5
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = fit_context_model(
        make_df(spark, "text string", []), ContextConfig(table_bits=10)
    )
    assert bits_per_byte(spark, untrained_model, ["any text", None]) == pytest.approx(
        [8, 8]
    )
