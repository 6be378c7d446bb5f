"""Predefined corpus jobs. Each applies one operator to a whole table under ``tables_dir``."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    lit,
    sha2,
    size,
    transform,
)

from stayspark.llm import bpe, personal_data
from stayspark.llm.bit_mixer import ContextConfig
from stayspark.llm.context_mixing import fit_context_model
from stayspark.llm.frames import repartition_small_table
from stayspark.llm.language_id import fit_language_profiles
from stayspark.llm.mixing import in_rotation, plan_mixture
from stayspark.llm.simhash import near_duplicate_groups
from stayspark.llm.substring_dedup import remove_repeated_passages
from stayspark.llm.unigrams import fit_unigrams
from stayspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    create_rules_df,
)
from stayspark.llm.vector_search import build_index, quantize_vectors, search_top_k
from stayspark.sources.tables import read_table

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Mean weights of 5, 2 and 1. Training shifts from the high-weight sources to the low-weight ones.
SOURCE_SCHEDULES = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))
TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, tables_dir, "documents"))


def default_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, using profiles trained on three of four folds."""
    docs = read_documents(spark, tables_dir)
    is_held_out = _is_held_out(folds=4)
    prediction = fit_language_profiles(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_vectors(
    spark: SparkSession, tables_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` inner products for each vector whose id is a multiple of ``query_every``."""
    vectors = quantize_vectors(read_table(spark, tables_dir, "embeddings"))
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )


def language_model_scores(
    spark: SparkSession, tables_dir: str, contexts: ContextConfig = ContextConfig()
) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on six of seven folds."""
    docs = read_documents(spark, tables_dir)
    is_held_out = _is_held_out(folds=7)
    train_docs = docs.filter(~is_held_out)
    unigram_model = fit_unigrams(train_docs)
    context_model = fit_context_model(train_docs, contexts)
    cost = context_model.cost("text").alias("cost")
    return unigram_model.score(
        docs, "doc_id", is_held_out.alias("held_out"), cost
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("log10_probability").alias("base_score"),
        (col("cost.bits") * -math.log10(2)).alias("score"),
        (col("cost.bits") / col("cost.bytes")).alias("bits_per_byte"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents and summarize the result per document."""
    deduplicated = remove_repeated_passages(read_documents(spark, tables_dir))
    digest = sha2("kept_text", 256)
    n_spans = size("spans").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), n_spans
    )


def url_verdicts(
    spark: SparkSession, tables_dir: str, rules: Iterable[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    return apply_url_rules(
        read_table(spark, tables_dir, "pages"), create_rules_df(spark, rules)
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, in order of first use."""
    plan = plan_mixture(
        read_documents(spark, tables_dir), in_rotation(*SOURCE_SCHEDULES)
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's PII spans, with counts for the four high-confidence kinds."""
    spans = personal_data.find_spans(col("text")).alias("spans")
    kinds = [recognizer.kind for recognizer in personal_data.CERTAIN]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans_col: Column | str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    spans_df = read_documents(spark, tables_dir).select("doc_id", spans)
    return spans_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path or default_tokenizer_path())
    encoded = bpe.encode(
        read_documents(spark, tables_dir), tokenizer, with_decoded=True
    )
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
