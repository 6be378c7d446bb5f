"""URL allow and block rules, evaluated with Bloom filter cascades to avoid joining the pages.

A rule's key is its host concatenated with its path. Each URL expands to the candidate keys that
could match it: a host suffix followed by a path prefix, for each combination of lengths found in
the rules. The cascades are exact over the candidate keys of all pages.
"""

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    concat,
    greatest,
    ifnull,
    inline,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from stayspark.functions.columns import array_literal
from stayspark.llm.bloom_cascade import fit_bloom_cascade
from stayspark.llm.frames import bind_once
from stayspark.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = "struct<length: int, host_length: int, key: string, blocks: boolean>"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``apply_url_rules`` expects."""
    rule_type = "struct<verdict: string, host: string, path: string>"
    rows = array_literal((UrlRule(*rule)._asdict() for rule in rules), rule_type)
    return spark.range(1, numPartitions=1).select(inline(rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 250_000,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches a ``url`` on its host or any subdomain whose
    path starts with the rule's path. Hosts are compared with A-Z lowercased. The longest rule takes
    precedence, then the longer host, then block over allow. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate pages are preserved. A rule without a host is ignored, and a rule without a path
    matches every path.

    More than ``rules_per_pass`` rules are applied in multiple passes, which limits the size of the
    filters that each task holds in memory.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    rules = materialize(_add_rule_keys(rules))
    candidates = _build_candidate_keys(rules)
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    result_df = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    result_df = result_df.withColumn("found", lit(None).cast(_RULE_MATCH_TYPE))

    n_passes = math.ceil(rules.count() / rules_per_pass)
    for pass_index in range(n_passes):
        result_df = materialize(result_df) if pass_index else result_df
        pass_rules = rules.filter(pmod(xxhash64("key"), lit(n_passes)) == pass_index)
        best_match = _match_longest_rule(result_df, candidates, pass_rules)
        result_df = result_df.withColumn("found", greatest("found", best_match))

    is_blocked = col("found.blocks")
    verdict = (
        when(is_blocked, BLOCK)
        .when(~is_blocked, ALLOW)
        .otherwise(default)
        .alias("verdict")
    )
    return result_df.select(
        "page_id", "host", "path", col("found.key").alias("rule"), verdict
    )


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _add_rule_keys(rules: DataFrame) -> DataFrame:
    path = ifnull("path", lit(""))
    verdict = col("verdict")
    verdict_error = raise_error(lit(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}"))
    is_block_rule = when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        verdict_error
    )
    can_match = (
        (col("host") != "") & ~col("host").contains("/") & path.rlike(r"^(/|\z)")
    )
    return rules.filter(can_match).select(
        concat(_ascii_lower("host"), path).alias("key"),
        size(split("host", r"\.")).alias("labels"),
        length(path).alias("path_length"),
        is_block_rule.alias("blocks"),
    )


def _build_candidate_keys(rules: DataFrame) -> Column:
    """Build the candidate keys for a ``host`` and ``path``, as structs that sort by precedence."""
    shape_rows = rules.select("labels", "path_length").distinct().collect()
    shapes = array_literal(
        (row.asDict() for row in shape_rows), "struct<labels: int, path_length: int>"
    )

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        key = concat(host, left("path", shape["path_length"]))
        lengths = length(key).alias("length"), length(host).alias("host_length")
        return struct(*lengths, key.alias("key"))

    return transform(
        F.filter(shapes, lambda s: s["path_length"] <= length("path")), build_candidate
    )


def _match_longest_rule(
    pages: DataFrame, candidates: Column, rules: DataFrame
) -> Column:
    """Find the longest matching rule, using one cascade for membership and one for the verdict."""
    rule_cascade = fit_bloom_cascade(rules, pages.select(inline(candidates)))
    block_cascade = fit_bloom_cascade(rules.filter("blocks"), rules)

    def with_verdict(best_match: Column) -> Column:
        return best_match.withField("blocks", block_cascade.contains(best_match["key"]))

    matches = F.filter(
        candidates, lambda candidate: rule_cascade.contains(candidate["key"])
    )
    return bind_once(array_max(matches), with_verdict)
