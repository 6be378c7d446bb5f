"""Aggregations over coded entries, such as diagnoses, that match a code dictionary.

An entry matches every dictionary row with the same code. To avoid that join fan-out, the dictionary
is first aggregated to one row per code with its row count. Codes are parsed on the dictionary side,
once per code instead of once per entry.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    size,
    when,
)

from stayspark.functions.codes import parse_numeric_code
from stayspark.operators.joins import salted_lookup_join, semi_join
from stayspark.operators.sizing import fits_broadcast

CodeRanges = Mapping[str, tuple[int, int]]


def summarize_codes(
    entries: DataFrame,
    dictionary: DataFrame,
    key: str,
    code_col: str,
    ranges: CodeRanges,
    count_col: str,
) -> DataFrame:
    """Count distinct known codes, and dictionary matches per range, for each key with a match."""
    lookup_df = _count_dictionary_rows(dictionary, code_col).withColumn(
        "_number", parse_numeric_code(col(code_col))
    )
    range_counts = [
        F.sum(
            when(col("_number").between(*bounds), col("dictionary_rows")).otherwise(0)
        )
        for bounds in ranges.values()
    ]
    matched_df = salted_lookup_join(entries.select(key, code_col), code_col, lookup_df)
    counts_df = matched_df.groupBy(key).agg(
        _count_distinct_codes(dictionary, code_col), *range_counts
    )
    return counts_df.toDF(key, count_col, *ranges)


def count_code_ranges(
    entries: DataFrame,
    dictionary: DataFrame,
    key: str,
    code_col: str,
    ranges: CodeRanges,
) -> DataFrame:
    """Count dictionary matches and distinct codes for each observed key and ``range_name`` pair."""
    numeric_code = parse_numeric_code(col(code_col))
    range_names = array(
        *(when(numeric_code.between(*bounds), name) for name, bounds in ranges.items())
    )
    lookup_df = _count_dictionary_rows(dictionary, code_col)
    range_lookup_df = lookup_df.withColumn(
        "range_name", explode(array_compact(range_names))
    )
    matched_df = salted_lookup_join(
        entries.select(key, code_col), code_col, range_lookup_df
    )
    return matched_df.groupBy(key, "range_name").agg(
        F.sum("dictionary_rows").alias("n_entries"),
        _count_distinct_codes(dictionary, code_col).alias("n_codes"),
    )


def get_known_codes(
    entries: DataFrame, dictionary: DataFrame, key: str, code_col: str
) -> DataFrame:
    """Return the distinct (key, code) pairs whose code is in the dictionary."""
    matched_df = semi_join(entries.select(key, code_col), code_col, dictionary)
    if not _is_small_dictionary(dictionary, code_col):
        return matched_df.select(key, code_col).distinct()
    code_sets_df = matched_df.groupBy(key).agg(collect_set(code_col).alias("_codes"))
    return code_sets_df.select(key, explode("_codes").alias(code_col))


def find_irregular_codes(
    entries: DataFrame, dictionary: DataFrame, key: str, code_col: str
) -> DataFrame:
    """Count entries and keys for each used code that is missing or duplicated in the dictionary."""
    lookup_df = _count_dictionary_rows(dictionary, code_col)
    joined_df = salted_lookup_join(
        entries.select(key, code_col), code_col, lookup_df, how="left"
    )
    irregular_df = joined_df.fillna({"dictionary_rows": 0}).filter(
        col("dictionary_rows") != 1
    )
    return irregular_df.groupBy(code_col, "dictionary_rows").agg(
        count("*").alias("n_entries"), count_distinct(key).alias("n_keys")
    )


def _count_distinct_codes(dictionary: DataFrame, code_col: str) -> Column:
    """Return an aggregate expression that counts the distinct codes of matched entries."""
    if _is_small_dictionary(dictionary, code_col):
        return size(collect_set(code_col)).cast("long")
    return count_distinct(code_col)


def _is_small_dictionary(dictionary: DataFrame, code_col: str) -> bool:
    """Check whether there are few enough codes to ``collect_set`` per key, saving a shuffle."""
    return fits_broadcast(dictionary.select(code_col))


def _count_dictionary_rows(dictionary: DataFrame, code_col: str) -> DataFrame:
    return dictionary.groupBy(code_col).agg(count("*").alias("dictionary_rows"))
