"""Skew-aware joins between a large fact table and lookup tables."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stayspark.functions.columns import column
from stayspark.operators.key_ranges import build_key_range_filter
from stayspark.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_hash_join,
    is_file_scan,
    get_shuffle_partitions,
)

# Hot keys are salted so that this many salt buckets would fill an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Hot key detection samples about this many bytes of input per salt bucket.
SAMPLE_BYTES_PER_BUCKET = 2048
# Hot keys are cached for this many DataFrames per session, to avoid rescanning a table.
HOT_KEY_CACHE_SIZE = 64
_hot_key_cache = WeakKeyDictionary()


def salted_lookup_join(
    facts: DataFrame,
    key: str,
    *lookups: DataFrame,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to each lookup on ``key``, salting hot keys to avoid skew.

    ``how`` is inner, left, semi or anti, and each lookup should have few rows per key. Lookups
    within the session's broadcast threshold are broadcast. Otherwise the fact rows of each hot key,
    including null, are spread across several tasks, and only that key's lookup rows are replicated.
    Either way, the result is the same as a regular join.

    Detecting hot keys requires a scan. Pass the table that ``facts`` was derived from as ``source``
    so that the scan reads only its key column.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join cannot be {how!r}")
    key_types = {df.schema[key].dataType.simpleString() for df in (facts, *lookups)}
    if len(key_types) > 1:
        raise ValueError(
            f"The key {key!r} must have one type, but has {sorted(key_types)}"
        )
    if all(map(fits_broadcast, lookups)):
        return _join_lookups(facts, map(broadcast, lookups), [key], how)
    source = facts if source is None else source
    if fits_broadcast(source):
        return _join_lookups(facts, lookups, [key], how)

    keys_df = source.select(key)
    if how in ("inner", "semi"):
        facts, keys_df = (df.filter(col(key).isNotNull()) for df in (facts, keys_df))
    # A shuffle hash join avoids sorting the fact table.
    lookups = [df.hint("shuffle_hash") if fits_hash_join(df) else df for df in lookups]
    n_buckets = salt_buckets_per_key(keys_df)
    if n_buckets is None:
        return _join_lookups(facts, lookups, [key], how)
    # Salts are deterministic across task retries. Hashing the row location spreads out duplicates.
    row_hash = xxhash64(*_row_location_columns(facts), *map(column, facts.columns))
    salt = when(n_buckets > 1, pmod(row_hash, n_buckets).cast("int")).otherwise(0)
    salted_facts = facts.withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    replicated_lookups = (lookup.withColumn("_salt", all_salts) for lookup in lookups)
    return _join_lookups(salted_facts, replicated_lookups, [key, "_salt"], how).drop(
        "_salt"
    )


def semi_join(facts: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Return the fact rows whose key exists in ``lookup``."""
    return salted_lookup_join(facts, key, lookup.select(key).distinct(), how="semi")


def prefilter_by_keys(facts: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Prefilter ``facts`` before a join to ``lookup``, returning a superset of the matching rows.

    The fact table is not shuffled. A large one is filtered by the lookup's key ranges, and by the
    keys themselves if they can be broadcast. A small one is returned unchanged.
    """
    return make_key_prefilter(key, lookup)(facts)


def make_key_prefilter(key: str, lookup: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``prefilter_by_keys`` function that computes the key ranges only once."""
    keys_df = lookup.select(key)
    get_range_filter = cache(lambda: build_key_range_filter(keys_df, key))

    def prefilter(facts: DataFrame) -> DataFrame:
        if fits_broadcast(facts):
            return facts
        if isinstance(keys_df.schema[key].dataType, IntegralType):
            facts = facts.filter(get_range_filter())
        if fits_broadcast(keys_df):
            facts = facts.join(broadcast(keys_df), key, "semi").select(
                *map(column, facts.columns)
            )
        return facts

    return prefilter


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the non-null keys that have more than ``threshold`` rows."""
    counts_df = df.filter(col(key).isNotNull()).groupBy(key).count()
    return counts_df.filter(col("count") > threshold).select(key)


def salt_buckets_per_key(keys_df: DataFrame) -> Column | None:
    """Return the salt bucket count per key of a single-column DataFrame, or None if no key is hot.

    There are fewer hot keys than ``SALT_BUCKETS_PER_PARTITION`` times the number of shuffle
    partitions. Their hashes are embedded in the expression as literals, so both sides of a join and
    all task retries agree on them.
    """
    spark = keys_df.sparkSession
    key_hash = xxhash64(*map(column, keys_df.columns))
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    session_cache = _hot_key_cache.setdefault(spark, {})
    cache_key = keys_df.semanticHash(), estimate_size_bytes(keys_df), total_buckets
    if (hashes_by_bucket_count := session_cache.get(cache_key)) is None:
        if len(session_cache) >= HOT_KEY_CACHE_SIZE:
            session_cache.clear()
        hashes_by_bucket_count = session_cache[cache_key] = _detect_hot_key_values(
            keys_df, key_hash, total_buckets
        )
    if not hashes_by_bucket_count:
        return None
    cases = (
        when(key_hash.isin(hashes), n_buckets)
        for n_buckets, hashes in hashes_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))


def _detect_hot_key_values(
    keys_df: DataFrame, key_hash: Column, total_buckets: int
) -> dict[int, list[int]]:
    fraction = (
        SAMPLE_BYTES_PER_BUCKET * total_buckets / max(1, estimate_size_bytes(keys_df))
    )
    counts_df = (
        keys_df.sample(fraction=min(1.0, max(1e-7, fraction)), seed=0)
        .rollup(key_hash)
        .count()
    )
    # The rollup's grand total is the largest count, so it sorts first.
    top_counts = counts_df.orderBy(desc("count")).limit(total_buckets + 1).collect()
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, row_count in top_counts:
        full_buckets = row_count * total_buckets // top_counts[0]["count"]
        if hash_value is not None and full_buckets:
            hashes_by_bucket_count[2 ** full_buckets.bit_length()].append(hash_value)
    return hashes_by_bucket_count


def _row_location_columns(facts: DataFrame) -> list[Column]:
    """Return each row's file block, or else its partition ID, which prevents predicate pushdown."""
    if not is_file_scan(facts):
        return [spark_partition_id()]
    file_metadata = facts.metadataColumn("_metadata")
    return [file_metadata["file_path"], file_metadata["file_block_start"]]


def _join_lookups(
    facts: DataFrame, lookups: Iterable[DataFrame], on: list[str], how: str
) -> DataFrame:
    for lookup in lookups:
        facts = facts.join(lookup, on, how)
    return facts
