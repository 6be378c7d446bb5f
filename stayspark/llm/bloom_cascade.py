"""Exact set membership from a cascade of Bloom filters (Larisch et al., 2017), in plain SQL terms.

The first level holds the listed keys. Each further level holds the keys that the level before it
lets through by mistake, so the levels alternate between unlisted and listed keys until none is
left. For every key of the universe that the cascade was fitted to, its answer is exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_or,
    call_function,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from stayspark.functions.columns import array_literal
from stayspark.sources.storage import materialize

# No level has more 64-bit words than this, 4 MiB. A fuller level only makes the cascade deeper.
MAX_LEVEL_WORDS = 2**19
# Each level is sized so that the next has about 2**-2 times as many keys.
_SHRINK_BITS = 2


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    words: Sequence[int]

    def may_contain(self, key: Column) -> Column:
        words = array_literal(self.words, "long")

        def is_set(number: Column) -> Column:
            word, mask = self.cell(key, number)
            return get(words, word).bitwiseAND(mask) != 0

        return forall(self.hash_numbers(), is_set)

    def hash_numbers(self) -> Column:
        return sequence(lit(1), lit(self.n_hashes))

    def cell(self, key: Column, number: Column) -> tuple[Column, Column]:
        """The word, and the mask within it, of one of a key's bits."""
        bit = pmod(xxhash64(lit(self.seed), number, key), lit(64 * len(self.words)))
        mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
        return shiftright(bit, 6).cast("int"), mask


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed. It is an expression, so no join is needed."""
        overruled = lit(False)
        for level in reversed(self.levels):
            overruled = level.may_contain(key) & ~overruled
        return overruled


def fit_bloom_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Fit a cascade to two frames with a ``key`` column. Both may be empty or repeat keys.

    The universe is scanned twice and never shuffled: only the distinct keys that pass the first
    level are.
    """
    held = materialize(listed.select("key").distinct())
    others = universe.select("key")
    n_others = others.agg(approx_count_distinct("key")).first()[0]
    levels = []
    while n_held := held.count():
        level = _fit_level(held, n_held, n_others, seed=len(levels))
        mistaken = others.filter(level.may_contain(col("key")))
        if not levels:
            mistaken = _exclude_listed_keys(mistaken, held)
        levels.append(level)
        held, others, n_others = materialize(mistaken), held, n_held
    return BloomCascade(levels)


def _fit_level(keys: DataFrame, n_keys: int, n_others: int, seed: int) -> BloomFilter:
    halvings = _SHRINK_BITS + math.log2(max(1, n_others / n_keys))
    words = [0] * min(MAX_LEVEL_WORDS, math.ceil(n_keys * halvings / math.log(2) / 64))
    n_hashes = round(min(32, max(1, 64 * len(words) / n_keys * math.log(2))))
    level = BloomFilter(seed, n_hashes, words)
    word, mask = level.cell(col("key"), col("number"))
    hashed = keys.withColumn("number", explode(level.hash_numbers()))
    for place, bits in hashed.groupBy(word).agg(bit_or(mask)).collect():
        words[place] = bits
    return level


def _exclude_listed_keys(keys: DataFrame, listed: DataFrame) -> DataFrame:
    both = keys.withColumn("listed", lit(False)).union(
        listed.withColumn("listed", lit(True))
    )
    merged = both.groupBy("key").agg(bool_or("listed").alias("listed"))
    return merged.filter(~col("listed")).select("key")
