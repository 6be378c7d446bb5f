"""Expressions for column name quoting, missing value handling and deterministic hashing."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, isnan, lit, nanvl, when, xxhash64
from pyspark.sql.types import DoubleType, FloatType, StructField

# Placeholder category for null strings.
UNKNOWN = "Unknown"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_valid_number(value: Column) -> Column:
    """Check whether a numeric value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_missing(field: StructField) -> Column:
    """Check whether a column of any type is null, or NaN if it is a floating-point column."""
    value = column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return ~is_valid_number(value)
    return value.isNull()


def as_number(value: Column) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def fill_unknown(col: Column | str) -> Column:
    """Replace nulls in a string column with ``UNKNOWN``."""
    return coalesce(col, lit(UNKNOWN))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def seeded_hash(seed: int, namespace: str, *cols: Column) -> Column:
    """Return a uniform 64-bit hash that depends only on the seed, namespace and column values.

    Unlike ``rand``, it is deterministic across repartitioning and task retries. Hashes in
    different namespaces are independent, so one seed can drive both a split and a shuffle.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), *cols)
