"""Assembly of DataFrame columns into the input vector of a neural network."""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    crc32,
    lit,
    raise_error,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from stayspark.functions.columns import array_literal, as_number, column, fill_unknown


class ModelInput(NamedTuple):
    """One element of the input vector.

    Without a ``category``, it is the column's numeric value, or ``fill_value`` if that is missing.
    Otherwise it is a one-hot indicator for the category, with nulls treated as ``UNKNOWN``.
    """

    source_column: str
    category: str | None = None
    fill_value: float | None = None

    @property
    def name(self) -> str:
        if self.category is None:
            return self.source_column
        return f"{self.source_column}_{self.category}"


def build_input_vector(
    df: DataFrame, inputs: Sequence[ModelInput], element_type: str
) -> Column:
    """Assemble the inputs of each row of ``df`` into an unscaled array of floats or doubles.

    Raises ``ValueError`` if a column is absent or has the wrong type. A missing value in a column
    with no fill value fails the job at execution time. Both errors name the column.
    """
    validate_input_columns(df, inputs)
    subvectors = [
        (
            array(filled_number(group[0]).cast(element_type))
            if group[0].category is None
            else _one_hot_encode(group, element_type)
        )
        for group in _group_one_hot_inputs(inputs)
    ]
    return concat(*subvectors)


def filled_number(entry: ModelInput) -> Column:
    """Return a numeric input as a double, imputing missing values with its fill value."""
    if entry.fill_value is None:
        fallback = raise_error(
            f"Feature {entry.source_column!r} has a gap and no fill value"
        )
    else:
        fallback = lit(entry.fill_value)
    return coalesce(as_number(column(entry.source_column)), fallback)


def category_index(col_name: str, categories: Sequence[str]) -> Column:
    """Return the 1-based index of a string column's value in ``categories``, or 0 if not found.

    The categories are embedded as a literal hash table, so lookup time does not depend on their
    number. Unlike a join, this is a column expression that also works on streaming DataFrames.
    """
    n_buckets = len(categories) // 2 + 1
    bucket_categories = [[] for _ in range(n_buckets)]
    bucket_indices = [[0] for _ in range(n_buckets)]
    for index, category in enumerate(categories, start=1):
        bucket_id = zlib.crc32(category.encode()) % n_buckets
        bucket_categories[bucket_id].append(category)
        bucket_indices[bucket_id].append(index)
    value = fill_unknown(column(col_name))
    bucket = (crc32(value) % n_buckets).cast("int")
    position = array_position(
        array_literal(bucket_categories, "array<string>")[bucket], value
    ).cast("int")
    return array_literal(bucket_indices, "array<int>")[bucket][position]


def validate_input_columns(df: DataFrame, inputs: Sequence[ModelInput]) -> None:
    """Raise ``ValueError`` unless ``df`` has a column of the expected type for every input."""
    if not inputs:
        raise ValueError("There are no features to build a vector from")
    dtypes = {field.name: field.dataType for field in df.schema}
    for name, category, _ in inputs:
        if name not in dtypes:
            raise ValueError(f"The frame lacks the feature column {name!r}")
        if category is None and not isinstance(dtypes[name], NumericType | BooleanType):
            raise ValueError(
                f"Feature {name!r} is not numeric but {dtypes[name].simpleString()}"
            )
        if category is not None and not isinstance(dtypes[name], StringType):
            raise ValueError(
                f"Feature {name!r} is not text but {dtypes[name].simpleString()}"
            )


def _group_one_hot_inputs(inputs: Sequence[ModelInput]) -> Iterator[list[ModelInput]]:
    """Group consecutive, mutually exclusive one-hot indicators of the same source column."""
    group = {}
    for entry in inputs:
        first_entry = next(iter(group.values()), None)
        if first_entry and (
            None in (first_entry.category, entry.category)
            or first_entry.source_column != entry.source_column
            or entry.category in group
        ):
            yield list(group.values())
            group = {}
        group[entry.category] = entry
    yield list(group.values())


def _one_hot_encode(group: list[ModelInput], element_type: str) -> Column:
    """One-hot encode a group with a single expression whose size does not grow with the group."""
    index = category_index(group[0].source_column, [entry.category for entry in group])
    # Slice an array holding a single zero-padded 1. Index 0 (an unseen value) yields all zeros.
    zeros = [0.0] * len(group)
    padded_array = array_literal([*zeros, 1.0, *zeros], element_type)
    return F.slice(padded_array, len(group) + 2 - index, len(group))
