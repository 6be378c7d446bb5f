"""Profile many columns of a DataFrame in a single scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from stayspark.functions.columns import as_number, column, is_missing, fill_unknown


def aggregate_to_rows(
    df: DataFrame,
    name_col: str,
    measures: Mapping[str | int, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute several named sets of aggregates in one pass, returning one row per set and group.

    Only the aggregated result is unpivoted, not the input. Without ``by``, every name gets a row
    even if ``df`` is empty.
    """
    row_structs = [
        struct(
            lit(name).alias(name_col),
            *(expr.alias(alias) for alias, expr in aggs.items())
        )
        for name, aggs in measures.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*row_structs).alias("_rows"))
        .select(*by, inline("_rows"))
    )


def count_missing(df: DataFrame, column_name: str) -> Column:
    """Return an aggregate expression that counts the null or NaN values in a column."""
    return count_if(is_missing(df.schema[column_name]))


def stack_categories(
    df: DataFrame, column_names: Iterable[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot string columns to ``source_column`` and ``category``, plus ``passthrough_cols``."""
    category_structs = [
        struct(
            lit(name).alias("source_column"),
            fill_unknown(column(name)).alias("category"),
        )
        for name in column_names
    ]
    return df.select(inline(array(*category_structs)), *passthrough_cols)


def pearson_correlation(feature: Column, label: Column) -> Column:
    """Return an aggregate for Pearson's correlation over non-null pairs; null if undefined."""
    both_present = feature.isNotNull() & label.isNotNull()
    x = when(both_present, feature)
    y = when(both_present, label)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, as_number(correlation))
