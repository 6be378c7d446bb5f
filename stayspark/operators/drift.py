"""Measure per-column distribution drift between two sets of rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
)

from stayspark.functions.columns import as_number, column
from stayspark.operators.quantiles import Quantile, exact_quantiles

DECILES = [Fraction(i, 10) for i in range(1, 10)]
# Count used for a bin that is empty in one of the two periods, which keeps the index finite.
EMPTY_BIN_PSEUDOCOUNT = 0.5


def compute_population_stability_index(
    df: DataFrame,
    is_later: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the PSI (``stability_index``) per ``feature_name`` over ``n_bins`` non-empty bins.

    Numeric columns are binned by the deciles of the earlier rows and categorical columns by value,
    with an extra bin for missing values. ``unseen_share`` is the fraction of later rows in bins
    with no earlier rows. Categories are never collected to the driver. Raises ``ValueError`` if
    either period has no rows.
    """
    n_earlier, n_later = df.agg(count_if(~is_later), count_if(is_later)).first()
    if not (n_earlier and n_later):
        raise ValueError(
            f"A side is empty: {n_earlier} earlier and {n_later} later rows"
        )
    edges = exact_quantiles(
        df.filter(~is_later), list(map(column, numeric_cols)), DECILES
    )
    bin_exprs = dict(
        zip(numeric_cols, map(_decile_bin, numeric_cols, edges), strict=True)
    )
    bin_exprs |= {name: column(name) for name in categorical_cols}
    bin_structs = (
        struct(lit(name), expr.cast("string")) for name, expr in bin_exprs.items()
    )
    feature_bins = inline(array(*bin_structs)).alias("feature_name", "bin")
    unpivoted_df = df.select(is_later.alias("later"), feature_bins)
    counts_df = unpivoted_df.groupBy("feature_name", "bin").agg(
        count_if(~col("later")).alias("earlier"), count_if("later").alias("later")
    )

    expected = greatest("earlier", lit(EMPTY_BIN_PSEUDOCOUNT)) / n_earlier
    actual = greatest("later", lit(EMPTY_BIN_PSEUDOCOUNT)) / n_later
    unseen_count = when(col("earlier") == 0, col("later")).otherwise(0)
    return counts_df.groupBy("feature_name").agg(
        count("*").alias("n_bins"),
        F.sum((actual - expected) * log(actual / expected)).alias("stability_index"),
        (F.sum(unseen_count) / n_later).alias("unseen_share"),
    )


def _decile_bin(name: str, edges: Sequence[Quantile]) -> Column:
    value = as_number(column(name))
    return sum(
        ((value > edge.value).cast("int") for edge in edges), when(value.isNotNull(), 0)
    )
