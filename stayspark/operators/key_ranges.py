"""A bounded-size filter for integer keys, with no false negatives and few false positives."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# The key range is split into about 2**14 equal-width cells, and the non-empty ones are collected.
CELL_BITS = 14
# Maximum number of ranges pushed down to a scan for data skipping.
MAX_RANGES = 64


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate on ``key`` that matches every non-null key in ``df``.

    The range conditions are pushed down to the scan, which skips files and pages outside them. The
    cell membership check drops most remaining non-matching rows before the shuffle.
    """
    key_col = col(key)
    keys_df = df.filter(key_col.isNotNull())
    min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return lit(False)
    cell_sql = (
        f"shiftright(`{key}`, {max(0, (max_key - min_key).bit_length() - CELL_BITS)})"
    )
    cell_stats = sorted(
        keys_df.groupBy(expr(cell_sql)).agg(F.min(key_col), F.max(key_col)).collect()
    )
    cell_ids, lows, highs = zip(*cell_stats, strict=True)

    indices_by_gap = sorted(
        range(1, len(cell_ids)), key=lambda i: highs[i - 1] - lows[i]
    )
    index_ranges = pairwise(
        [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(cell_ids)]
    )
    ranges_sql = " OR ".join(
        f"`{key}` >= {lows[a]} AND `{key}` <= {highs[b - 1]}" for a, b in index_ranges
    )
    return expr(f"({ranges_sql}) AND {cell_sql} IN ({', '.join(map(str, cell_ids))})")
