"""Label binning and deterministic train/validation splits.

Each split is returned as a column expression that evaluates to ``TRAIN`` or ``VAL``. Applying it
requires no shuffle, and the result is independent of row order and partitioning.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, when

from stayspark.functions.columns import array_literal, column, seeded_hash
from stayspark.functions.times import timestamp_ntz_literal
from stayspark.operators.quantiles import (
    RankInterval,
    exact_quantiles,
    refine_rank_intervals,
)

TRAIN, VAL = "train", "val"
LOWEST_DRAW, HIGHEST_DRAW = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SplitRules:
    """Validation fraction, seed and number of label strata (1 disables stratification)."""

    val_size: float = 0.3
    seed: int = 42
    strata: int = 10

    def __post_init__(self):
        if not 0 < self.val_size < 1:
            raise ValueError(
                f"val_size must lie between 0 and 1, not {self.val_size!r}"
            )
        if self.strata < 1:
            raise ValueError(f"strata must be at least 1, not {self.strata!r}")

    def n_val(self, n_rows: int) -> int:
        # Parse as a decimal to avoid floating-point error, so 0.3 of 10 rows is exactly 3.
        return math.ceil(Fraction(str(self.val_size)) * n_rows)


DEFAULT_SPLIT = SplitRules()


@dataclass(frozen=True)
class LabelBins:
    """Right-closed bins with strictly increasing edges. The first bin also includes the minimum.

    ``sizes`` holds the row count of each bin at fit time.
    """

    label: str
    edges: tuple[float, ...]
    sizes: tuple[int, ...]

    def bounds(self) -> list[tuple[float, float]]:
        """Return each bin's lower and upper edge. A constant label has one bin."""
        return list(pairwise(self.edges * 2 if len(self.edges) == 1 else self.edges))

    def number(self) -> Column:
        """Return the 0-based bin index of each row."""
        label = column(self.label)
        return sum(((label > edge).cast("int") for edge in self.edges[1:-1]), lit(0))


def fit_label_bins(df: DataFrame, label_col: str, n_bins: int = 10) -> LabelBins:
    """Bin the label by exact quantiles. Duplicate edges are merged, so equal labels share a bin."""
    probabilities = [Fraction(i, n_bins) for i in range(n_bins + 1)]
    [quantiles] = exact_quantiles(df, [column(label_col)], probabilities)
    distinct_edges = sorted(set(quantiles))
    cumulative_counts = [
        0,
        *(upper_edge.n_up_to for upper_edge in distinct_edges[1:] or distinct_edges),
    ]
    sizes = tuple(
        current - previous for previous, current in pairwise(cumulative_counts)
    )
    return LabelBins(label_col, tuple(edge.value for edge in distinct_edges), sizes)


def exact_stratified_split(
    df: DataFrame,
    key: str,
    rules: SplitRules = DEFAULT_SPLIT,
    bins: LabelBins | None = None,
) -> Column:
    """Return a random split with exactly ``ceil(val_size * n)`` validation rows, stratified by bin.

    Each row's unique ``key`` is hashed, and the lowest hashes in each bin go to the training set.
    Only the threshold hash of each bin is searched for, so the rows are never sorted. If given,
    ``bins`` must have been fitted on ``df``, and ``ValueError`` is raised if a bin has only one row
    or either split would have fewer rows than there are bins.
    """
    stratum, sizes = (
        (lit(0), [df.count()]) if bins is None else (bins.number(), bins.sizes)
    )
    non_empty_sizes = {bin_index: size for bin_index, size in enumerate(sizes) if size}
    if bins is not None:
        _validate_strata(non_empty_sizes, rules)
    key_hash = seeded_hash(rules.seed, "split", column(key))
    threshold_intervals = [
        RankInterval(
            bin_index,
            quota - 1,
            LOWEST_DRAW,
            HIGHEST_DRAW,
            0,
            non_empty_sizes[bin_index],
        )
        for bin_index, quota in allocate_training_quotas(non_empty_sizes, rules).items()
        if quota
    ]
    hashes_df = df.select(stratum.alias("series"), key_hash.alias("value"))
    thresholds = [None] * len(sizes)
    for interval in refine_rank_intervals(hashes_df, threshold_intervals):
        if interval.rank != interval.start + interval.size - 1:
            raise ValueError(
                f"An exact split needs a unique key, but {key!r} has repeated values"
            )
        thresholds[interval.series] = interval.low
    return when(
        key_hash <= get(array_literal(thresholds, "bigint"), stratum), TRAIN
    ).otherwise(VAL)


def stable_hash_split(key: str, rules: SplitRules = DEFAULT_SPLIT) -> Column:
    """Return a hash-based split in which a key's assignment never changes. Sizes are approximate.

    The hash is independent of the label, so each stratum is split proportionally in expectation
    without having to compute the strata.
    """
    key_hash = seeded_hash(rules.seed, "split", column(key))
    train_threshold = HIGHEST_DRAW - rules.n_val(2**64)
    return when(key_hash <= train_threshold, TRAIN).otherwise(VAL)


def time_split(time_col: str, cutoff: datetime) -> Column:
    """Assign rows at or after ``cutoff`` to validation, and earlier or null times to training."""
    return when(column(time_col) >= timestamp_ntz_literal(cutoff), VAL).otherwise(TRAIN)


def allocate_training_quotas(
    sizes: Mapping[int, int], rules: SplitRules
) -> dict[int, int]:
    """Allocate training rows to strata by largest remainder. Ties go to the lower stratum."""
    n_rows = sum(sizes.values())
    n_train = n_rows - rules.n_val(n_rows)
    quotas = {stratum: size * n_train // n_rows for stratum, size in sizes.items()}
    strata_by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * n_train % n_rows), stratum)
    )
    for stratum in strata_by_remainder[: n_train - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _validate_strata(sizes: Mapping[int, int], rules: SplitRules) -> None:
    singleton_strata = sorted(stratum for stratum, size in sizes.items() if size == 1)
    if singleton_strata:
        raise ValueError(
            f"Cannot stratify: the label bins {singleton_strata} have only one row"
        )
    n_rows = sum(sizes.values())
    min_split_size = min(rules.n_val(n_rows), n_rows - rules.n_val(n_rows))
    if min_split_size < len(sizes):
        raise ValueError(
            f"Cannot stratify: a side of {min_split_size} rows has fewer rows than the "
            f"{len(sizes)} label bins"
        )
