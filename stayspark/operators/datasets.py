"""Build model-ready training and validation data from any labeled DataFrame."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from stayspark.functions.columns import column
from stayspark.operators.batches import assign_train_val_batches, add_row_index
from stayspark.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    fit_cleaner,
)
from stayspark.operators.splits import (
    DEFAULT_SPLIT,
    SplitRules,
    exact_stratified_split,
    fit_label_bins,
)
from stayspark.operators.vectors import ModelInput, build_input_vector
from stayspark.session import run_in_parallel

SURROGATE_KEY = "_row_no"


@dataclass(frozen=True)
class Dataset:
    """Rows with a valid label, their split assignment (``side``) and their feature encoding.

    ``frame`` is not yet cleaned: imputation and encoding are defined by ``inputs``, which is stored
    with a trained model, so training and scoring use the same expressions. ``name`` identifies the
    kind of dataset and is also stored with the model.
    """

    frame: DataFrame
    key: str
    label: str
    side: Column
    inputs: tuple[ModelInput, ...]
    name: str = "features"

    @property
    def feature_names(self) -> list[str]:
        return [model_input.name for model_input in self.inputs]

    def vectors(self, element_type: str = "float") -> DataFrame:
        """Return the key, ``split``, ``features`` and ``label`` of each row.

        Feature names are stored in the ``features`` column metadata, which is preserved in Parquet.
        """
        return self.frame.select(*self._vector_columns(element_type))

    def batches(
        self, epochs: int = 1, batch_size: int = 64, seed: int = 42
    ) -> DataFrame:
        """Return float32 ``vectors`` for each ``epoch``, with their ``batch_no`` and ``slot_no``.

        Each split is batched separately: training rows are reordered every epoch, and validation
        rows are ordered by key. Vectors are built after the sort to keep the one-hot indicators out
        of the shuffle. Pass the result to ``assemble_batches`` for one matrix per batch.
        """
        batched_df = assign_train_val_batches(
            self.frame, self.key, self.side, epochs, batch_size, seed
        )
        key, split, *vector_cols = self._vector_columns("float")
        return batched_df.select(
            "epoch", key, split, "batch_no", "slot_no", *vector_cols
        )

    def _vector_columns(self, element_type: str) -> list[Column]:
        features = build_input_vector(self.frame, self.inputs, element_type)
        return [
            column(self.key),
            self.side.alias("split"),
            features.alias("features", metadata={"feature_names": self.feature_names}),
            column(self.label).cast(element_type).alias("label"),
        ]


def build_dataset(
    df: DataFrame,
    key: str | None,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    split: SplitRules = DEFAULT_SPLIT,
    name: str = "features",
) -> Dataset:
    """Fit a cleaner on all rows with a valid label and compute an exact label-stratified split.

    ``key`` names a unique column, which is never used as a feature. If it is None, a surrogate key
    is generated by ordering the rows by content. ``df`` is scanned several times, so materialize it
    first if it is expensive to compute.
    """
    valid_df = rules.keep(df)
    if key is None:
        key, valid_df = SURROGATE_KEY, _add_surrogate_key(valid_df)
    elif key not in df.columns:
        raise ValueError(
            f"The frame has no key column {key!r}; name another one, or none"
        )
    rules = replace(rules, ids=(*rules.ids, key))

    def assign_splits() -> Column:
        bins = (
            fit_label_bins(valid_df, rules.label, split.strata)
            if split.strata > 1
            else None
        )
        return exact_stratified_split(valid_df, key, split, bins)

    split_col, cleaner = run_in_parallel(
        df.sparkSession, [assign_splits, lambda: fit_cleaner(df, rules)]
    )
    return Dataset(valid_df, key, rules.label, split_col, cleaner.inputs(), name)


def _add_surrogate_key(df: DataFrame) -> DataFrame:
    # Duplicate rows are interchangeable; the source partition ID only prevents partition skew.
    with_origin_df = df.withColumn("_origin", spark_partition_id())
    indexed_df, _ = add_row_index(
        with_origin_df, SURROGATE_KEY, *map(column, with_origin_df.columns)
    )
    return indexed_df.drop("_origin")
