"""Schema-agnostic label filtering, missing value imputation and one-hot encoding.

Fitting is separate from transformation. The fitted state is stored in a ``Cleaner``, which can be
saved and applied unchanged to other data.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, count, desc, lit, posexplode
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from stayspark.functions.columns import as_number, column, is_valid_number, fill_unknown
from stayspark.operators.quantiles import exact_medians
from stayspark.operators.vectors import ModelInput
from stayspark.session import run_in_parallel


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for row filtering, feature selection and numeric imputation.

    Rows with a label above ``max_label`` are dropped, not clipped; None disables the limit. Columns
    in ``ids`` and ``not_features`` are never used as features and may be absent. Set
    ``max_indicators`` to fail fast when a free-text column is mistaken for a categorical one.
    """

    label: str = "los_hours"
    max_label: float | None = 720.0
    numeric_fill: str = "median"
    ids: Sequence[str] = ("icustay_id", "subject_id", "hadm_id")
    not_features: Sequence[str] = ("intime", "outtime")
    max_indicators: int | None = None

    def __post_init__(self):
        if self.numeric_fill not in ("median", "mean"):
            raise ValueError(
                f"numeric_fill must be 'median' or 'mean', not {self.numeric_fill!r}"
            )
        limit = self.max_label
        if limit is not None and (not isinstance(limit, Real) or math.isnan(limit)):
            raise ValueError(f"max_label must be a number or None, not {limit!r}")

    def role(self, field: StructField) -> str:
        """Classify a column as label or id by name, else numeric, categorical or other by type."""
        if field.name == self.label:
            return "label"
        if field.name in self.ids:
            return "id"
        if isinstance(field.dataType, NumericType):
            return "numeric"
        return "categorical" if isinstance(field.dataType, StringType) else "other"

    def columns(self, df: DataFrame, role: str) -> list[str]:
        return [field.name for field in df.schema if self.role(field) == role]

    def is_feature(self, name: str) -> bool:
        return name not in (self.label, *self.ids, *self.not_features)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose label is present, positive and at most ``max_label``."""
        if self.label not in df.columns:
            raise ValueError(
                f"The frame has no label column {self.label!r}: {df.columns}"
            )
        if not isinstance(df.schema[self.label].dataType, NumericType):
            raise ValueError(f"The label column {self.label!r} is not numeric")
        label = column(self.label)
        is_valid = is_valid_number(label) & (label > 0)
        return df.filter(
            is_valid if self.max_label is None else is_valid & (label <= self.max_label)
        )


DEFAULT_CLEANING_RULES = CleaningRules()


@dataclass(frozen=True)
class Cleaner:
    """Fitted cleaning state: the ordered feature columns, their fill values and their categories.

    The fill value is None for a column with no valid values. Boolean columns are imputed only in
    the input vector, where they are numeric; they are left unchanged in a cleaned DataFrame.
    """

    rules: CleaningRules
    features: Sequence[str]
    fills: Mapping[str, float | None]
    categories: Mapping[str, Sequence[str]]

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop rows with an invalid label and apply ``fill`` to the rest."""
        return self.fill(self.rules.keep(df))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute numeric columns as doubles and replace null categories with ``UNKNOWN``."""
        return df.select(*map(self._filled, df.schema))

    def encode(self, df: DataFrame) -> DataFrame:
        """One-hot encode an imputed DataFrame, placing the boolean indicator columns last.

        A category not seen during fitting is false in all of its column's indicators.
        """
        passthrough_cols = [
            column(name) for name in df.columns if name not in self.categories
        ]
        indicators = [
            (column(indicator.source_column) == indicator.category).alias(name)
            for name, indicator in self.indicator_columns(df.columns).items()
        ]
        return df.select(*passthrough_cols, *indicators)

    def indicator_columns(self, column_names: Iterable[str]) -> dict[str, ModelInput]:
        """Return the columns that ``encode`` adds, named ``<column>_<value>``.

        Spark resolves column names case-insensitively, so a name that collides with another,
        ignoring case, gets the suffix ``__2``, ``__3`` and so on.
        """
        used_names = {
            _normalize_case(name)
            for name in column_names
            if name not in self.categories
        }
        indicators_by_name = {}
        for indicator in self._indicators():
            name, suffix = indicator.name, 1
            while _normalize_case(name) in used_names:
                suffix += 1
                name = f"{indicator.name}__{suffix}"
            used_names.add(_normalize_case(name))
            indicators_by_name[name] = indicator
        return indicators_by_name

    def inputs(self) -> tuple[ModelInput, ...]:
        """Return the model inputs: non-categorical features in column order, then indicators."""
        numeric_cols = [name for name in self.features if name not in self.categories]
        empty_cols = [
            name
            for name in numeric_cols
            if name in self.fills and self.fills[name] is None
        ]
        if empty_cols:
            raise ValueError(
                f"The features {empty_cols} are still missing: no kept row has a value"
            )
        numeric_inputs = [
            ModelInput(name, fill_value=self.fills.get(name)) for name in numeric_cols
        ]
        indicators = [
            entry
            for entry in self._indicators()
            if entry.source_column in self.features
        ]
        return (*numeric_inputs, *indicators)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str | bytes) -> "Cleaner":
        state = json.loads(text)
        return cls(CleaningRules(**state.pop("rules")), **state)

    def _indicators(self) -> list[ModelInput]:
        return [
            ModelInput(name, value)
            for name, values in self.categories.items()
            for value in values
        ]

    def _filled(self, field: StructField) -> Column:
        value = column(field.name)
        if field.name in self.fills and not isinstance(field.dataType, BooleanType):
            return coalesce(as_number(value), lit(self.fills[field.name])).alias(
                field.name
            )
        if self.rules.role(field) == "categorical":
            return fill_unknown(value).alias(field.name)
        return value


def fit_cleaner(
    df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES, one_hot: bool = True
) -> Cleaner:
    """Fit fill values, and categories if ``one_hot``, on the rows with a valid label.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    valid_df = rules.keep(df)
    numeric_cols, categorical_cols = rules.columns(df, "numeric"), []
    if one_hot:
        numeric_cols += [name for name, dtype in df.dtypes if dtype == "boolean"]
        categorical_cols = rules.columns(df, "categorical")
    fill_values, categories = run_in_parallel(
        df.sparkSession,
        [
            lambda: compute_fill_values(valid_df, numeric_cols, rules.numeric_fill),
            lambda: _collect_categories(
                valid_df, categorical_cols, rules.max_indicators
            ),
        ],
    )
    return Cleaner(
        rules, list(filter(rules.is_feature, df.columns)), fill_values, categories
    )


def compute_fill_values(
    df: DataFrame, column_names: Sequence[str], method: str
) -> dict[str, float | None]:
    """Return the exact median or the mean of each column, ignoring missing values."""
    columns = [column(name) for name in column_names]
    if method == "mean" and columns:
        fill_values = df.agg(*(avg(as_number(col)) for col in columns)).first()
    else:
        fill_values = exact_medians(df, columns)
    return dict(zip(column_names, fill_values, strict=True))


def count_categories(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` per ``category`` and ``column_no``, an index into ``column_names``."""
    values = array(*(fill_unknown(column(name)) for name in column_names)).cast(
        "array<string>"
    )
    unpivoted_df = df.select(posexplode(values).alias("column_no", "category"))
    return unpivoted_df.groupBy("column_no", "category").agg(count("*").alias("n_rows"))


def _collect_categories(
    df: DataFrame, column_names: Sequence[str], limit: int | None
) -> dict[str, list[str]]:
    """Collect each column's categories in code point order, as each needs its own model weights."""
    if not column_names:
        return {}
    categories_df = count_categories(df, column_names).select("column_no", "category")
    rows = (
        categories_df if limit is None else categories_df.limit(limit + 1)
    ).collect()
    if limit is not None and len(rows) > limit:
        top_index, cardinality = (
            categories_df.groupBy("column_no").count().orderBy(desc("count")).first()
        )
        raise ValueError(
            f"Encoding needs more than {limit} indicators; {column_names[top_index]!r} has {cardinality} values. "
            "Leave it out or raise max_indicators"
        )
    categories = {name: [] for name in column_names}
    for column_no, category in sorted(rows):
        categories[column_names[column_no]].append(category)
    return categories


def _normalize_case(name: str) -> str:
    # Java, unlike Python, case-folds a dotted capital I to a plain i, without a combining dot.
    return name.upper().casefold().replace("i\u0307", "i")
