"""Jobs that clean and encode feature tables, or report how cleaning will affect them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    posexplode,
    struct,
)

from stayspark.functions.columns import array_literal, as_number, column
from stayspark.operators.batches import add_row_index
from stayspark.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    count_categories,
    compute_fill_values,
    fit_cleaner,
)
from stayspark.operators.profiles import aggregate_to_rows, count_missing
from stayspark.operators.vectors import category_index
from stayspark.plans.inputs import KEY_COL, read_saved_frame, usable_saved_rows
from stayspark.sources.storage import resolve_output_dir, write_table
from stayspark.workflow import FeatureSource

# Example custom query: ICU length of stay per admission instead of per stay.
ADMISSION_LEVEL_QUERY = """
WITH time_in_care AS (
    SELECT hadm_id, sum(CAST(outtime - intime AS BIGINT)) / 3600 AS los_hours, count(*) AS n_stays
    FROM icustays
    WHERE outtime > intime
    GROUP BY hadm_id
), creatinine AS (
    SELECT hadm_id, max(valuenum) AS max_creatinine
    FROM labevents
    WHERE itemid = 50912 AND NOT isnan(valuenum)
    GROUP BY hadm_id
)
SELECT hadm_id, los_hours, n_stays, max_creatinine, admission_type, insurance
FROM admissions JOIN time_in_care USING (hadm_id) LEFT JOIN creatinine USING (hadm_id)
"""


def clean_stay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop invalid stays from the feature table and impute missing values with medians or 'Unknown'."""
    return _fit_and_clean(FeatureSource(tables_dir).load(spark))


def custom_query_cleaning(
    spark: SparkSession, tables_dir: str, sql: str = ADMISSION_LEVEL_QUERY
) -> DataFrame:
    """Run a custom SQL query against the hospital tables and clean the result."""
    return _fit_and_clean(FeatureSource(tables_dir, sql).load(spark))


def impute_mean_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the saved feature table with mean imputation and no upper limit on length of stay."""
    rules = CleaningRules(numeric_fill="mean", max_label=None)
    return _fit_and_clean(read_saved_frame(spark, tables_dir), rules)


def encoded_stay_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned, one-hot encoded feature table and return its active indicators as rows.

    The wide table's schema depends on the data; the returned long-format table has a fixed schema.
    """
    features_df = FeatureSource(tables_dir).load(spark)
    cleaner = fit_cleaner(features_df)
    cleaned_df = cleaner.clean(features_df)
    write_table(
        cleaner.encode(cleaned_df),
        resolve_output_dir(spark, output_dir, "encoded-features"),
    )

    active_indicators = []
    n_features = len(cleaner.features) - len(cleaner.categories)
    for name, categories in cleaner.categories.items():
        active_indicators.append(
            struct(
                lit(name).alias("source_column"),
                concat(lit(f"{name}_"), column(name)).alias("feature_name"),
                (category_index(name, categories) + (n_features - 1)).alias(
                    "feature_no"
                ),
            )
        )
        n_features += len(categories)
    return cleaned_df.select(
        KEY_COL, inline(array(*active_indicators)), lit(n_features).alias("n_features")
    )


def frame_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each saved column's role, whether it is a feature, and its missing value count."""
    valid_df = usable_saved_rows(spark, tables_dir)
    agg_exprs = {
        field.name: {
            "column_no": lit(index),
            "column_role": lit(DEFAULT_CLEANING_RULES.role(field)),
            "is_feature": lit(DEFAULT_CLEANING_RULES.is_feature(field.name)),
            "n_missing": count_missing(valid_df, field.name),
        }
        for index, field in enumerate(valid_df.schema)
    }
    profile_df = aggregate_to_rows(valid_df, "column_name", agg_exprs)
    return profile_df.withColumn("has_missing", col("n_missing") > 0)


def fill_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both candidate fill values, exact median and mean, for each saved numeric column."""
    valid_df = usable_saved_rows(spark, tables_dir)
    medians = compute_fill_values(
        valid_df, DEFAULT_CLEANING_RULES.columns(valid_df, "numeric"), "median"
    )
    agg_exprs = {
        name: {
            "n_present": count(as_number(column(name))),
            "n_missing": count_missing(valid_df, name),
            "median_value": lit(median).cast("double"),
            "mean_value": avg(as_number(column(name))),
        }
        for name, median in medians.items()
    }
    return aggregate_to_rows(valid_df, "column_name", agg_exprs)


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the saved table's features in vector order, with the row count for each.

    Categories are never collected to the driver, so this also works when there are too many to encode.
    """
    valid_df = usable_saved_rows(spark, tables_dir)
    feature_cols = list(filter(DEFAULT_CLEANING_RULES.is_feature, valid_df.columns))
    categorical_cols = [
        name
        for name in DEFAULT_CLEANING_RULES.columns(valid_df, "categorical")
        if name in feature_cols
    ]
    non_categorical_cols = [
        name for name in feature_cols if name not in categorical_cols
    ]

    non_categorical_df = valid_df.agg(count("*").alias("n_rows")).select(
        posexplode(array_literal(non_categorical_cols, "string")).alias(
            "feature_no", "source_column"
        ),
        "n_rows",
    )
    category_counts_df, _ = add_row_index(
        count_categories(valid_df, categorical_cols), "place", "column_no", "category"
    )
    indicators_df = category_counts_df.select(
        (col("place") + len(non_categorical_cols)).cast("int").alias("feature_no"),
        array_literal(categorical_cols, "string")[col("column_no")].alias(
            "source_column"
        ),
        "category",
        "n_rows",
    )
    feature_name = concat_ws("_", "source_column", "category").alias("feature_name")
    features_df = non_categorical_df.unionByName(
        indicators_df, allowMissingColumns=True
    )
    return features_df.select(
        "feature_no", feature_name, "source_column", "category", "n_rows"
    )


def _fit_and_clean(
    frame: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    return fit_cleaner(frame, rules, one_hot=False).clean(frame)
