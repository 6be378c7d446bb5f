"""Approximate jobs that accept a bounded error in order to run in a single scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from stayspark.functions.columns import is_valid_number
from stayspark.operators.profiles import aggregate_to_rows
from stayspark.operators.readings import get_readings_in_window
from stayspark.operators.splits import DEFAULT_SPLIT, SplitRules, stable_hash_split
from stayspark.plans.inputs import (
    KEY_COL,
    LABEL_COL,
    usable_saved_rows,
    build_valid_stay_features,
)
from stayspark.presets import NUMERIC_FEATURES, VITALS_WINDOW
from stayspark.sources.tables import read_tables

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Log2 of the theta sketch size. Distinct counts are exact up to that size, then within about 1%.
DISTINCT_SKETCH_BITS = 14


def approx_fill_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median fill values without materializing or rescanning the feature table."""
    agg_exprs = {
        name: {
            "n_present": count(name),
            "n_missing": count_if(isnull(name)),
            "fill_value": percentile_approx(name, 0.5, QUANTILE_ACCURACY).cast(
                "double"
            ),
        }
        for name in NUMERIC_FEATURES
    }
    return aggregate_to_rows(
        build_valid_stay_features(spark, tables_dir), "feature_name", agg_exprs
    )


def approx_decile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the label's eleven decile edges with a sketch. The minimum and maximum are exact."""
    inner_edges = percentile_approx(
        LABEL_COL, [i / 10 for i in range(1, 10)], QUANTILE_ACCURACY
    )
    edges = concat(array(F.min(LABEL_COL)), inner_edges, array(F.max(LABEL_COL))).alias(
        "edges"
    )
    summary_df = usable_saved_rows(spark, tables_dir).agg(
        edges, count("*").alias("n_rows")
    )
    return summary_df.select(
        posexplode("edges").alias("edge_no", "edge_hours"), "n_rows"
    )


def approx_stratified_split(
    spark: SparkSession, tables_dir: str, rules: SplitRules = DEFAULT_SPLIT
) -> DataFrame:
    """Assign each stay to a stable hash-based split, roughly proportional in every label decile."""
    split = stable_hash_split(KEY_COL, rules).alias("split")
    return usable_saved_rows(spark, tables_dir).select(KEY_COL, LABEL_COL, split)


def approx_reading_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each item's 1st, 50th and 99th percentiles to detect outliers that skew the means."""

    def compute_percentiles(table_name: str, readings_df: DataFrame) -> DataFrame:
        percentiles = percentile_approx(
            "valuenum", [0.01, 0.5, 0.99], QUANTILE_ACCURACY
        )
        percentile_cols = (
            percentiles[i].alias(name) for i, name in enumerate(["p01", "p50", "p99"])
        )
        valid_df = readings_df.filter(is_valid_number(col("valuenum")))
        item_stats_df = valid_df.groupBy("itemid").agg(
            count("*").alias("n_readings"), *percentile_cols
        )
        return item_stats_df.select(lit(table_name).alias("source_table"), "*")

    labevents_df, chartevents_df = read_tables(
        spark, tables_dir, "labevents", "chartevents"
    )
    return compute_percentiles("labevents", labevents_df).unionByName(
        compute_percentiles("chartevents", chartevents_df)
    )


def approx_item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many stays have each chart item on their first day, to find usable features."""
    chartevents_df, stays_df = read_tables(spark, tables_dir, "chartevents", "icustays")
    sketch = theta_sketch_agg(KEY_COL, DISTINCT_SKETCH_BITS)
    by_item = get_readings_in_window(chartevents_df, stays_df, VITALS_WINDOW).groupBy(
        "itemid"
    )
    return by_item.agg(
        count("*").alias("n_readings"),
        theta_sketch_estimate(sketch).alias("approx_stays"),
    )
