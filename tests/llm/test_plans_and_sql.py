"""Compare the exact jobs with their reference SQL, and check plan properties needed at scale."""

import re

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from stayspark.llm import jobs, sql
from stayspark.llm.frames import add_file_order_index, add_exclusive_prefix_sum
from stayspark.llm.substring_dedup import remove_repeated_passages
from stayspark.sources.storage import materialize
from stayspark.sources.tables import read_table
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    run_duckdb,
    session_settings,
)

NO_COALESCE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (jobs.url_verdicts, sql.URL_VERDICTS_SQL),
    ],
    ids=["nearest_vectors", "repeated_passages", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, job, query):
    tables_dir = get_data_dir("sf0.01")
    actual = job(spark, tables_dir).toArrow()
    expected = run_duckdb(tables_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("operator", [remove_repeated_passages])
def test_text_shuffle_exchange_is_reused(spark, operator):
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = operator(read_table(spark, get_data_dir("sf0.001"), "documents"))
        result_df.collect()
    assert re.search(r"ReusedExchange \[.*text#", get_physical_plan(result_df))


def test_prefix_sum_splits_skewed_group_across_partitions(spark):
    df = spark.range(9000).withColumn("source", when(col("id") % 3 == 0, "rare"))
    with session_settings(spark, NO_COALESCE_CONF):
        prefix_sum_df = add_exclusive_prefix_sum(df, lit(2), ["id"], col("source"))
        actual = (
            prefix_sum_df.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
    assert actual["before"].equals(
        2 * actual.groupby("source", dropna=False).cumcount()
    )
    assert actual[actual["source"].isna()]["task"].nunique() > 2


def test_file_order_index_recovers_sort_order_of_materialized_table(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        materialized_df = materialize(spark.range(3000).orderBy(desc("id")))
        assert len(materialized_df.inputFiles()) > 2
        assert_same_rows(
            add_file_order_index(materialized_df, "id"),
            [(n, 2999 - n) for n in range(3000)],
        )
