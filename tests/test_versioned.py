import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from stayspark.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    session_settings,
)


def make_entries_df(spark, *rows):
    return make_df(spark, "name string, amount int", rows)


def test_commit_replaces_all_rows_per_key_across_compactions(spark, folder):
    table = VersionedTable(folder, key=["name"], unique=False)
    table.fan_in = 4
    commits = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("c", 1)],
        [("a", 3), ("c", 2)],
        [],
        [("b", 2)],
    ]
    expected = []
    for version, rows in enumerate(commits):
        table.commit(version, make_entries_df(spark, *rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(table.read(), expected)
    assert len(folder.glob("*-merged-*")) == 1
    assert_same_rows(VersionedTable(folder, key=["name"]).read(), expected)
    assert_same_rows(table.read_before(2), commits[0] + commits[1])


def test_read_filters_large_table_to_requested_keys(spark, folder):
    table = VersionedTable(folder, key=["id"])
    for version, step in enumerate([1, 2, 3]):
        table.commit(version, spark.range(0, 5000, step).withColumn("step", lit(step)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert collect_sorted_rows(table.read(wanted=spark.range(4))) == [
            (0, 3),
            (1, 1),
            (2, 2),
            (3, 3),
        ]


def test_replayed_commit_is_idempotent_and_returns_stored_rows(spark, folder):
    table = VersionedTable(folder)
    table.fan_in = 2
    table.commit(0, make_entries_df(spark, ("a", 1)))
    table.commit(2, make_entries_df(spark, ("a", 2)))
    assert collect_sorted_rows(table.commit(2, make_entries_df(spark, ("a", 3)))) == [
        ("a", 2)
    ]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    with pytest.raises(ValueError, match="already past version 1"):
        table.commit(1, make_entries_df(spark))


def test_failed_commit_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder, key=["name"])
    table.commit(0, make_entries_df(spark, ("a", 1)))
    failing_df = make_entries_df(spark, ("a", 2)).withColumn(
        "amount", raise_error("stop").cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        table.commit(1, failing_df)
    assert (table.last_version(), collect_sorted_rows(table.read())) == (0, [("a", 1)])
    table.commit(1, make_entries_df(spark, ("a", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_writer_deletes_only_its_own_stale_directories(spark, folder):
    VersionedTable(folder).commit(0, make_entries_df(spark, ("a", 0)))
    table = VersionedTable(folder)
    table.fan_in = 2
    for version in (1, 2, 3):
        table.commit(version, make_entries_df(spark, ("a", version)))
    assert {int(path.name.split("-")[0]) for path in folder.glob("*-changes-*")} == {
        0,
        2,
        3,
    }
    assert collect_sorted_rows(table.read_before(3)) == [("a", 0), ("a", 1), ("a", 2)]


def test_compaction_applies_retention_filter(spark, folder):
    table = VersionedTable(folder)
    table.fan_in = 2
    table.commit(0, make_entries_df(spark, ("a", 1)))
    table.commit(
        1, make_entries_df(spark, ("b", 2)), retain=lambda df: df.filter("amount > 1")
    )
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_compaction_skips_larger_directories(spark, folder):
    table = VersionedTable(folder, key=["name"])
    table.fan_in = 2
    for version in range(6):
        table.commit(version, make_entries_df(spark, ("a", version), (str(version), 0)))
    compacted_row_counts = [
        spark.read.parquet(str(path)).count() for path in folder.glob("*-merged-*")
    ]
    assert compacted_row_counts == [5, 3]
    assert_same_rows(
        table.read(), [("a", 5), *((str(version), 0) for version in range(6))]
    )


def test_overwrite_commit_replaces_table(spark, folder):
    table = VersionedTable(folder)
    table.commit(0, make_entries_df(spark, ("a", 1)))
    table.commit(3, make_entries_df(spark, ("b", 2)), anew=True)
    assert collect_sorted_rows(table.read()) == [("b", 2)]
