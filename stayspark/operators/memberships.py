"""Summary statistics for rows, aggregated by the tags of the group they belong to.

For a stay, for example, the member is the patient, the group is the admission and the value is the
length of stay; the admission's tags are diagnosis codes. Joining every row of a group to every tag
is quadratic when the group has many of both, so rows are pre-aggregated if any group is large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor, struct

from stayspark.operators.joins import find_hot_keys, salted_lookup_join
from stayspark.operators.quantiles import describe_groups, get_median_rows
from stayspark.session import run_in_parallel
from stayspark.sources.storage import materialize

# Up to this many rows per group, rows are joined directly to their group's tags.
MAX_DIRECT_ROWS = 32


def describe_by_tag(df: DataFrame, tags_df: DataFrame, band_width: float) -> DataFrame:
    """Compute ``n_rows``, distinct ``n_members``, ``mean`` and exact ``median`` per ``tag``.

    ``df`` has the columns ``member``, ``group`` and ``value``; ``tags_df`` has distinct ``group``
    and ``tag`` pairs. Values must have bounded cardinality. ``band_width`` affects only performance
    and should split the value range into about as many bands as there are values per band.
    """
    if find_hot_keys(df, "group", MAX_DIRECT_ROWS).isEmpty():
        tagged_df = df.join(tags_df, "group")
        stats_df = describe_groups(tagged_df, ["tag"], "value")
        member_counts = _count_members(tagged_df)
    else:
        tags_df = materialize(tags_df)
        stats_df, member_counts = run_in_parallel(
            df.sparkSession,
            [
                lambda: _describe_by_histogram(df, tags_df, band_width),
                lambda: _count_members_by_primary_group(df, tags_df),
            ],
        )
    return stats_df.join(member_counts, "tag").select(
        "tag", "n_rows", "n_members", "mean", "median"
    )


def _count_members(tagged_df: DataFrame) -> DataFrame:
    return tagged_df.groupBy("tag").agg(count_distinct("member").alias("n_members"))


def _describe_by_histogram(
    df: DataFrame, tags_df: DataFrame, band_width: float
) -> DataFrame:
    """Compute per-tag statistics, locating each median first by band and then by exact value."""
    sum_count = F.sum("count").alias("count")
    sum_total = F.sum("total").alias("total")
    value_counts = (
        df.groupBy("group", "value")
        .count()
        .withColumns(
            {
                "band": floor(col("value") / band_width),
                "total": col("value") * col("count"),
            }
        )
    )
    group_bands = value_counts.groupBy("group", "band").agg(sum_count, sum_total)
    tag_bands = (
        salted_lookup_join(tags_df, "group", group_bands)
        .groupBy("tag", "band")
        .agg(sum_count, sum_total)
    )
    tag_bands = materialize(tag_bands)
    means = tag_bands.groupBy("tag").agg(
        (F.sum("total") / F.sum("count")).alias("mean")
    )

    # Only the median bands need per-value counts; the others contribute just their row counts.
    median_bands = get_median_rows(tag_bands, ["tag"], "band").select("tag", "band")
    band_values = salted_lookup_join(tags_df, "tag", median_bands).join(
        value_counts, ["group", "band"]
    )
    counts = band_values.groupBy("tag", "band", "value").agg(sum_count)
    counts = counts.unionByName(
        tag_bands.join(median_bands, ["tag", "band"], "anti"), True
    )
    median_rows = get_median_rows(counts, ["tag"], "band", "value").groupBy(
        "tag", "n_rows"
    )
    return median_rows.agg(avg("value").alias("median")).join(means, "tag")


def _count_members_by_primary_group(df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Count distinct members per tag, pre-aggregating by each member's primary group.

    The primary group is the one with the most tags. Members are joined to tags only for their other
    groups, and only tags that the primary group lacks add to the count.
    """
    memberships = df.select("member", "group").distinct()
    with_tag_counts = materialize(
        salted_lookup_join(
            memberships, "group", tags_df.groupBy("group").count(), source=df
        )
    )
    primary_group = F.max(struct("count", "group"))["group"].alias("main")
    primary_groups = with_tag_counts.groupBy("member").agg(primary_group)
    group_sizes = primary_groups.groupBy(col("main").alias("group")).agg(
        count("member").alias("n_members")
    )
    primary_counts = salted_lookup_join(tags_df, "group", group_sizes).select(
        "tag", "n_members"
    )

    secondary_groups = salted_lookup_join(
        with_tag_counts, "member", primary_groups
    ).filter(col("group") != col("main"))
    secondary_tags = materialize(
        salted_lookup_join(secondary_groups, "group", tags_df, source=with_tag_counts)
    )
    candidates = secondary_tags.withColumn(
        "entry", struct(col("main").alias("group"), "tag")
    )
    group_tag_keys = tags_df.select(struct("group", "tag").alias("entry"))
    secondary_counts = _count_members(
        salted_lookup_join(candidates, "entry", group_tag_keys, how="anti")
    )
    return (
        primary_counts.union(secondary_counts)
        .groupBy("tag")
        .agg(F.sum("n_members").alias("n_members"))
    )
