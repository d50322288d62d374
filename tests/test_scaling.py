"""Test query plan properties that only matter on large, skewed tables or after executor loss."""

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullifzero, spark_partition_id

from smeltery.operators.dedup import keep_greatest, keep_least
from smeltery.operators.joins import many_to_many_join, lookup, matching, anti_join
from smeltery.operators.maintenance import compact
from smeltery.operators.merge import delete_matching, merge, update_from
from smeltery.operators.windows import as_of
from smeltery.plans.access.policies import channel_row_filter
from smeltery.plans.reports.revenue import category_summary
from smeltery.session import temporary_settings
from smeltery.sizing import repartition_small_scan
from smeltery.sources.table import Table
from smeltery.streaming.batches import file_stream, process_available

ROWS = 120_000

# Lower Spark's size thresholds so that the small test dataset is planned like a large one.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(ROWS, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the row count of the largest output partition as a fraction of ROWS."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("value"))
        .collect()
    )
    return max(partition.rows for partition in partition_stats) / ROWS


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("join", [lookup, matching])
def test_skewed_join_key_is_split_across_partitions(skewed, join):
    dimension_df = keep_least(skewed.selectExpr("key", "value AS detail"), ["key"])
    assert max_partition_fraction(join(skewed, dimension_df, "key")) < 0.1


def test_skewed_join_key_is_split_in_streaming_micro_batches(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "feed"))
    dimension_df = keep_least(skewed.selectExpr("key", "value AS detail"), ["key"])
    max_fractions = []
    process_available(
        file_stream(
            spark, str(tmp_path / "feed"), "parquet", "key bigint, value bigint"
        ),
        str(tmp_path / "checkpoint"),
        lambda batch_df, _: max_fractions.append(
            max_partition_fraction(lookup(batch_df, dimension_df, "key"))
        ),
    )
    assert max_fractions and max(max_fractions) < 0.1


def test_as_of_join_splits_skewed_key_and_timestamp_across_partitions(skewed):
    df = skewed.withColumn("at", col("key") % 7)
    states_df = df.selectExpr("key", "at - 1 AS at", "value AS state")
    assert (
        max_partition_fraction(
            as_of(df, states_df, "key", "at", "state").selectExpr(
                "least(value, state) AS value"
            )
        )
        < 0.1
    )


def test_null_join_keys_are_split_across_partitions(skewed):
    df = skewed.withColumn("key", nullifzero("key"))
    assert max_partition_fraction(anti_join(df, df, "key")) < 0.1


def test_many_to_many_join_splits_single_key_across_partitions(spark, skewed):
    left_df = spark.range(300).selectExpr("id DIV 1000 AS key", "id")
    right_df = spark.range(400).selectExpr("id DIV 1000 AS key", "id AS value")
    assert (
        max_partition_fraction(
            many_to_many_join(left_df, right_df, "key", cell_rows=20)
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("keep", "reduction"),
    [(keep_greatest, "SortAggregate"), (keep_least, "WindowGroupLimit")],
)
def test_duplicates_are_dropped_before_shuffle(skewed, capsys, keep, reduction):
    assert re.search(
        rf"Exchange \(\d+\)\s+\+- {reduction}",
        capture_query_plan(keep(skewed, ["key"], ["value"]), capsys),
    )


def test_only_small_scans_are_repartitioned(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert repartition_small_scan(small_df, "id") is not small_df
    assert repartition_small_scan(large_df, "id") is large_df


def test_skewed_clustering_key_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table(spark, str(tmp_path / "things"), cluster_by=["key"])
    rows_per_file_df = table.store(skewed).groupBy("_metadata.file_name").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.1 * ROWS


def test_compaction_balances_unevenly_sized_files(spark, table):
    large_version = table.append(
        spark.range(ROWS, numPartitions=12).selectExpr("xxhash64(id) AS id")
    )
    table.append(spark.range(20, numPartitions=20))
    target_bytes = large_version.size_in_bytes * 3 // 10
    file_sizes = table.files(compact(table, target_bytes)).values()
    assert len(file_sizes) == 4 and max(file_sizes) <= target_bytes


@pytest.mark.parametrize("threshold", ["1m", "-1"])
@pytest.mark.parametrize(
    "change",
    [delete_matching, update_from, lambda table, df, key: merge(table, df, [key])],
    ids=["delete", "update", "merge"],
)
def test_unaffected_rows_are_shuffled_only_if_keys_cannot_be_broadcast(
    spark, tmp_path, change, threshold
):
    table = Table(spark, str(tmp_path / "things"), cluster_by=["day"])
    table.replace(spark.range(1000).selectExpr("id", "id % 7 AS day"))
    row_counts, original_arrange = [], table.arrange
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        mock.patch.object(
            table,
            "arrange",
            lambda df: row_counts.append(df.count()) or original_arrange(df),
        ),
    ):
        change(table, spark.range(2).selectExpr("id", "id AS day"), "id")
    shuffled_count = sum(row_counts)
    assert shuffled_count >= 998 if threshold == "-1" else shuffled_count <= 2
    assert table.read().filter("id >= 2").count() == 998


def test_task_retry_does_not_duplicate_rows_or_inflate_metrics(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    df = spark.range(100, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    assert table.append(df).counts["written"] == table.read().count() == 100


def test_row_filter_is_pushed_down_and_skipped_for_admins(spark, small_shop, capsys):
    assert "Not(EqualTo(channel,app))" in capture_query_plan(
        channel_row_filter(spark, small_shop), capsys
    )
    assert "Filter" not in capture_query_plan(
        channel_row_filter(spark, small_shop, ["admins"]), capsys
    )


def test_report_prunes_columns_and_parses_each_once(spark, small_shop, capsys):
    plan = capture_query_plan(category_summary(spark, small_shop), capsys)
    assert not re.search("customer_id|channel|title|raw_brands", plan)
    assert plan.count("regexp_replace(unit_price") == 1


def test_dimensions_are_broadcast_only_below_threshold(spark, small_shop, capsys):
    assert "BroadcastHashJoin" in capture_query_plan(
        category_summary(spark, small_shop), capsys
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in capture_query_plan(
            category_summary(spark, small_shop), capsys
        )


@pytest.mark.parametrize(
    ("step", "most_shuffled"),
    [(1000, 21_000), (1, 40_000)],
    ids=["few matches", "full bitmap"],
)
def test_large_merge_shuffles_only_candidate_target_rows(
    spark, tmp_path, step, most_shuffled
):
    table = Table(spark, str(tmp_path / "things"), cluster_by=["day"])
    table.replace(spark.range(20_000).selectExpr("id", "id % 7 AS day"))
    batch_df = (
        spark.range(0, 20_000, step)
        .union(spark.range(20_000, 40_000))
        .selectExpr("id", "7L AS day")
    )
    row_counts, original_arrange = [], table.arrange
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}),
        mock.patch.object(
            table,
            "arrange",
            lambda df: row_counts.append(df.count()) or original_arrange(df),
        ),
    ):
        merged_version = merge(table, batch_df, ["id"])
    assert sum(row_counts) <= most_shuffled
    assert (merged_version.counts["inserted"], merged_version.counts["updated"]) == (
        20_000,
        20_000 // step,
    )
    expected = [
        (key, key % 7 if key < 20_000 and key % step else 7) for key in range(40_000)
    ]
    assert sorted(table.read().collect()) == expected
