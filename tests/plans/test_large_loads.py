"""Check shuffle volume, write amplification and partition sizes of order line jobs on inputs treated as large."""

import random
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from smeltery.cli import available_queries
from smeltery.environment import FACT_TABLE
from smeltery.operators.dedup import keep_greatest
from smeltery.operators.joins import sift
from smeltery.plans.bronze.raw_import import land_order_lines
from smeltery.plans.gold.daily_revenue import daily_revenue
from smeltery.plans.silver.assortment import Assortment
from smeltery.session import temporary_settings
from smeltery.sizing import MIN_PARTITION_ROWS, repartition_by_key
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize
from smeltery.sources.table import Table
from smeltery.sql_specs import sql_spec
from smeltery.streaming.ingest import ingest_order_lines
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import PRODUCTS, make_edge_case_rows, raw_line, write_tables

LINES = 8000
QUERIES = available_queries()
HIGH_FANOUT_QUERIES = [
    "customer_summary",
    "revenue_rollup",
    "recommend_products",
]
SINGLE_LOAD_QUERIES = [
    "gold_daily_category_revenue",
    "silver_refresh",
    "tag_filter_gold",
    "gold_restate_after_product_change",
    "silver_order_items",
]
INCREMENTAL_LOAD_QUERIES = [
    "read_version_as_of",
    "sql_on_past_versions",
    "expire_old_versions",
    "table_version_history",
    "silver_order_items",
]

# Lower Spark's partition size limits so that this small dataset spans many tasks.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(scope="module")
def busy_shop(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset with 100 new order lines and one correction per day."""

    def make_line(order_id: int, arrival_index: int, quantity: str) -> tuple:
        order_date, landing_date = (
            date(2025, 11, 1) + timedelta(days=i // 100)
            for i in (order_id, arrival_index)
        )
        fields = {
            "product_id": PRODUCTS[order_id % 13],
            "customer_id": f"C{order_id % 3001}",
            "quantity": quantity,
        }
        return raw_line(
            order_id, dt=str(order_date), landing_date=landing_date, **fields
        )

    lines = [make_line(order_id, order_id, "1") for order_id in range(LINES)]
    corrections = [
        make_line(order_id // 2, order_id, "2") for order_id in range(0, LINES, 100)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        **make_edge_case_rows() | {"raw_order_items": lines + corrections},
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        partition["count"]
        for partition in df.groupBy(spark_partition_id()).count().collect()
    )


def tasks_by_stage(spark, job_group: str, job) -> list[int]:
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = (
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    )
    return [stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage]


def test_lines_land_compressed_without_a_shuffle_and_are_ingested_unchanged(
    spark, env, busy_shop
):
    raw_df = read_raw(spark, busy_shop, "raw_order_items")
    assert (
        len(
            tasks_by_stage(
                spark, "landing", lambda: land_order_lines(env, raw_df, "gzip")
            )
        )
        == 1
    )
    assert len(list(Path(env.landing("order_items")).rglob("*.csv.gz"))) == LINES // 100
    assert_same_rows(
        env.table("bronze_order_items")
        .read(ingest_order_lines(env))
        .select(*raw_df.columns),
        raw_df,
    )


@pytest.mark.parametrize("name", INCREMENTAL_LOAD_QUERIES)
def test_incremental_loads_do_not_recluster_existing_rows(spark, busy_shop, name):
    counts, original_arrange = [], Table.arrange

    def arrange_spy(table, df):
        counts.append(df.count() if table.name == FACT_TABLE else 0)
        return original_arrange(table, df)

    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "512"}),
        mock.patch.object(Table, "arrange", arrange_spy),
    ):
        QUERIES[name](spark, busy_shop)
    assert LINES <= sum(counts) < 1.1 * LINES


@pytest.mark.parametrize("name", SINGLE_LOAD_QUERIES)
def test_deduplication_has_bounded_partition_size(spark, busy_shop, name):
    with (
        temporary_settings(spark, SMALL_PARTITION_SETTINGS),
        mock.patch("smeltery.sizing.FEW_SPLITS_BYTES", 0),
        mock.patch(
            "smeltery.plans.silver.fact.keep_greatest", wraps=keep_greatest
        ) as dedup_spy,
    ):
        QUERIES[name](spark, busy_shop)
        assert (
            max_partition_rows(dedup_spy.call_args.args[0]) < 1.5 * MIN_PARTITION_ROWS
        )


def test_repartition_by_key_scales_with_row_count_but_skips_skewed_input(spark):
    uniform_df = spark.range(50_000)
    skewed_df = spark.range(50_000).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        assert (
            max_partition_rows(repartition_by_key(uniform_df, uniform_df, "id"))
            < 1.5 * MIN_PARTITION_ROWS
        )
        assert repartition_by_key(skewed_df, skewed_df, "id") is skewed_df


@pytest.mark.parametrize("name", HIGH_FANOUT_QUERIES)
def test_report_scales_beyond_session_shuffle_partitions_with_same_results(
    spark, busy_shop, name
):
    results = []
    with (
        temporary_settings(spark, SMALL_PARTITION_SETTINGS),
        mock.patch("smeltery.sizing.FEW_SPLITS_BYTES", 0),
    ):
        original_conf = spark.conf.getAll
        task_counts = tasks_by_stage(
            spark,
            name,
            lambda: results.append(QUERIES[name](spark, busy_shop).toArrow()),
        )
        assert spark.conf.getAll == original_conf
    assert max(task_counts) >= 2 * LINES / MIN_PARTITION_ROWS
    assert_same_rows(results[0], QUERIES[name](spark, busy_shop))


def test_landing_duplicate_count_has_bounded_partition_size(spark, busy_shop):
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        result_df = QUERIES["distinct_landing_rows"](spark, busy_shop)
        assert max_partition_rows(result_df) < 1.5 * MIN_PARTITION_ROWS
        assert_matches_sql(result_df, sql_spec("distinct_landing_rows"), busy_shop)


def count_merge_staging_rows(spark, shop: str, query_name: str) -> int:
    """Run a query and return the number of rows its merges materialize outside the target table."""
    counts = []

    def materialize_spy(df):
        staged_df = materialize(df)
        counts.append(staged_df.count())
        return staged_df

    with mock.patch("smeltery.operators.merge.materialize", materialize_spy):
        QUERIES[query_name](spark, shop)
    return sum(counts)


def test_time_travel_read_does_not_stage_full_batches(spark, busy_shop):
    assert (
        0
        < count_merge_staging_rows(spark, busy_shop, "read_version_as_of")
        <= LINES // 100
    )


@pytest.fixture(scope="module")
def bestseller_shop(spark, tmp_path_factory) -> str:
    """Write a skewed, multi-file synthetic dataset in which half of the orders are for one product."""
    rng = random.Random(1)
    lines = [
        raw_line(
            order_id,
            product_id=PRODUCTS[order_id % 2 * (order_id % 13)],
            customer_id=rng.randbytes(8).hex(),
        )
        for order_id in range(LINES)
    ]
    source_dir = write_tables(
        tmp_path_factory.mktemp("whole"),
        **make_edge_case_rows() | {"raw_order_items": lines},
    )
    shop = tmp_path_factory.mktemp("bestseller")
    read_raw(spark, source_dir, "raw_order_items").repartition(16).write.parquet(
        str(shop / "raw_order_items.parquet")
    )
    for export in Path(source_dir).iterdir():
        if not (shop / export.name).exists():
            (shop / export.name).symlink_to(export)
    return str(shop)


@contextmanager
def probing_fact_writes(spark, probe):
    """Yield a list that collects the result of calling ``probe`` on each DataFrame written to the fact table.

    Uses small partitions and disables broadcast joins. ``probe`` runs under the settings active for that write.
    """
    probe_results, original_draft = [], Table.draft

    def draft_spy(table, base, operation, rows, **options):
        if table.name == FACT_TABLE:
            probe_results.append(probe(rows))
        return original_draft(table, base, operation, rows, **options)

    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "16",
    }
    with (
        temporary_settings(spark, SMALL_PARTITION_SETTINGS | large_table_settings),
        mock.patch("smeltery.sizing.FEW_SPLITS_BYTES", 0),
        mock.patch.object(Table, "draft", draft_spy),
    ):
        yield probe_results


def test_product_lookup_spreads_hot_key_across_partitions(spark, bestseller_shop):
    outputs, with_codes = [], Assortment.with_codes
    with (
        mock.patch.object(
            Assortment,
            "with_codes",
            lambda *args: outputs.append(with_codes(*args)) or outputs[-1],
        ),
        probing_fact_writes(
            spark, lambda _: max(map(len, outputs[0].rdd.glom().collect()))
        ) as max_partition_sizes,
    ):
        QUERIES["silver_refresh"](spark, bestseller_shop)
    assert max_partition_sizes[0] < 1.5 * MIN_PARTITION_ROWS


def test_gold_distinct_order_count_has_bounded_partition_size(spark, busy_shop):
    single_split_settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with (
        temporary_settings(spark, SMALL_PARTITION_SETTINGS | single_split_settings),
        mock.patch(
            "smeltery.plans.gold.daily_revenue.daily_revenue", wraps=daily_revenue
        ) as revenue_spy,
    ):
        result_df = QUERIES["tag_filter_gold"](spark, busy_shop)
        assert (
            max_partition_rows(revenue_spy.call_args.args[0]) < 1.5 * MIN_PARTITION_ROWS
        )
    assert_matches_sql(result_df, sql_spec("tag_filter_gold"), busy_shop)


def test_time_travel_sql_does_not_stage_full_batches(spark, busy_shop):
    assert (
        0
        < count_merge_staging_rows(spark, busy_shop, "sql_on_past_versions")
        <= LINES // 100
    )


def test_version_history_does_not_stage_full_batches(spark, busy_shop):
    assert (
        0
        < count_merge_staging_rows(spark, busy_shop, "table_version_history")
        <= LINES // 100
    )


def test_version_expiration_does_not_stage_full_batches(spark, busy_shop):
    assert (
        0
        < count_merge_staging_rows(spark, busy_shop, "expire_old_versions")
        <= LINES // 100
    )


def test_restatement_spreads_hot_key_across_partitions(spark, bestseller_shop):
    name = "gold_restate_after_product_change"
    with probing_fact_writes(
        spark, lambda df: max(map(len, df.rdd.glom().collect()))
    ) as max_partition_sizes:
        result_df = QUERIES[name](spark, bestseller_shop)
    _, restatement_max_rows = max_partition_sizes
    assert restatement_max_rows < 1.5 * MIN_PARTITION_ROWS
    assert_matches_sql(result_df, sql_spec(name), bestseller_shop)


def test_loads_deduplicate_only_duplicate_or_existing_keys(spark, busy_shop):
    counts = []

    def dedup_spy(df, *args, **kwargs):
        counts.append(df.count())
        return keep_greatest(df, *args, **kwargs)

    with mock.patch("smeltery.plans.silver.fact.keep_greatest", dedup_spy):
        sales_df = QUERIES["sql_on_past_versions"](spark, busy_shop)
    assert LINES // 100 <= sum(counts) <= 2 * LINES // 100
    assert_matches_sql(sales_df, sql_spec("sql_on_past_versions"), busy_shop)


def test_merge_file_lookup_prunes_most_target_keys_when_rows_exceed_filter_bits(
    spark, tmp_path
):
    """Use synthetic orders of 20 lines each, whose IDs do not increase with the landing date."""
    lines = [
        raw_line(
            order_id, item_seq, landing_date=date(2025, 11, 1 + 20 * (order_id % 2))
        )
        for order_id in range(200)
        for item_seq in range(20)
    ]
    shop = write_tables(tmp_path, raw_order_items=lines)
    candidate_counts = []

    def sift_spy(df, other_df, *keys):
        splits = sift(df, other_df, *keys)
        if "_file" in df.columns:
            candidate_counts.append(splits[0].count())
        return splits

    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "512"}),
        mock.patch("smeltery.operators.merge.sift", sift_spy),
    ):
        versions_df = QUERIES["expire_old_versions"](spark, shop)
    assert max(candidate_counts) < len(lines) // 20
    assert [version.line_items for version in versions_df.filter("kept").collect()] == [
        len(lines)
    ] * 2
