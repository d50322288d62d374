import re
from pathlib import Path

import pytest

from smeltery.cli import available_queries, main
from smeltery.environment import BRONZE_LINES, FACT_TABLE, GOLD_TABLE, Environment
from smeltery.sources.raw import SCHEMAS, read_raw
from smeltery.sql_specs import sql_spec
from smeltery.streaming.jobs import STREAM_JOBS
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    started_together,
)

STORED_TABLE_QUERIES = [
    "category_summary",
    "column_profile",
    "customer_summary",
    "distinct_landing_rows",
    "duplicate_business_keys",
    "join_misses",
    "order_baskets",
    "orders_lines_reconciliation",
    "reconcile_fact_counts",
]


@pytest.fixture(scope="module")
def shop(spark, small_shop, tmp_path_factory) -> Environment:
    """Return an environment populated from the small test dataset through the CLI."""
    root = str(tmp_path_factory.mktemp("shop"))
    main(["import", root, small_shop, "--all-customers"])
    main(["nightly", root])
    main(["orders", root, f"{small_shop}/raw_orders.parquet"])
    return Environment(spark, root)


@pytest.fixture(scope="module")
def delivered(spark, small_shop, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with empty strings as nulls, matching file ingestion."""
    output_dir = tmp_path_factory.mktemp("delivered")
    for name in SCHEMAS:
        read_raw(spark, small_shop, name).replace("", None).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(request, spark, shop):
    with started_together(request, available_queries(), spark, shop.root) as futures:
        yield futures


@pytest.mark.parametrize("name", STORED_TABLE_QUERIES)
def test_query_on_stored_tables_matches_sql_on_source_files(name, results, delivered):
    assert_same_rows(results[name].result(), run_sql(sql_spec(name), delivered))


def test_jobs_write_gold_tables(shop, small_shop, delivered):
    main(["taxi", shop.root, small_shop])
    assert_matches_sql(
        shop.table(GOLD_TABLE).read(),
        sql_spec("gold_daily_category_revenue"),
        delivered,
    )
    assert_matches_sql(
        shop.table("gold_daily_sales").read(), sql_spec("orders_daily_sales"), delivered
    )
    assert_matches_sql(
        shop.table("gold_zone_fares").read(), sql_spec("taxi_zone_fares"), small_shop
    )


@pytest.mark.parametrize(
    ("job", "source", "target", "statement"),
    [
        ("order-lines", "raw_order_items", FACT_TABLE, "silver_order_items"),
        ("customers", "customer_updates", "silver_live_customers", "cdc_apply_log"),
    ],
)
def test_stream_uses_stored_dimensions(shop, delivered, job, source, target, statement):
    main(["stream", shop.root, job, f"{delivered}/{source}.parquet"])
    target_df = shop.table(target).read()
    active_df = (
        target_df.filter("NOT deleted").drop("deleted")
        if "deleted" in target_df.columns
        else target_df
    )
    assert_matches_sql(active_df, sql_spec(statement), delivered)


def test_column_tag_is_enforced_after_refresh(shop, delivered):
    main(["tag", shop.root, GOLD_TABLE, "category_name", "sensitivity=restricted"])
    main(["gold", shop.root])
    main(
        [
            "sql",
            shop.root,
            f"SELECT * FROM {GOLD_TABLE}",
            "--into",
            "gold_public_revenue",
        ]
    )
    assert_matches_sql(
        shop.table("gold_public_revenue").read(), sql_spec("tag_filter_gold"), delivered
    )


def test_maintenance_commands_are_recorded_in_table_history(shop, capsys):
    bronze = shop.table(BRONZE_LINES)
    original_version = bronze.latest()
    main(["compact", shop.root, BRONZE_LINES])
    main(["restore", shop.root, BRONZE_LINES, str(original_version.number)])
    main(["history", shop.root, BRONZE_LINES])
    stdout = capsys.readouterr().out
    assert stdout.index("RESTORE") < stdout.index("COMPACT") < stdout.index("APPEND")
    main(["expire", shop.root, BRONZE_LINES, "--days", "0"])
    assert [version.operation for version in bronze.versions()] == ["RESTORE", "EXPIRE"]
    assert bronze.read().count() == original_version.counts["written"]


def test_sql_time_travel_applies_row_filter_policy(spark, env):
    for row_count in (4, 9):
        env.table("silver_numbers").replace(spark.range(row_count))
    main(["policy", env.root, "silver_numbers", "id", "filter", "id % 2 = 0"])
    main(
        [
            "sql",
            env.root,
            "SELECT * FROM silver_numbers",
            "--as-of",
            "silver_numbers=0",
            "--into",
            "gold_even",
        ]
    )
    assert env.table("gold_even").read().count() == 2


def test_history_prints_all_versions_unless_limited(env, capsys):
    table = env.table("silver_numbers")
    for _ in range(60):
        table.commit(table.latest().successor("APPEND"))
    for options, expected_count in ([], 60), (["--last", "3"], 3):
        main(["history", env.root, table.name, *options])
        assert capsys.readouterr().out.count("APPEND") == expected_count


def test_query_writes_full_result(spark, small_shop, tmp_path):
    main(
        ["query", small_shop, "unique_customers", "--output", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        sql_spec("unique_customers"),
        small_shop,
    )


def test_missing_table_is_reported_without_traceback(env, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["history", env.root, "silver_nothing"])
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("smeltery: there is no table at")


def test_catalog_matches_registered_queries_and_streams():
    catalog = (Path(__file__).parent.parent / "QUERIES.md").read_text(encoding="utf-8")
    assert (
        set(re.findall(r"^\| `(.+?)`", catalog, re.MULTILINE))
        == available_queries().keys() | STREAM_JOBS.keys()
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(f"\n{name}\n    " in stdout for name in available_queries())
