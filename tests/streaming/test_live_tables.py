"""Tests that streaming jobs match batch results despite restarts and out-of-order input."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from smeltery.environment import FACT_TABLE, LIVE_LINES, Environment
from smeltery.plans.silver.dimensions import unique_customers
from smeltery.plans.silver.layer import open_silver
from smeltery.session import temporary_settings
from smeltery.sources.raw import SCHEMAS, read_raw
from smeltery.sql_specs import sql_spec
from smeltery.streaming.audit import maintain_audit_windows
from smeltery.streaming.batches import file_stream
from smeltery.streaming.customers import apply_change_stream, maintain_customer_history
from smeltery.streaming.jobs import run_stream
from smeltery.streaming.order_lines import maintain_category_revenue, merge_line_stream
from tests.comparison import assert_matches_sql, tuples
from tests.stops import stopped_at_commit
from tests.tables import RAW_LINES_SCHEMA, raw_line

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_landing_batches(
    env: Environment, name: str, df: DataFrame, batches: int = 1
) -> None:
    df.repartition(batches).write.mode("append").parquet(env.landing(name))


def stream(env: Environment, name: str) -> DataFrame:
    env.storage.make_folder(env.landing(name))
    return file_stream(
        env.spark, env.landing(name), "parquet", SCHEMAS[name], files_per_batch=1
    )


@pytest.mark.parametrize("stopped", [FACT_TABLE, "silver_order_items_quarantine"])
def test_lines_are_merged_and_quarantined_exactly_once(spark, env, odd_shop, stopped):
    silver = open_silver(spark, odd_shop)
    lines_df = stream(env, "raw_order_items")
    write_landing_batches(env, "raw_order_items", silver.raw("order_items"), batches=2)
    with stopped_at_commit(env.table(stopped), "before"):
        merge_line_stream(env, lines_df, silver.assortment())
    assert_matches_sql(
        merge_line_stream(env, lines_df, silver.assortment()),
        sql_spec("silver_order_items"),
        odd_shop,
    )
    assert_matches_sql(
        env.table("silver_order_items_quarantine").read(),
        sql_spec("quarantine_order_items"),
        odd_shop,
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_correction_retracts_original_amount_from_aggregate(
    spark, env, frame, empty_shop, when
):
    def run_job() -> list[tuple]:
        product_catalog = open_silver(spark, empty_shop).assortment()
        return tuples(
            maintain_category_revenue(
                env, stream(env, "raw_order_items"), product_catalog
            )
        )

    original = raw_line()
    correction = raw_line(
        dt="2025-11-04", unit_price="4", landing_date=date(2025, 11, 9)
    )
    assert run_job() == []
    write_landing_batches(
        env, "raw_order_items", frame([original, original], RAW_LINES_SCHEMA)
    )
    assert run_job() == [(date(2025, 11, 3), None, 10, 1)]
    write_landing_batches(env, "raw_order_items", frame([correction], RAW_LINES_SCHEMA))
    with stopped_at_commit(env.table("gold_live_category_revenue"), when):
        run_job()
    write_landing_batches(env, "raw_order_items", frame([original], RAW_LINES_SCHEMA))
    assert run_job() == [(date(2025, 11, 4), None, 4, 1)]


@pytest.mark.parametrize(
    ("job", "target", "statement"),
    [
        (apply_change_stream, "silver_live_customers", "cdc_apply_log"),
        (maintain_customer_history, "silver_customer_history", "scd2_from_change_log"),
    ],
)
def test_out_of_order_cdc_events_match_batch_result(
    spark, env, odd_shop, job, target, statement
):
    change_log_df = read_raw(spark, odd_shop, "customer_updates")
    stream_df = stream(env, "customer_updates")
    initial_df = unique_customers(spark, odd_shop)
    write_landing_batches(
        env, "customer_updates", change_log_df.filter("change_seq >= 200")
    )
    job(env, initial_df, stream_df)
    write_landing_batches(
        env, "customer_updates", change_log_df.filter("change_seq < 250"), batches=2
    )
    with stopped_at_commit(env.table(target), "after"):
        job(env, initial_df, stream_df)
    assert_matches_sql(job(env, initial_df, stream_df), sql_spec(statement), odd_shop)


@pytest.mark.parametrize("when", ["before", "after"])
def test_late_and_duplicate_audit_events_are_counted_once(env, frame, when):
    def write_events(*events: tuple) -> None:
        rows = [
            (event_id, ts, ts, "login", "ada", None, status, None, None)
            for event_id, ts, status in events
        ]
        write_landing_batches(env, "audit_events", frame(rows, SCHEMAS["audit_events"]))

    noon = datetime(2026, 1, 9, 12)
    quarter_past = datetime(2026, 1, 9, 12, 15)
    write_events((1, noon, 403), (2, quarter_past, None))
    with stopped_at_commit(env.table("gold_audit_windows"), when):
        maintain_audit_windows(env, stream(env, "audit_events"))
    write_events(
        (1, noon, 403),
        (3, datetime(2026, 1, 9, 12, 14, 59), 200),
        (4, datetime(2025, 1, 1, 0, 7), 403),
    )
    assert tuples(maintain_audit_windows(env, stream(env, "audit_events"))) == [
        (datetime(2025, 1, 1), "login", 1, 1),
        (noon, "login", 2, 1),
        (quarter_past, "login", 1, 0),
    ]


def change(change_seq: int, operation: str, region: str | None = None) -> tuple:
    return (
        change_seq,
        operation,
        datetime(2026, 1, change_seq),
        "7",
        None,
        None,
        None,
        region,
        None,
    )


def many_customers(spark) -> DataFrame:
    null_columns = (f"string(NULL) AS {name}" for name in ("email", "phone", "region"))
    ids_df = spark.range(4000, numPartitions=8)
    return ids_df.selectExpr(
        "string(id) AS customer_id", "md5(string(id)) AS full_name", *null_columns
    )


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (apply_change_stream, "silver_live_customers"),
        (maintain_customer_history, "silver_customer_history"),
    ],
)
def test_small_cdc_batch_rewrites_no_files(spark, env, frame, job, target):
    table = env.table(target)
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        job(env, many_customers(spark), stream(env, "customer_updates"))
    files_before = table.files(table.latest())
    write_landing_batches(
        env,
        "customer_updates",
        frame([change(1, "UPDATE", "north")], SCHEMAS["customer_updates"]),
    )
    assert (
        job(env, many_customers(spark), stream(env, "customer_updates"))
        .filter("region = 'north'")
        .count()
        == 1
    )
    assert (
        len(files_before) == 8
        and files_before.keys() < table.files(table.latest()).keys()
    )


def test_late_changes_split_and_invalidate_scd2_versions_around_delete(
    spark, env, frame
):
    first_batch = [
        change(2, "UPDATE", "a"),
        change(4, "DELETE"),
        change(8, "INSERT", "b"),
        change(9, "DELETE"),
    ]
    for batch in (
        first_batch,
        [change(11, "INSERT", "c")],
        [change(6, "INSERT", "b"), change(10, "UPDATE", "c")],
    ):
        write_landing_batches(
            env, "customer_updates", frame(batch, SCHEMAS["customer_updates"])
        )
        history_df = maintain_customer_history(
            env, many_customers(spark), stream(env, "customer_updates")
        )
    customer_history_df = history_df.filter("customer_id = '7'")
    assert tuples(
        customer_history_df.selectExpr(
            "version_no", "region", "start_seq", "day(end_at)"
        )
    ) == [
        (1, None, None, 2),
        (2, "a", 2, 4),
        (3, "b", 6, 9),
        (4, "c", 10, None),
    ]


def test_small_batch_of_lines_leaves_most_files_untouched(
    spark, env, frame, empty_shop
):
    table = env.table(LIVE_LINES)
    product_catalog = open_silver(spark, empty_shop).assortment()
    write_landing_batches(
        env,
        "raw_order_items",
        frame(
            [raw_line(n, dt=f"2025-11-{n % 28 + 1:02}") for n in range(280)],
            RAW_LINES_SCHEMA,
        ),
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        maintain_category_revenue(env, stream(env, "raw_order_items"), product_catalog)
    files_before = table.files(table.latest())
    corrections = [
        raw_line(n, dt="2025-11-01", quantity="2") for n in range(0, 280, 28)
    ]
    write_landing_batches(env, "raw_order_items", frame(corrections, RAW_LINES_SCHEMA))
    totals_df = maintain_category_revenue(
        env, stream(env, "raw_order_items"), product_catalog
    )
    assert tuples(totals_df)[:2] == [
        (date(2025, 11, 1), None, 200, 10),
        (date(2025, 11, 2), None, 100, 10),
    ]
    assert (
        len(files_before) > 5
        and len(files_before.keys() - table.files(table.latest()).keys()) == 1
    )


def test_malformed_csv_record_is_quarantined_before_stream_job(
    spark, env, frame, tmp_path
):
    env.table("bronze_customers").replace(frame([], SCHEMAS["raw_customers"]))
    # Synthetic CDC records; the second has an unquoted comma.
    header = "change_seq,operation,changed_at,customer_id,full_name,email,phone,region,loyalty_tier"
    valid = "1,INSERT,2026-01-01T00:00:00,C1,Ann Lee,,,,"
    malformed = "2,UPDATE,2026-01-02T00:00:00,C1,Lee, Ann,,,,"
    Path(tmp_path, "feed").mkdir()
    Path(tmp_path, "feed", "changes.csv").write_text(
        f"{header}\n{valid}\n{malformed}\n"
    )
    assert tuples(
        run_stream(env, "customers", str(tmp_path / "feed"), "csv"), "full_name"
    ) == [("Ann Lee",)]
    quarantined_df = env.table("bronze_malformed_customers").read()
    assert tuples(quarantined_df, "raw_record", "reason") == [
        (malformed, "too_many_fields")
    ]
