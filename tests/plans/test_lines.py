from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from smeltery.environment import FACT_TABLE
from smeltery.plans.quality.recovery import recover_spelled_quantities
from smeltery.plans.quality.rejects import reconcile, store_accepted_and_rejected
from smeltery.plans.silver.fact import dates_changed_by, load_lines
from smeltery.plans.silver.lines import (
    clean_lines,
    current_lines,
    rejected_lines,
    report_dropped_lines,
)
from smeltery.sources.raw import read_raw
from tests.comparison import tuples
from tests.tables import RAW_LINES_SCHEMA, raw_line, write_tables

LATER = date(2025, 11, 9)


def test_line_total_is_exact_and_rounds_half_away_from_zero(frame):
    lines = [
        raw_line(
            1,
            quantity="3",
            unit_price="$1,049.50",
            discount_pct="15%",
            tax_amount="8.99",
        ),
        raw_line(2, unit_price="1.005"),
        raw_line(3, unit_price="1.005", quantity="-1"),
        raw_line(
            4, unit_price="99999999.9999", quantity="2147483647", discount_pct="-100%"
        ),
    ]
    totals = [
        total
        for _, total in tuples(
            clean_lines(frame(lines, RAW_LINES_SCHEMA)), "order_id", "line_total"
        )
    ]
    assert totals == [
        Decimal("2685.22"),
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("429496729399570503.27"),
    ]


def test_accepts_invalid_dates_and_reports_every_invalid_numeric_column(
    frame, table, caplog
):
    raw_df = frame(
        [raw_line(1, dt="2025-13-01"), raw_line(None, quantity="Two", tax_amount=None)],
        RAW_LINES_SCHEMA,
    )
    assert tuples(clean_lines(raw_df), "order_id", "order_date") == [(1, None)]
    assert tuples(rejected_lines(raw_df), "quantity", "reasons") == [
        ("Two", "order_id,quantity,tax_amount")
    ]
    assert report_dropped_lines(
        raw_df, load_lines(table, raw_df).summary["accepted_rows"]
    ) == (2, 1)
    assert "dropped 1 of 2" in caplog.text


def test_deduplication_keeps_latest_valid_record(frame):
    corrected = [
        raw_line(1, quantity="5"),
        raw_line(1, quantity="2", landing_date=LATER),
    ]
    invalid_correction = [
        raw_line(2, quantity="5"),
        raw_line(2, quantity="Two", landing_date=LATER),
    ]
    tied = [raw_line(3, quantity="4"), raw_line(3, quantity="3")]
    current_df = current_lines(
        frame(corrected + invalid_correction + tied, RAW_LINES_SCHEMA)
    )
    assert tuples(current_df, "order_id", "quantity") == [(1, 2), (2, 5), (3, 4)]


def test_every_input_row_is_accepted_or_quarantined(spark, env, odd_shop):
    raw_df = read_raw(spark, odd_shop, "raw_order_items")
    passthrough_cols = [
        "order_id",
        "item_seq",
        "product_id",
        "customer_id",
        "channel",
        "landing_date",
    ]
    quarantined_df = store_accepted_and_rejected(env, raw_df).select(*passthrough_cols)
    accepted_df = (
        env.table("silver_accepted_order_items").read().select(*passthrough_cols)
    )
    assert tuples(accepted_df.union(quarantined_df)) == tuples(
        raw_df, *passthrough_cols
    )


def test_load_records_changed_dates_and_revenue_delta(frame, table):
    load_lines(
        table,
        frame(
            [raw_line(1), raw_line(2, dt="2025-11-04"), raw_line(3, dt="2025-11-05")],
            RAW_LINES_SCHEMA,
        ),
    )
    updated = raw_line(1, dt="no date", quantity="3", landing_date=LATER)
    redelivered = raw_line(2, dt="2025-11-04")
    version = load_lines(
        table, frame([updated, updated, redelivered], RAW_LINES_SCHEMA)
    )
    assert dates_changed_by(version) == {date(2025, 11, 3), None}
    assert (version.summary["accepted_rows"], version.summary["revenue_change"]) == (
        3,
        "20.00",
    )


@pytest.mark.parametrize("job", ["fact", "quarantine"])
def test_raw_lines_are_read_once_per_load(spark, env, frame, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = frame([raw_line(1), raw_line(2, quantity="Two")], RAW_LINES_SCHEMA)
    load_lines(env.table(FACT_TABLE), raw_df)
    load = (
        partial(load_lines, env.table(FACT_TABLE))
        if job == "fact"
        else partial(store_accepted_and_rejected, env)
    )
    load(raw_df.mapInArrow(count_rows, RAW_LINES_SCHEMA))
    assert rows_read.value == 2


def test_reconciliation_fails_when_a_row_is_unaccounted_for(frame):
    raw_df = frame([raw_line(1), raw_line(2)], RAW_LINES_SCHEMA)
    with pytest.raises(Exception, match="do not balance on 2025-11-03"):
        reconcile(raw_df, current_lines(raw_df.filter("order_id = 1"))).count()


def test_recovers_spelled_quantities_in_otherwise_valid_rows(spark, tmp_path):
    quantities = ["Two", " TWELVE ", "2", "many", None, "Twenty"]
    lines = [
        raw_line(order_id, quantity=quantity)
        for order_id, quantity in enumerate(quantities)
    ]
    shop = write_tables(
        tmp_path,
        raw_order_items=[*lines, raw_line(9, quantity="one", unit_price="n/a")],
    )
    assert tuples(
        recover_spelled_quantities(spark, shop), "quantity", "line_total"
    ) == [(2, 20), (12, 120), (20, 200)]
