"""Query tests on small synthetic datasets, with expected results and column types derived by hand."""

import json
from datetime import date, datetime

import pytest

from smeltery.cli import available_queries
from smeltery.plans.models.fares import predict_fares
from smeltery.plans.models.forecast import forecast_daily_revenue
from smeltery.sources.raw import SCHEMAS
from tests.comparison import tuples
from tests.tables import raw_line, write_tables

QUERIES = available_queries()


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables, checks its schema and returns its rows."""

    def run_query(
        name: str, expected_schema: str, **tables: list[tuple]
    ) -> list[tuple]:
        result_df = QUERIES[name](spark, write_tables(tmp_path, **tables))
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return tuples(result_df)

    return run_query


def at(day: int) -> datetime:
    return datetime(2026, 1, day)


def november(day: int) -> date:
    return date(2025, 11, day)


def audit_log(*events: tuple) -> list[tuple]:
    """Build successful audit events from (day, action, table, principal or source tables) tuples."""
    rows = []
    for event_id, (day, action, table, subject) in enumerate(events):
        principal = subject if action == "readTable" else "root"
        sources = subject if action == "writeTable" else None
        parameters = json.dumps({"grantee": subject, "privilege": "SELECT"})
        rows.append(
            (
                event_id,
                at(day),
                at(day),
                action,
                principal,
                table,
                200,
                sources,
                parameters,
            )
        )
    return rows


def product(
    product_id: str, brand: str | None = None, category: str | None = None
) -> tuple:
    return product_id, brand, category, *[None] * 6


def test_date_deduplication_prefers_rows_with_correct_calendar_attributes(run):
    calendar = [
        ("13-10-2025", "2025", "Tuesday", "4", "41"),
        ("13-10-2025", "2025", " monday ", "4", "42"),
        ("29-08-2025", "2025", "Friday", "2", "-35"),
        ("29-08-2025", "2025", "FRIDAY", "3", "35"),
        *[("25-09-2025", "2025", "Thursday", "3", "-39")] * 2,
        ("31-02-2025", "2025", "Monday", "1", "9"),
    ]
    schema = "order_date date, year int, day_name string, quarter int, week_of_year int"
    assert run("silver_dates", schema, raw_dates=calendar) == [
        (date(2025, 8, 29), 2025, "FRIDAY", 3, 35),
        (date(2025, 9, 25), 2025, "THURSDAY", 3, -39),
        (date(2025, 10, 13), 2025, "MONDAY", 4, 42),
    ]


def test_brands_are_deduplicated_by_normalized_code(run):
    brands = [
        ("VOLT@", " Volt ", "ELEC"),
        (" volt", None, "toy"),
        ("No-va", "Nova", " BOOKS "),
    ]
    assert run(
        "silver_brands",
        "brand_code string, brand_name string, category_code string",
        raw_brands=brands,
    ) == [
        ("nova", "Nova", "books"),
        ("volt", "Volt", "elec"),
    ]


def test_effective_privilege_resolves_to_nearest_grantee(run):
    revoked = [(1, "grant", "u", "team"), (2, "revoke", "u", "team")]
    events = audit_log((1, "grant", "t", "staff"), (2, "grant", "t", "bo"), *revoked)
    members = [("ada", "team"), ("bo", "team"), ("team", "staff")]
    schema = "principal string, object_name string, privilege string, granted_to string, hops int"
    assert run(
        "effective_privileges", schema, audit_events=events, group_members=members
    ) == [
        ("ada", "t", "SELECT", "staff", 2),
        ("bo", "t", "SELECT", "bo", 0),
    ]


def test_grant_usage_resets_on_revoke_but_not_on_repeated_grant(run):
    repeated = [
        (1, "grant", "t", "team"),
        (2, "readTable", "t", "ada"),
        (3, "grant", "t", "team"),
    ]
    revoked = [
        (1, "grant", "u", "ada"),
        (2, "readTable", "u", "ada"),
        (3, "revoke", "u", "ada"),
    ]
    events = audit_log(
        *repeated, *revoked, (4, "grant", "u", "ada"), (5, "grant", "u", "ada")
    )
    schema = "object_name string, grantee string, granted_at timestamp_ntz, granted_by string, held_since timestamp_ntz"
    assert run(
        "unused_grants", schema, audit_events=events, group_members=[("ada", "team")]
    ) == [("u", "ada", at(5), "root", at(4))]


def test_reads_are_checked_against_point_in_time_group_membership(run):
    table = "shop.gold.revenue"
    reads = [
        (day, "readTable", table, reader)
        for reader in ("ada", "bo")
        for day in (2, 3, 5, 6)
    ]
    periods = [
        ("ada", "team", at(1), at(6)),
        ("team", "staff", at(3), None),
        ("bo", "owners", at(5), None),
    ]
    assert run(
        "reads_without_grant",
        "principal string, object_name string, read_count bigint, owner_reads bigint, last_read_at timestamp_ntz",
        audit_events=audit_log(
            (1, "grant", table, "staff"),
            (3, "grant", table, "bo"),
            (4, "revoke", table, "bo"),
            *reads,
        ),
        membership_periods=periods,
        object_owners=[("shop.gold", "OWNERS")],
    ) == [("ada", table, 2, 0, at(6)), ("bo", table, 3, 2, at(6))]


def test_staleness_considers_only_sources_of_latest_write(run):
    writes = [(1, "b", ["a"]), (1, "c", ["a"]), (2, "c", ["b"]), (3, "a", [])]
    events = audit_log(
        *((day, "writeTable", table, sources) for day, table, sources in writes)
    )
    schema = "table_name string, written_at timestamp_ntz, newer_sources bigint, source_written_at timestamp_ntz"
    assert run("stale_tables", schema, audit_events=events) == [("b", at(1), 1, at(3))]


def test_correction_moves_revenue_from_one_day_to_another(run):
    lines = [raw_line(1), raw_line(2), raw_line(2, landing_date=november(5))]
    lines.append(raw_line(1, dt="2025-11-04", quantity="3", landing_date=november(9)))
    schema = "order_date date, known_on date, revenue_change decimal(38,2), revenue decimal(38,2)"
    assert run("revenue_revisions", schema, raw_order_items=lines) == [
        (november(3), november(3), 20, 20),
        (november(3), november(9), -10, 10),
        (november(4), november(9), 30, 30),
    ]


def test_status_transitions_ignore_case_and_whitespace(run):
    extracts = [
        (1, "pending", 1),
        (1, " PENDING", 2),
        (1, "shipped", 3),
        (2, "pending", 1),
        (2, "shipped", 5),
    ]
    orders = [
        (order_id, None, status, None, None, november(day))
        for order_id, status, day in extracts
    ]
    schema = "from_status string, to_status string, transitions bigint, mean_days double, max_days int"
    assert run("order_status_transitions", schema, raw_orders=orders) == [
        ("pending", "shipped", 2, 2.5, 4)
    ]


def test_only_repairable_brand_codes_are_listed(run):
    assert run(
        "brand_code_repairs",
        "brand_code string, repaired_code string, brand_name string, products bigint, line_items bigint, "
        "revenue decimal(38,2)",
        raw_brands=[("VOLT", "Volt", None)],
        raw_products=[
            product("P1", "Volt@"),
            product("P2", "volt@"),
            product("P3", "volt"),
            product("P4", "other!"),
        ],
        raw_order_items=[raw_line(1), raw_line(2), raw_line(3, product_id="P3")],
    ) == [("volt@", "volt", "Volt", 2, 2, 20)]


def test_alias_maps_to_most_frequent_product_category(run):
    assert run(
        "category_aliases",
        "alias_code string, category_code string, products bigint, agreement double",
        raw_categories=[("bks", "Books"), ("toy", "Toys")],
        raw_brands=[("nova", "Nova", "BOOKS"), ("volt", "Volt", "toy")],
        raw_products=[
            product(f"P{n}", "nova", code)
            for n, code in enumerate(["bks", "BKS", "bks", "toy", "unknown"])
        ],
    ) == [("books", "bks", 3, 0.75)]


def test_sale_before_first_snapshot_uses_category_from_earlier_export(run):
    snapshots = [
        (product_id, november(day), None, "toy", None, None)
        for product_id, day in (("P1", 8), ("P2", 20))
    ]
    assert run(
        "revenue_by_category_at_sale",
        "order_month date, listed boolean, category_name string, revenue decimal(38,2), line_items bigint",
        raw_categories=[("bks", "Books"), ("toy", "Toys")],
        raw_products=[product("P1", category="BKS")],
        product_snapshots=snapshots,
        raw_order_items=[
            raw_line(day, dt=f"2025-11-{day:02}") for day in (1, 7, 8, 20)
        ],
    ) == [
        (november(1), False, None, 10, 1),
        (november(1), True, "Books", 20, 2),
        (november(1), True, "Toys", 10, 1),
    ]


def test_six_month_old_revenue_affects_forecast(frame):
    def forecast(old_revenue: int) -> float:
        rows = [
            ("Toys", date(2025, 7, 6), old_revenue),
            ("Toys", date(2026, 1, 4), 100),
        ]
        daily_df = frame(
            rows, "category_name string, order_date date, revenue decimal(38,2)"
        )
        return (
            forecast_daily_revenue(daily_df, date(2026, 1, 11), days=1)
            .first()
            .forecast_revenue
        )

    assert forecast(100) < forecast(100_000) < 100


def test_fare_model_trains_and_predicts_on_uncapped_distances(frame):
    def make_trips(*distances: float):
        return frame(
            [(at(1), None, miles, 3 + 2 * miles, None, None) for miles in distances],
            SCHEMAS["taxi_trips"],
        )

    predicted = tuples(
        predict_fares(make_trips(1500.0, 2000.0, 4000.0), make_trips(3000.0, 5e307)),
        "predicted_fare",
    )
    assert predicted == [
        pytest.approx((6003,), rel=0.01),
        pytest.approx((1e308,), rel=0.01),
    ]
