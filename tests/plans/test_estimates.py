"""Check that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from smeltery.cli import available_queries
from smeltery.plans.reports.estimates import line_total_quantiles
from smeltery.sql_specs import sql_spec
from tests.comparison import run_sql, started_together, tuples


@pytest.fixture(scope="module", params=["medium_shop", "odd_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, shop):
    with started_together(request, available_queries(), spark, shop) as futures:
        yield futures


@pytest.fixture
def estimates(results, name) -> list[dict]:
    return results[name].result().to_pylist()


@pytest.fixture(scope="module")
def lines(shop) -> list[dict]:
    return run_sql(sql_spec("silver_order_items"), shop).to_pylist()


def assert_near_quantile(estimate, values: list, quantile: float) -> None:
    sorted_values = sorted(values)
    ranks = range(
        bisect_left(sorted_values, estimate) + 1,
        bisect_right(sorted_values, estimate) + 1,
    )
    assert any(
        abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1 for rank in ranks
    )


@pytest.mark.parametrize("name", ["approx_orders_rollup"])
def test_distinct_counts_are_within_five_percent(estimates, lines):
    groups = defaultdict(list)
    for line in lines:
        if line["order_date"]:
            month = line["order_date"].replace(day=1)
            category = line["category_name"]
            groups["month_category", month, category].append(line)
            groups["month", month, None].append(line)
            groups["category", None, category].append(line)
            groups["total", None, None].append(line)
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.pop(
            (row["level_name"], row["order_month"], row["category_name"])
        )
        for approx_col, id_col in (
            ("approx_orders", "order_id"),
            ("approx_customers", "customer_id"),
        ):
            assert row[approx_col] == pytest.approx(
                len({line[id_col] for line in group} - {None}), rel=0.05, abs=2
            )


@pytest.mark.parametrize("name", ["approx_line_total_quantiles"])
def test_line_total_quantiles_are_observed_values_within_rank_error(estimates, lines):
    line_counts = Counter(line["category_name"] for line in lines)
    assert {row["category_name"]: row["line_items"] for row in estimates} == line_counts
    for row in estimates:
        totals = [
            line["line_total"]
            for line in lines
            if line["category_name"] == row["category_name"]
        ]
        for percentile in (50, 90, 99):
            assert_near_quantile(row[f"p{percentile}"], totals, percentile / 100)


@pytest.mark.parametrize("name", ["approx_audit_delay"])
def test_delay_counts_are_exact_and_quantiles_within_rank_error(estimates, shop):
    delays_by_action = defaultdict(list)
    for event in run_sql("SELECT DISTINCT * FROM audit_events", shop).to_pylist():
        delays_by_action[event["action_name"]].append(
            (event["logged_at"] - event["event_time"]) // timedelta(seconds=1)
        )
    assert len(estimates) == len(delays_by_action)
    for row in estimates:
        delays = delays_by_action.pop(row["action_name"])
        assert (row["event_count"], row["over_15_minutes"]) == (
            len(delays),
            sum(delay > 900 for delay in delays),
        )
        for percentile in (50, 99):
            assert_near_quantile(
                row[f"p{percentile}_seconds"], delays, percentile / 100
            )


@pytest.mark.parametrize("name", ["approx_hot_keys"])
def test_detects_all_hot_keys_without_false_positives(estimates, shop):
    raw = run_sql("SELECT product_id, customer_id FROM raw_order_items", shop)
    counts = Counter(
        (column, key)
        for column in raw.column_names
        for key in raw[column].drop_null().to_pylist()
    )
    hot_key_counts = {
        key: count for key, count in counts.items() if count >= 0.015 * raw.num_rows
    }
    assert {
        (row["column_name"], row["key_value"]): row["approx_rows"] for row in estimates
    } == hot_key_counts


def test_quantiles_preserve_decimals_beyond_double_precision(frame):
    huge = Decimal("12345678901234567890.01")
    small = Decimal("0.07")
    lines_df = frame(
        [(None, huge), ("toys", small)], "category string, line_total decimal(28,2)"
    )
    assert tuples(line_total_quantiles(lines_df, "category")) == [
        (None, 1, *[huge] * 3),
        ("toys", 1, *[small] * 3),
    ]
