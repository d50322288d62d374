"""Check that every query with a SQL spec returns exactly the rows DuckDB computes from that spec."""

from unittest import mock

import pytest

from smeltery.cli import available_queries
from smeltery.session import temporary_settings
from smeltery.sql_specs import spec_files, sql_spec
from tests.comparison import assert_same_rows, run_sql, started_together

QUERIES = available_queries()
STATEMENTS = {name: name for name in QUERIES.keys() & spec_files()} | {
    "scd2_add_snapshot": "scd2_from_snapshots"
}

# These specs cover every column except commit timestamps and file counts.
PARTIAL_STATEMENTS = {
    "table_version_history": "version_totals",
    "compact_bronze_files": "daily_control_totals",
}


@pytest.fixture(
    scope="module",
    params=["small_shop", "odd_shop", "empty_shop", "odd_shop_as_if_large"],
)
def any_shop(request, spark):
    """Yield each dataset. The last case forces large-table code paths: no broadcasts or small-input fast paths."""
    if request.param != "odd_shop_as_if_large":
        yield request.getfixturevalue(request.param)
        return
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch("smeltery.sizing.FEW_SPLITS_BYTES", 0),
    ):
        yield request.getfixturevalue("odd_shop")


@pytest.fixture(scope="module")
def results(request, spark, any_shop):
    with started_together(request, QUERIES, spark, any_shop) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_spec(name, results, any_shop):
    assert_same_rows(
        results[name].result(), run_sql(sql_spec(STATEMENTS[name]), any_shop)
    )


@pytest.mark.parametrize("name", PARTIAL_STATEMENTS)
def test_query_matches_partial_sql_spec_on_covered_columns(name, results, any_shop):
    expected = run_sql(sql_spec(PARTIAL_STATEMENTS[name]), any_shop)
    assert_same_rows(results[name].result().select(expected.column_names), expected)
