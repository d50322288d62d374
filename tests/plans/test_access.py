from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from smeltery.environment import BRONZE_LINES, Environment
from smeltery.operators.policies import NameSelector, Policies, RowFilter, attach_policy
from smeltery.plans.access.groups import resolve_principal_groups
from smeltery.plans.access.policies import channel_row_filter, tag_mask_phones
from smeltery.plans.access.sql import query_as, register_views
from smeltery.sources.raw import read_raw
from smeltery.sources.table import UnknownVersionError
from tests.comparison import assert_same_rows, tuples
from tests.tables import RAW_LINES_SCHEMA, raw_line


@pytest.fixture
def shop(env, frame):
    lines = [
        raw_line(1, channel="web"),
        raw_line(2, channel="app"),
        raw_line(3, channel=None),
    ]
    env.table(BRONZE_LINES).append(frame(lines, RAW_LINES_SCHEMA))
    return env


def test_admin_through_nested_groups_sees_every_row(spark, odd_shop):
    groups = resolve_principal_groups(
        read_raw(spark, odd_shop, "group_members"), "loader"
    )
    assert groups == {"robots", "operations", "admins"}
    assert_same_rows(
        channel_row_filter(spark, odd_shop, groups),
        read_raw(spark, odd_shop, "raw_order_items"),
    )


def test_newly_tagged_column_is_masked_by_existing_policy(spark, odd_shop):
    masked_df = tag_mask_phones(
        spark, odd_shop, tags={"raw_customers": {"email": {"class.phone_number": ""}}}
    )
    assert set(tuples(masked_df, "email")) == {("***",)}


def test_sql_predicate_cannot_leak_masked_values(shop):
    statement = "SELECT order_id FROM bronze_order_items WHERE customer_id RLIKE '^C[0-9]{1}$'; "
    assert tuples(query_as(shop, statement, ["admins"])) == [(1,), (2,), (3,)]
    assert tuples(query_as(shop, statement, ["analysts"])) == []


@pytest.mark.parametrize(
    "probe",
    [
        "SELECT * FROM {}",
        "SELECT (SELECT max(customer_id) FROM {})",
        "SELECT * FROM IDENTIFIER('{}')",
    ],
)
def test_sql_cannot_bypass_policies_by_reading_files_directly(spark, shop, probe):
    statement = probe.format(f"parquet.`{shop.table(BRONZE_LINES).path}/data/*`")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        query_as(shop, statement, groups=[])
    assert not spark.sql(statement).isEmpty()


def test_sql_applies_custom_policies(shop):
    policies = Policies(
        [
            RowFilter(
                NameSelector(BRONZE_LINES, "order_id"), lambda order_id: order_id > 1
            )
        ]
    )
    assert tuples(
        query_as(shop, "SELECT order_id FROM bronze_order_items", [], policies)
    ) == [(2,), (3,)]


def test_attached_policies_evaluate_unmasked_values_and_apply_to_time_travel(
    spark, shop, frame
):
    table = shop.table(BRONZE_LINES)
    statement = "SELECT order_id, channel FROM bronze_order_items"
    table.append(frame([raw_line(4, channel="app")], RAW_LINES_SCHEMA))
    attach_policy(table, "channel", "filter", "false")
    attach_policy(table, "channel", "filter", "channel = 'app'")
    attach_policy(
        table,
        "channel",
        "mask",
        "IF(array_contains(reader_groups, 'sales'), channel, '?')",
    )
    reopened = Environment(spark, shop.root)
    assert tuples(query_as(reopened, statement, ["admins", "sales"])) == [
        (2, "app"),
        (4, "app"),
    ]
    assert tuples(
        query_as(reopened, statement, ["admins"], as_of={BRONZE_LINES: 0})
    ) == [(2, "?")]
    assert tuples(query_as(reopened, statement, ["sales"])) == []
    with pytest.raises(AnalysisException):
        attach_policy(table, "channel", "filter", "no_such_column = 1")


@pytest.mark.parametrize("as_of", [5, datetime(2020, 1, 1, tzinfo=UTC)])
def test_time_travel_to_unknown_version_raises(shop, as_of):
    with pytest.raises(UnknownVersionError):
        query_as(
            shop, "SELECT * FROM bronze_order_items", [], as_of={BRONZE_LINES: as_of}
        )


def test_register_views_exposes_tables_as_temp_views(spark, shop):
    assert register_views(shop, groups=[]) == [BRONZE_LINES]
    try:
        assert tuples(spark.table(BRONZE_LINES), "order_id", "customer_id") == [
            (1, "***MASKED***")
        ]
    finally:
        spark.catalog.dropTempView(BRONZE_LINES)


@pytest.mark.parametrize("name", ["orders", "platinum_orders", "gold_../../elsewhere"])
def test_rejects_table_names_outside_known_layers(env, name):
    with pytest.raises(ValueError, match="no table name"):
        env.table(name)
