"""Row filter and column mask policies for the shop, and queries that apply them."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from smeltery.environment import BRONZE_LINES, FACT_TABLE, GOLD_TABLE
from smeltery.functions.totals import sum_money
from smeltery.operators.joins import lookup
from smeltery.operators.policies import (
    ColumnMask,
    ColumnTags,
    NameSelector,
    Policies,
    RowFilter,
    TagSelector,
    apply_attached_policies,
)
from smeltery.plans.access.groups import get_accounts, memberships
from smeltery.plans.gold.daily_revenue import (
    daily_revenue,
    rebuild_gold,
    store_gold_inputs,
)
from smeltery.plans.silver.layer import open_silver
from smeltery.sources.csv_records import RAW_RECORD
from smeltery.sources.raw import read_raw
from smeltery.sources.table import Table

ADMINS = frozenset({"admins"})

# Restricted to admins: the app channel, the Electronics category, Bronze customer IDs, the raw text of
# malformed records (which may contain any of these), and phone numbers.
POLICIES = Policies(
    row_filters=(
        RowFilter(
            NameSelector(BRONZE_LINES, "channel"),
            lambda channel: channel != "app",
            ADMINS,
        ),
        RowFilter(
            TagSelector("sensitivity", "restricted"),
            lambda category: category != "Electronics",
            ADMINS,
        ),
    ),
    masks=(
        ColumnMask(
            NameSelector(BRONZE_LINES, "customer_id"),
            lambda _: lit("***MASKED***"),
            ADMINS,
        ),
        ColumnMask(
            NameSelector("bronze_malformed_*", RAW_RECORD),
            lambda _: lit("***MASKED***"),
            ADMINS,
        ),
        ColumnMask(TagSelector("class.phone_number"), lambda _: lit("***"), ADMINS),
    ),
)

# Source tables cannot store tags, so their tags are declared here. Stored tables persist their own.
SOURCE_TAGS = {
    "raw_customers": {"phone": {"class.phone_number": ""}},
    "customer_updates": {"phone": {"class.phone_number": ""}},
}
GOLD_TAGS = {"category_name": {"sensitivity": "restricted"}}

ROLES = {"admin": ADMINS, "analyst": frozenset()}


def read_as(
    table: Table,
    groups: Collection[str],
    policies: Policies = POLICIES,
    as_of: int | datetime | None = None,
) -> DataFrame:
    """Read a table as a member of ``groups``, applying ``policies`` and any policies attached to the table.

    Row filters are evaluated on unmasked values. Current tags and policies also apply when reading ``as_of``
    an earlier version number or timestamp. Raises :class:`UnknownVersionError` if that version is not readable.
    """
    tags = table.latest().tags
    filtered_df = table.read(table.version_as_of(as_of)).filter(
        policies.visible(table.name, groups, tags)
    )
    return policies.masked(
        apply_attached_policies(filtered_df, table, groups), table.name, groups, tags
    )


def visibility_by_role(raw_lines: DataFrame, category_revenue: DataFrame) -> DataFrame:
    """Return one row of visibility metrics for admins and one for non-admins, scanning each input once."""

    def aggregate_by_role(
        df: DataFrame, table_name: str, tags: ColumnTags, metrics_fn
    ) -> DataFrame:
        role_metrics = (
            struct(
                lit(groups == ADMINS).alias("is_admin"),
                *metrics_fn(POLICIES.visible(table_name, groups, tags))
            )
            for groups in ROLES.values()
        )
        return df.agg(array(*role_metrics).alias("roles")).select(inline("roles"))

    def build_bronze_metrics(is_visible: Column) -> list[Column]:
        return [count_if(is_visible).alias("visible_bronze_rows")]

    def build_gold_metrics(is_visible: Column) -> list[Column]:
        return [
            count(when(is_visible, col("category_name"))).alias("visible_categories"),
            sum_money(when(is_visible, col("revenue"))).alias("visible_revenue"),
        ]

    bronze_df = aggregate_by_role(raw_lines, BRONZE_LINES, {}, build_bronze_metrics)
    return bronze_df.join(
        aggregate_by_role(category_revenue, GOLD_TABLE, GOLD_TAGS, build_gold_metrics),
        "is_admin",
    )


def channel_row_filter(
    spark: SparkSession, data_dir: str, groups: Collection[str] = ()
) -> DataFrame:
    """Return the raw order lines visible to a member of ``groups`` under the channel row filter."""
    return (
        open_silver(spark, data_dir)
        .raw("order_items")
        .filter(POLICIES.visible(BRONZE_LINES, groups))
    )


def masked_order_items(
    spark: SparkSession, data_dir: str, readers: Mapping[str, Collection[str]] = ROLES
) -> DataFrame:
    """Return the raw order lines for each reader, with the channel filter and customer ID mask applied."""
    raw_lines = open_silver(spark, data_dir).raw("order_items")
    reader_dfs = (
        POLICIES.serve(raw_lines, BRONZE_LINES, groups).select(
            lit(name).alias("reader_name"),
            "order_id",
            "item_seq",
            "customer_id",
            "channel",
            "landing_date",
        )
        for name, groups in readers.items()
    )
    return reduce(DataFrame.union, reader_dfs)


def tag_mask_phones(
    spark: SparkSession,
    data_dir: str,
    groups: Collection[str] = (),
    tags: Mapping[str, ColumnTags] = SOURCE_TAGS,
) -> DataFrame:
    """Return contact data from both customer tables, masking phone columns with a single tag-based policy."""
    masked_dfs = (
        POLICIES.serve(
            read_raw(spark, data_dir, name), name, groups, column_tags
        ).select(
            lit(name).alias("table_name"),
            "customer_id",
            "full_name",
            "email",
            "phone",
            "region",
        )
        for name, column_tags in tags.items()
    )
    return reduce(DataFrame.union, masked_dfs)


def tag_filter_gold(
    spark: SparkSession, data_dir: str, groups: Collection[str] = ()
) -> DataFrame:
    """Tag the Gold table, overwrite it with a full refresh, and read it as a member of ``groups``."""
    silver = open_silver(spark, data_dir)
    env = store_gold_inputs(silver, silver.raw("order_items"))
    gold = env.table(GOLD_TABLE)
    gold.declare(
        daily_revenue(
            env.table(FACT_TABLE).read(), env.table("silver_dates").read()
        ).schema
    )
    for column, tags in GOLD_TAGS.items():
        gold.tag(column, tags)
    rebuild_gold(env)
    return read_as(gold, groups)


def visible_data_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's admin status (direct or through nested groups) and visibility metrics."""
    silver = open_silver(spark, data_dir)
    members = read_raw(spark, data_dir, "group_members")
    admins = (
        memberships(members)
        .filter(col("group_name").isin(*ADMINS))
        .selectExpr("member_name", "true AS is_admin")
    )
    principals = lookup(get_accounts(members), admins.distinct(), "member_name").fillna(
        {"is_admin": False}
    )
    lines = silver.lines("category_name", "line_total")
    category_revenue = lines.groupBy("category_name").agg(
        F.sum("line_total").alias("revenue")
    )
    visibility = visibility_by_role(silver.raw("order_items"), category_revenue)
    # Safe to broadcast: there is one row per role, regardless of data volume.
    return lookup(
        principals.withColumnRenamed("member_name", "principal"),
        broadcast(visibility),
        "is_admin",
    )
