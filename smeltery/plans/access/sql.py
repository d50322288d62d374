"""Run SQL against an environment's tables with access policies enforced."""

import threading
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.environment import BRONZE_LINES, FACT_TABLE, Environment
from smeltery.operators.policies import Policies, attach_policy
from smeltery.plans.access.policies import POLICIES, read_as
from smeltery.plans.loads import split_into_loads
from smeltery.plans.upkeep.time_travel import (
    AFTER_NEW_YEAR,
    HALF_MONTH_ENDS,
    LOAD_TIMES,
    replay_loads,
)
from smeltery.session import temporary_settings
from smeltery.sources.raw import read_raw

# spark.sql.runSQLOnFiles is session-wide, so one thread must not restore it while another is analyzing a query.
_ANALYSIS_LOCK = threading.Lock()

CHANNEL_SUMMARY_SQL = """
    WITH channels AS (
        SELECT channel, count(*) AS row_count, count(DISTINCT customer_id) AS customers
        FROM bronze_order_items
        GROUP BY channel
    )
    SELECT * FROM channels ORDER BY row_count DESC, channel
"""
EMAILS_BY_REGION_SQL = """
    SELECT region, count(*) AS row_count, count(DISTINCT email) AS emails, min(email) AS least_email
    FROM bronze_customers
    GROUP BY region
"""
SALES_BY_DAY_SQL = """
    SELECT order_date, count(*) AS line_items, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
    FROM silver_order_items
    GROUP BY order_date
"""

# Example user-defined SQL policies and sample readers to exercise them.
REGION_FILTER = "array_contains(reader_groups, 'admins') OR region != 'Northmere'"
CHANNEL_FILTER = "array_contains(reader_groups, 'admins') OR channel != 'app'"
EMAIL_MASK = """
    CASE WHEN array_contains(reader_groups, 'support') THEN email
         WHEN contains(email, '@') THEN '***@' || substring_index(email, '@', -1)
         ELSE '***' END
"""
READERS = {"admin": ["admins"], "agent": ["support"], "analyst": []}


def register_views(
    env: Environment, groups: Collection[str], policies: Policies = POLICIES
) -> list[str]:
    """Register a temporary view of each table's current version, with policies applied for ``groups``.

    Intended for ``spark.table`` and ``spark.sql`` in single-user sessions such as notebooks. Returns the view names.
    """
    tables = env.tables()
    for table in tables:
        read_as(table, groups, policies).createOrReplaceTempView(table.name)
    return [table.name for table in tables]


def query_as(
    env: Environment,
    statement: str,
    groups: Collection[str],
    policies: Policies = POLICIES,
    as_of: Mapping[str, int | datetime] | None = None,
) -> DataFrame:
    """Run a SELECT as a member of ``groups``, applying access policies to every table.

    Tables are exposed as common table expressions rather than views, so no state is left in the session
    and rows cannot leak between readers with different groups. Statements that query files directly
    are rejected.

    :param as_of: mapping of table name to an earlier version number or timestamp to read.
    """
    as_of = as_of or {}
    tables = {table.name: table for table in (*env.tables(), *map(env.table, as_of))}
    table_dfs = {
        name: read_as(table, groups, policies, as_of.get(name))
        for name, table in tables.items()
    }
    if not table_dfs:
        raise LookupError(f"there are no tables under {env.root}")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in table_dfs)
    escaped_sql = (
        statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    with _ANALYSIS_LOCK, temporary_settings(
        env.spark, {"spark.sql.runSQLOnFiles": "false"}
    ):
        return env.spark.sql(f"WITH {ctes} ({escaped_sql}\n)", **table_dfs)


def create_table_as(
    env: Environment, name: str, statement: str, groups: Collection[str], **options
) -> DataFrame:
    """Create or replace a table with the result of :func:`query_as`, and return the stored rows."""
    return env.table(name).store(query_as(env, statement, groups, **options))


def analyst_channel_summary(
    spark: SparkSession, data_dir: str, groups: Collection[str] = ()
) -> DataFrame:
    """Build a channel summary table from Bronze with SQL, applying the reader's row filters and masks first."""
    env = Environment.scratch(spark)
    env.table(BRONZE_LINES).append(read_raw(spark, data_dir, "raw_order_items"))
    return create_table_as(env, "gold_channel_summary", CHANNEL_SUMMARY_SQL, groups)


def user_sql_policies(
    spark: SparkSession,
    data_dir: str,
    region_filter: str = REGION_FILTER,
    email_mask: str = EMAIL_MASK,
    statement: str = EMAILS_BY_REGION_SQL,
    readers: Mapping[str, Collection[str]] = READERS,
) -> DataFrame:
    """Query the customers table as each reader, applying a user-defined SQL row filter and column mask."""
    env = Environment.scratch(spark)
    customers = env.table("bronze_customers")
    customers.replace(read_raw(spark, data_dir, "raw_customers"))
    attach_policy(customers, "region", "filter", region_filter)
    attach_policy(customers, "email", "mask", email_mask)
    dfs = (
        query_as(env, statement, readers[name]).select(
            lit(name).alias("reader_name"), "*"
        )
        for name in readers
    )
    return reduce(DataFrame.union, dfs)


def sql_on_past_versions(
    spark: SparkSession,
    data_dir: str,
    groups: Collection[str] = (),
    version_no: int = 3,
    timestamp: datetime = AFTER_NEW_YEAR,
) -> DataFrame:
    """Return a reader's daily sales as of a version, a timestamp and now, all under the current channel filter."""
    env = Environment.scratch(spark)
    loads = split_into_loads(
        read_raw(spark, data_dir, "raw_order_items"), HALF_MONTH_ENDS
    )
    fact = replay_loads(loads, LOAD_TIMES, env.table(FACT_TABLE))
    attach_policy(fact, "channel", "filter", CHANNEL_FILTER)

    def query(label: str, as_of: int | datetime | None) -> DataFrame:
        version = fact.version_as_of(as_of).number
        sales = query_as(env, SALES_BY_DAY_SQL, groups, as_of={fact.name: version})
        metrics = sales.drop("order_date").columns
        return sales.select(
            lit(label).alias("read_name"),
            "order_date",
            lit(version).alias("version_no"),
            *metrics,
        )

    return (
        query("version", version_no)
        .union(query("timestamp", timestamp))
        .union(query("current", None))
    )
