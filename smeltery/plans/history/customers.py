"""Customer history built from the initial export and the CDC log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from smeltery.environment import Environment
from smeltery.operators.changes import apply_change_log, build_scd2_from_log
from smeltery.operators.dedup import keep_greatest
from smeltery.operators.joins import lookup
from smeltery.operators.merge import merge
from smeltery.operators.windows import MIN_SLICE_ROWS, as_of
from smeltery.plans.silver.dimensions import unique_customers
from smeltery.plans.silver.orders import current_orders
from smeltery.sources.raw import read_raw
from smeltery.sources.table import Table

ATTRIBUTES = ("full_name", "email", "phone", "region", "loyalty_tier")
IS_DELETE = "operation <=> 'DELETE'"


def latest_changes(cdc_log: DataFrame) -> DataFrame:
    """Return each customer's latest change by sequence number, ignoring arrival order and timestamps."""
    return keep_greatest(cdc_log, ["customer_id"], ["change_seq"])


def upsert_updates(
    customers: Table, cdc_log: DataFrame, allow_new_columns: bool = False
) -> DataFrame:
    """Upsert each customer's latest insert or update, and return all customers with their merge ``outcome``."""
    existing = customers.read()
    updates = cdc_log.filter(f"NOT {IS_DELETE}")
    latest_updates = latest_changes(updates).select("customer_id", *ATTRIBUTES)
    merged_version = merge(
        customers, latest_updates, ["customer_id"], allow_new_columns=allow_new_columns
    )
    flagged_ids = existing.selectExpr("customer_id", "true AS stored").union(
        updates.selectExpr("customer_id", "false")
    )
    outcomes = flagged_ids.groupBy("customer_id").agg(
        expr(
            "CASE WHEN every(stored) THEN 'kept' WHEN any(stored) THEN 'updated' ELSE 'inserted' END AS outcome"
        )
    )
    return lookup(customers.read(merged_version), outcomes, "customer_id")


def customer_versions(initial_customers: DataFrame, cdc_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with each version's validity period and the change that closed it."""
    is_delete = expr(IS_DELETE)
    return build_scd2_from_log(
        initial_customers,
        cdc_log,
        "customer_id",
        ATTRIBUTES,
        "change_seq",
        "changed_at",
        is_delete,
    )


def with_customer_as_of(
    raw_orders: DataFrame,
    initial_customers: DataFrame,
    cdc_log: DataFrame,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Enrich current orders with customer contact data as of the order time.

    ``found_in`` gives the source of that data (``log`` or ``export``), or the reason it is missing:
    the customer was already ``deleted`` or is ``unknown``.
    """
    snapshot = initial_customers.withColumn("found_in", lit("export"))
    changes = cdc_log.withColumn("found_in", expr(f"IF({IS_DELETE}, 'deleted', 'log')"))
    # Export rows have no timestamp or sequence number, so they apply from the start and any change supersedes them.
    states = snapshot.unionByName(changes, allowMissingColumns=True).selectExpr(
        "customer_id",
        "changed_at AS order_time",
        "struct(change_seq, found_in, email, region, loyalty_tier) AS state",
    )
    orders = current_orders(raw_orders).select(
        "order_id", "customer_id", "order_time", "amount"
    )
    contact_cols = ("email", "region", "loyalty_tier")
    return as_of(
        orders, states, "customer_id", "order_time", "state", min_slice_rows
    ).selectExpr(
        *orders.columns,
        "coalesce(state.found_in, 'unknown') AS found_in",
        *(
            f"IF(state.found_in = 'deleted', NULL, state.{name}) AS {name}"
            for name in contact_cols
        ),
    )


def cdc_apply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full CDC log, then write and return the current customers."""
    cdc_log = read_raw(spark, data_dir, "customer_updates")
    current = apply_change_log(
        unique_customers(spark, data_dir),
        cdc_log,
        "customer_id",
        "change_seq",
        expr(IS_DELETE),
    )
    df = current.selectExpr("customer_id", *ATTRIBUTES, "change_seq AS last_change_seq")
    return Environment.scratch(spark).table("silver_current_customers").store(df)


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer export and upsert the updates, evolving the schema to add the loyalty column."""
    customers = Environment.scratch(spark).table("silver_current_customers")
    customers.replace(unique_customers(spark, data_dir))
    return upsert_updates(
        customers, read_raw(spark, data_dir, "customer_updates"), allow_new_columns=True
    )


def scd2_from_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 customer history built from the CDC log."""
    versions = customer_versions(
        unique_customers(spark, data_dir), read_raw(spark, data_dir, "customer_updates")
    )
    return (
        Environment.scratch(spark)
        .table("silver_customer_history")
        .store(versions.drop("end_seq", "deleted"))
    )


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's email, region and loyalty tier as of the order time."""
    orders = read_raw(spark, data_dir, "raw_orders")
    cdc_log = read_raw(spark, data_dir, "customer_updates")
    return with_customer_as_of(orders, unique_customers(spark, data_dir), cdc_log)
