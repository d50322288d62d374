"""Product history derived from periodic full snapshots that carry no change metadata."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, struct

from smeltery.environment import Environment
from smeltery.functions.text import folded
from smeltery.operators.changes import (
    merge_scd2_snapshot,
    diff_snapshots,
    build_scd2_from_changes,
)
from smeltery.operators.dedup import keep_least
from smeltery.operators.joins import lookup
from smeltery.plans.loads import last_day
from smeltery.plans.silver.layer import open_silver
from smeltery.sources.raw import read_raw
from smeltery.sources.table import Table
from smeltery.sources.versions import Version


def product_changes(raw_snapshots: DataFrame, include_first: bool = True) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots, comparing values as raw strings.

    :param include_first: also return the products in the first snapshot, as inserts.
    """
    valid_df = raw_snapshots.filter("product_id IS NOT NULL")
    snapshots = keep_least(valid_df, ["product_id", "snapshot_date"])
    changes = diff_snapshots(snapshots, "product_id", "snapshot_date", dates=valid_df)
    if include_first:
        return changes
    return changes.filter(
        col("snapshot_date") > valid_df.agg(F.min("snapshot_date")).scalar()
    )


def product_history(snapshots: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 product history from all snapshots."""
    return build_scd2_from_changes(
        product_changes(snapshots), "product_id", "snapshot_date"
    )


def apply_export_to_history(
    history: Table, raw_snapshot: DataFrame, day: date
) -> Version:
    """Merge one day's snapshot into a stored :func:`product_history` table."""
    snapshot = keep_least(
        raw_snapshot.drop("snapshot_date").filter("product_id IS NOT NULL"),
        ["product_id"],
    )
    # Treat an empty snapshot as a failed export rather than a deletion of every product.
    return (
        history.latest()
        if snapshot.isEmpty()
        else merge_scd2_snapshot(history, snapshot, "product_id", day)
    )


def cdc_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each product snapshot relative to the previous one."""
    return product_changes(
        read_raw(spark, data_dir, "product_snapshots"), include_first=False
    )


def scd2_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 product history built from all snapshots."""
    history = product_history(read_raw(spark, data_dir, "product_snapshots"))
    return Environment.scratch(spark).table("silver_product_history").store(history)


def scd2_add_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history after incrementally merging the latest snapshot, as a nightly job would."""
    snapshots = read_raw(spark, data_dir, "product_snapshots")
    day = last_day(snapshots, "snapshot_date") or date.today()
    history = Environment.scratch(spark).table("silver_product_history")
    history.replace(product_history(snapshots.filter(col("snapshot_date") < day)))
    return history.read(
        apply_export_to_history(
            history, snapshots.filter(col("snapshot_date") == day), day
        )
    )


def revenue_by_category_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by each product's category as of the order date.

    Unlike Gold, these totals do not change when a product is later recategorized. The earlier ``raw_products``
    export applies until the first snapshot. ``listed`` is false for products with no valid version on that date.
    """
    silver = open_silver(spark, data_dir)
    snapshots = read_raw(spark, data_dir, "product_snapshots")
    first_snapshot_date = (
        snapshots.filter("product_id IS NOT NULL")
        .agg(F.min("snapshot_date"))
        .first()[0]
    )
    initial_versions = silver.assortment().products.withColumn(
        "end_at", lit(first_snapshot_date).cast("date")
    )
    snapshot_versions = product_history(snapshots).withColumn(
        "category_code", folded("category_code")
    )
    all_versions = snapshot_versions.select(
        "product_id", "start_at", "end_at", "category_code"
    ).unionByName(
        initial_versions.select("product_id", "end_at", "category_code"),
        allowMissingColumns=True,
    )
    period = struct("start_at", "end_at", "category_code")
    # Each product has at most one period per snapshot, so its history is safe to collect into a single row.
    histories = all_versions.groupBy("product_id").agg(
        collect_list(period).alias("periods")
    )
    lines = silver.lines("product_id", "order_date", "line_total").filter(
        "order_date IS NOT NULL"
    )
    period_at_sale = expr(
        "get(filter(periods, p -> (p.start_at <= order_date AND order_date < p.end_at) IS NOT FALSE), 0)"
    )
    lines_with_period = lookup(lines, histories, "product_id").withColumn(
        "period", period_at_sale
    )
    categorized_lines = lines_with_period.selectExpr(
        "trunc(order_date, 'month') AS order_month",
        "period IS NOT NULL AS listed",
        "period.category_code",
        "line_total",
    )
    enriched_lines = lookup(
        categorized_lines, silver.dimension("categories"), "category_code"
    )
    return enriched_lines.groupBy("order_month", "listed", "category_name").agg(
        F.sum("line_total").alias("revenue"), count("*").alias("line_items")
    )
