"""Star schema key checks: uniqueness, referential integrity, join fan-out and header-to-line reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from smeltery.functions.dates import day_first_date
from smeltery.functions.text import alphanumeric_code, folded
from smeltery.functions.totals import sum_counts, sum_money
from smeltery.operators.dedup import find_duplicate_keys
from smeltery.operators.joins import lookup, anti_join
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.orders import current_orders
from smeltery.session import small_frame

# A header may differ from the sum of its lines by this much per line, since each line is rounded.
ROUNDING_TOLERANCE = "0.01"


def duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Count total rows (``copies``) and distinct rows (``variants``) for each duplicated non-null ``business_key``."""
    variants = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = variants.groupBy(key.alias("business_key")).agg(
        F.sum("_copies").alias("copies"), count("*").alias("variants")
    )
    return key_counts.filter("business_key IS NOT NULL AND copies > 1")


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate fact and dimension keys. One variant means exact duplicates; more mean conflicting rows."""
    keys_by_table = {
        "order_items": expr("concat(order_id, ':', item_seq)"),
        "products": col("product_id"),
        "customers": col("customer_id"),
        "dates": col("date"),
        "brands": alphanumeric_code("brand_code"),
        "categories": folded("category_code"),
    }
    silver = open_silver(spark, data_dir)
    duplicate_dfs = (
        duplicate_keys(silver.raw(name).drop("landing_date"), key).selectExpr(
            f"'raw_{name}' AS table_name", "*"
        )
        for name, key in keys_by_table.items()
    )
    return reduce(DataFrame.union, duplicate_dfs)


def join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values with no matching dimension row, per relationship, with referencing row counts."""
    silver = open_silver(spark, data_dir)
    products, brands, categories = silver.assortment()
    line_foreign_keys = {
        "line_product": "product_id",
        "line_customer": "customer_id",
        "line_date": "order_date",
    }
    foreign_keys = _labelled_keys(
        (silver.lines(*line_foreign_keys.values()), line_foreign_keys),
        (
            products,
            {"product_brand": "brand_code", "product_category": "category_code"},
        ),
        (brands, {"brand_category": "category_code"}),
    )
    dimension_keys = _labelled_keys(
        (products, {"line_product": "product_id"}),
        (silver.dimension("customers"), {"line_customer": "customer_id"}),
        (silver.dimension("dates"), {"line_date": "order_date"}),
        (brands, {"product_brand": "brand_code"}),
        (
            categories,
            {"product_category": "category_code", "brand_category": "category_code"},
        ),
    )
    unmatched_keys = anti_join(
        foreign_keys.groupBy("label", "key").count(), dimension_keys, "label", "key"
    )
    return unmatched_keys.toDF("link_name", "missing_key", "row_count")


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and revenue fan-out that joining each raw dimension without deduplication would cause.

    Multiplies duplicate counts by totals per key, so the fan-out join itself is never executed.
    """
    silver = open_silver(spark, data_dir)
    raw_keys = _labelled_keys(
        (silver.raw("products"), {"raw_products": "product_id"}),
        (silver.raw("brands"), {"raw_brands": alphanumeric_code("brand_code")}),
        (silver.raw("categories"), {"raw_categories": folded("category_code")}),
        (silver.raw("dates"), {"raw_dates": day_first_date("date")}),
    )
    join_keys = {
        "raw_products": "product_id",
        "raw_brands": "brand_code",
        "raw_categories": "category_code",
        "raw_dates": "order_date",
    }

    # Aggregate per product and per date. Each grouping set leaves the other column null, which never matches in a join.
    lines = silver.lines("product_id", "order_date", "line_total")
    totals = lines.groupingSets(
        [["product_id"], ["order_date"]], "product_id", "order_date"
    ).agg(count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    enriched = silver.assortment().enrich(totals, ("brand_code", "category_code"))
    keyed_totals = _labelled_keys((enriched, join_keys), keep=["lines", "revenue"])
    fanout = lookup(
        keyed_totals, find_duplicate_keys(raw_keys, ["label", "key"]), "label", "key"
    ).filter("copies > 1")

    all_dimensions = small_frame(spark, [(name,) for name in join_keys], "label string")
    combined = fanout.unionByName(all_dimensions, allowMissingColumns=True)
    return combined.groupBy(col("label").alias("dimension_name")).agg(
        sum_counts("lines").alias("multiplied_lines"),
        sum_counts(expr("lines * (copies - 1)")).alias("extra_rows"),
        sum_money(expr("revenue * (copies - 1)")).alias("extra_revenue"),
    )


def compare_headers_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with no header, no lines, or header and line totals that differ beyond the rounding tolerance."""
    totals = lines.groupBy("order_id").agg(
        F.sum("line_total").alias("lines_amount"), count("*").alias("line_items")
    )
    joined = orders.selectExpr("order_id", "amount AS header_amount").join(
        totals, "order_id", "full"
    )
    finding = (
        when(isnull("header_amount"), "no_header")
        .when(isnull("line_items"), "no_lines")
        .when(
            expr(
                f"abs(header_amount - lines_amount) > {ROUNDING_TOLERANCE} * line_items"
            ),
            "amount_differs",
        )
    )
    findings = joined.select(
        "order_id",
        finding.alias("finding"),
        "header_amount",
        "lines_amount",
        "line_items",
    )
    return findings.filter("finding IS NOT NULL").fillna({"line_items": 0})


def orders_lines_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order header extracts with the loaded lines and return the mismatched orders."""
    silver = open_silver(spark, data_dir)
    return compare_headers_with_lines(
        current_orders(silver.raw("orders")), silver.lines("order_id", "line_total")
    )


def _labelled_keys(
    *sources: tuple[DataFrame, Mapping[str, Column | str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the tables' keys into rows of ``label`` and string ``key``, so one scan and one join cover all keys."""

    def unpivot_keys(df: DataFrame, keys: Mapping[str, Column | str]) -> DataFrame:
        key_cols = {
            label: col(key) if isinstance(key, str) else key
            for label, key in keys.items()
        }
        string_cols = [
            column.cast("string").alias(label) for label, column in key_cols.items()
        ]
        return df.select(*keep, *string_cols).unpivot(
            list(keep), list(keys), "label", "key"
        )

    return reduce(DataFrame.union, (unpivot_keys(*source) for source in sources))
