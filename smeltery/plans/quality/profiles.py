"""Full-scan profiling of raw string columns, used to design cleaning rules and audit their effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, inline, lit, struct

from smeltery.functions.text import ascii_folded, shape
from smeltery.operators.profiling import value_counts
from smeltery.plans.silver.dimensions import PRODUCT_SIZES
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.lines import (
    ACCEPTED_CONDITION,
    NUMERIC_COLUMNS,
    line_total,
    with_parsed_numbers,
)

# Formats that keep their value when everything but digits, decimal points and minus signs is stripped.
SAFE_MONEY = r"^ *-?\$?(\d+|\d{1,3}(,\d{3})++)(\.\d+)?( USD)? *\z"
SAFE_PERCENT = r"^ *-?\d+(\.\d+)? ?% *\z"
SAFE_PATTERNS = {
    "unit_price": SAFE_MONEY,
    "tax_amount": SAFE_MONEY,
    "discount_pct": SAFE_PERCENT,
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding, cardinality and maximum length for every string column in the large raw tables.

    A gap between ``distinct_values`` and ``distinct_folded`` indicates values that differ only in case or padding.
    """
    silver = open_silver(spark, data_dir)
    tables = {
        f"raw_{name}": silver.raw(name)
        for name in ("order_items", "products", "customers")
    }
    by_normalized_value = value_counts(tables).groupBy(
        "table_name", "column_name", ascii_folded("value").alias("folded")
    )
    value_stats = by_normalized_value.agg(
        expr("sum(row_count) AS rows"),
        expr("sum(IF(value != trim(value), row_count, 0)) AS padded"),
        expr("count(value) AS spellings"),
        expr("max(length(value)) AS longest"),
    )
    return value_stats.groupBy("table_name", "column_name").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(IF(folded IS NULL, rows, 0)) AS null_rows"),
        expr("sum(padded) AS padded_rows"),
        expr("sum(spellings) AS distinct_values"),
        expr("count(folded) AS distinct_folded"),
        expr("max(longest) AS max_length"),
    )


def dirty_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every format in the raw numeric and date columns, however rare, with a row count and an example."""
    silver = open_silver(spark, data_dir)
    tables = {
        "raw_order_items": silver.raw("order_items").select("dt", *NUMERIC_COLUMNS),
        "raw_products": silver.raw("products").select(
            "weight_grams", *PRODUCT_SIZES, "rating_count"
        ),
    }
    by_pattern = (
        value_counts(tables)
        .filter("row_count > 0")
        .groupBy("column_name", shape("value").alias("shape"))
    )
    return by_pattern.agg(
        F.sum("row_count").alias("row_count"), F.min("value").alias("example")
    )


def lossy_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted values such as ``'(8.99)'`` that lenient parsing may have misread, and the affected revenue."""
    accepted = with_parsed_numbers(
        open_silver(spark, data_dir).raw("order_items")
    ).filter(ACCEPTED_CONDITION)
    unsafe_conditions = {
        name: ~col(name).rlike(pattern) for name, pattern in SAFE_PATTERNS.items()
    }
    audit_structs = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_text"),
            col(f"parsed.{name}").cast("decimal(14,6)").alias("parsed_value"),
            is_unsafe.alias("unsafe"),
        )
        for name, is_unsafe in unsafe_conditions.items()
    )
    # This filter uses only raw columns, so Spark pushes it below the parsing step and most rows are never parsed.
    unsafe_rows = accepted.filter(greatest(*unsafe_conditions.values()))
    unsafe_values = unsafe_rows.select(
        inline(array(*audit_structs)), line_total().alias("line_total")
    ).filter("unsafe")
    return unsafe_values.groupBy("column_name", "raw_text", "parsed_value").agg(
        count("*").alias("row_count"), F.sum("line_total").alias("revenue")
    )
