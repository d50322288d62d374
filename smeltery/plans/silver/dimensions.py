"""Conformed dimensions: normalized codes, typed values and exactly one row per key."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, upper

from smeltery.environment import Environment
from smeltery.functions.dates import day_first_date
from smeltery.functions.numbers import (
    decimal_comma_number,
    measure_without_unit,
    whole_number,
)
from smeltery.functions.text import alphanumeric_code, folded
from smeltery.operators.dedup import keep_least
from smeltery.sources.raw import read_raw

log = logging.getLogger(__name__)

PRODUCT_SIZES = ("length_cm", "width_cm", "height_cm")


def conform_brands(raw: DataFrame) -> DataFrame:
    """Normalize and deduplicate brands by code. Symbols in a code are typos, so they are stripped."""
    column_exprs = {
        "brand_code": alphanumeric_code("brand_code"),
        "brand_name": trim("brand_name"),
        "category_code": folded("category_code"),
    }
    return _deduplicate_by_key(raw, column_exprs)


def conform_categories(raw: DataFrame) -> DataFrame:
    """Normalize and deduplicate categories by code, so that joins cannot duplicate order lines."""
    return _deduplicate_by_key(
        raw,
        {
            "category_code": folded("category_code"),
            "category_name": trim("category_name"),
        },
    )


def conform_dates(raw: DataFrame) -> DataFrame:
    """Return one typed row per valid date, preferring rows whose weekday and quarter match the date."""
    typed = raw.select(
        day_first_date("date").alias("order_date"),
        whole_number("year").alias("year"),
        upper(trim("day_name")).alias("day_name"),
        whole_number("quarter").alias("quarter"),
        whole_number("week_of_year").alias("week_of_year"),
    ).filter("order_date IS NOT NULL")
    is_consistent = "day_name <=> upper(date_format(order_date, 'EEEE')) AND quarter <=> quarter(order_date)"
    flagged = typed.withColumn("contradicts", ~F.expr(is_consistent))
    sort_columns = ["contradicts", "week_of_year", "day_name", "quarter", "year"]
    return keep_least(flagged, ["order_date"], sort_columns).drop("contradicts")


def conform_product_codes(raw: DataFrame) -> DataFrame:
    """Return one row per product ID with only its brand and category codes, matching :func:`conform_products`."""
    code_exprs = _product_codes()
    return _deduplicate_by_key(raw.select(*code_exprs), code_exprs)


def conform_products(raw: DataFrame) -> DataFrame:
    """Return one typed row per product ID. Unparseable numeric values become null and the row is kept."""
    numeric_exprs = {
        "weight_grams": measure_without_unit("weight_grams"),
        **{size: decimal_comma_number(size) for size in PRODUCT_SIZES},
        "rating_count": whole_number("rating_count"),
    }
    return _deduplicate_by_key(raw, _product_codes() | numeric_exprs)


def conform_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by ID without changing any values. Rows with a null ID are dropped."""
    return keep_least(
        raw.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        ["full_name", "email", "phone", "region"],
    )


def warn_of_invalid_weeks(raw_dates: DataFrame) -> int:
    """Count rows with a week number outside 1 to 53 and log a warning if there are any.

    The rows are not dropped: every row of an export can be affected, and the dates are still needed.
    """
    invalid_count = raw_dates.filter(
        ~whole_number("week_of_year").between(1, 53)
    ).count()
    if invalid_count:
        log.warning(
            "%d calendar rows have a week outside 1 to 53; they are kept", invalid_count
        )
    return invalid_count


def _product_codes() -> dict[str, Column]:
    return {
        "product_id": col("product_id"),
        **{code: folded(code) for code in ("brand_code", "category_code")},
    }


def _deduplicate_by_key(
    raw: DataFrame, column_exprs: Mapping[str, Column]
) -> DataFrame:
    """Apply ``column_exprs`` and deduplicate on the first, with the rest as tie-breakers. Other columns pass through."""
    key, *_ = column_exprs
    passthrough = (name for name in raw.columns if name not in column_exprs)
    return keep_least(
        raw.select(
            *(expr.alias(name) for name, expr in column_exprs.items()), *passthrough
        ),
        [key],
    )


# The raw-to-Silver transform for each export. Customers pass through unchanged, including duplicates.
CONFORMERS = {
    "brands": conform_brands,
    "categories": conform_categories,
    "dates": conform_dates,
    "products": conform_products,
    "customers": lambda raw: raw,
}


def silver_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per brand, with its code lowercased and stripped of symbols."""
    brands = conform_brands(read_raw(spark, data_dir, "raw_brands"))
    return Environment.scratch(spark).table("silver_brands").store(brands)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per category code, ignoring case and surrounding whitespace."""
    categories = conform_categories(read_raw(spark, data_dir, "raw_categories"))
    return Environment.scratch(spark).table("silver_categories").store(categories)


def silver_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one typed row per calendar date. Invalid week numbers trigger a warning but are kept."""
    raw = read_raw(spark, data_dir, "raw_dates")
    warn_of_invalid_weeks(raw)
    return Environment.scratch(spark).table("silver_dates").store(conform_dates(raw))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per product, with units and decimal commas parsed and codes lowercased."""
    products = conform_products(read_raw(spark, data_dir, "raw_products"))
    return Environment.scratch(spark).table("silver_products").store(products)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated customer export, the base snapshot that changes are applied to."""
    return conform_customers(read_raw(spark, data_dir, "raw_customers"))
