"""Simple data repairs that recover revenue dropped or left unattributed by strict cleaning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from smeltery.functions.number_words import parse_number_words
from smeltery.functions.text import alphanumeric_code
from smeltery.functions.totals import sum_counts, sum_money
from smeltery.operators.dedup import top_n_per_key
from smeltery.operators.joins import lookup, matching, anti_join
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.lines import clean_lines


def with_spelled_quantities(raw_df: DataFrame) -> DataFrame:
    """Return the raw or quarantined rows with a spelled-out quantity, converting it to digits."""
    return raw_df.withColumn(
        "quantity", parse_number_words("quantity").cast("string")
    ).filter("quantity IS NOT NULL")


def recover_spelled_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected order lines that pass validation once a quantity such as ``'Two'`` is parsed as 2."""
    return clean_lines(
        with_spelled_quantities(open_silver(spark, data_dir).raw("order_items"))
    )


def brand_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product brand codes that match a brand only after stripping symbols, and their unattributed revenue.

    Symbols are stripped from the codes in the brand export but not from those in the product export.
    """
    silver = open_silver(spark, data_dir)
    products, brands, _ = silver.assortment()
    unmatched_products = anti_join(products, brands, "brand_code")
    normalized = unmatched_products.withColumn(
        "repaired_code", alphanumeric_code("brand_code")
    )
    repairable = normalized.join(
        brands.selectExpr("brand_code AS repaired_code", "brand_name"), "repaired_code"
    )
    by_product = silver.lines("product_id", "line_total").groupBy("product_id")
    sales = by_product.agg(count("*").alias("lines"), F.sum("line_total").alias("sold"))
    by_code = lookup(repairable, sales, "product_id").groupBy(
        "brand_code", "repaired_code", "brand_name"
    )
    return by_code.agg(
        count("*").alias("products"),
        sum_counts("lines").alias("line_items"),
        sum_money("sold").alias("revenue"),
    )


def category_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unknown category code in the brand export to the most common valid category of those brands' products.

    ``agreement`` is the share of those products that are in the proposed category.
    """
    products, brands, categories = open_silver(spark, data_dir).assortment()
    unmatched_brands = anti_join(brands, categories, "category_code").selectExpr(
        "brand_code", "category_code AS alias_code"
    )
    categorized_products = lookup(
        matching(products, categories, "category_code"), unmatched_brands, "brand_code"
    )
    counts = (
        categorized_products.filter("alias_code IS NOT NULL")
        .groupBy("alias_code", "category_code")
        .count()
    )
    shares = counts.withColumn(
        "agreement",
        col("count") / F.sum("count").over(Window.partitionBy("alias_code")),
    )
    best_matches = top_n_per_key(
        shares, ["alias_code"], [desc("count"), asc("category_code")], 1, "place"
    )
    return best_matches.selectExpr(
        "alias_code", "category_code", "count AS products", "agreement"
    )
