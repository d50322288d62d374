"""Product recommendations based on customer category affinity and product popularity.

The top-k results are exact without scoring customers against the full catalog: if a customer has purchased n
products in a sales ranking, the top k unpurchased products are always within its first n + k.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    every,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from smeltery.operators.dedup import top_n_per_key
from smeltery.operators.joins import lookup
from smeltery.operators.windows import SlicedWindow
from smeltery.plans.silver.layer import open_silver
from smeltery.session import run_concurrently
from smeltery.sizing import compute_with_small_partitions, get_shuffle_partitions
from smeltery.sources.scratch import materialize

# Pseudo-count of purchases added to each customer, distributed according to the global category mix.
SMOOTHING = 10
# Key of the shop-wide ranking, which is built alongside the per-category rankings.
GLOBAL_RANKING = "shop"
PLACES_PER_ROW = 10_000


def recommend(lines: DataFrame, products: DataFrame, per_customer: int) -> DataFrame:
    """Recommend up to ``per_customer`` unpurchased catalog products to each customer with a catalog purchase.

    ``score`` is the probability that a purchase by the customer falls in the product's category, multiplied
    by the product's share of that category's orders.
    """
    catalog = products.selectExpr(
        "product_id", "concat_ws(':', 'category', category_code) AS category"
    )
    sales = materialize(
        lookup(lines, catalog, "product_id").filter("category IS NOT NULL")
    )
    purchases = sales.filter("customer_id IS NOT NULL").select(
        "customer_id", "product_id", "category"
    )
    distinct_purchases, rankings = run_concurrently(
        lines.sparkSession,
        lambda: materialize(purchases.distinct()),
        lambda: _rank_products(sales),
    )

    candidates = lookup(
        _candidate_ranks(distinct_purchases, per_customer), rankings, "chart", "place"
    ).filter("product_id IS NOT NULL")
    affinity = when(
        col("chart") != GLOBAL_RANKING, expr("bought * chart_share")
    ).otherwise(0)
    score = (affinity + SMOOTHING * col("shop_share")) / (col("all_bought") + SMOOTHING)
    # Union in past purchases with a null score, so one aggregation deduplicates candidates and flags purchased ones.
    combined = candidates.select(
        "customer_id", "product_id", score.alias("score")
    ).unionByName(distinct_purchases, allowMissingColumns=True)
    deduplicated = combined.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score"), every(isnotnull("score")).alias("is_new")
    )
    order_by = [desc("score"), F.hash("product_id"), col("product_id")]
    top_products = top_n_per_key(
        deduplicated.filter("is_new"),
        ["customer_id"],
        order_by,
        per_customer,
        "product_rank",
    )
    return top_products.select("customer_id", "product_rank", "product_id", "score")


def _explode_ranking_scopes() -> Column:
    return explode(array("category", lit(GLOBAL_RANKING)))


def _rank_products(sales: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and share of orders, both within its category and globally."""
    products = materialize(
        sales.groupBy("product_id", "category").agg(
            count_distinct("order_id").alias("orders")
        )
    )
    # Many products tie at low order counts, so a hash breaks the ties and spreads them across window slices.
    sort_key = expr("struct(-orders AS fewer, hash(product_id) AS lot, product_id)")
    entries = products.withColumns(
        {"chart": _explode_ranking_scopes(), "standing": sort_key}
    )
    window = SlicedWindow(
        ["chart"],
        "standing",
        expr("standing.fewer * 256 + shiftright(standing.lot, 24)"),
    )
    ranked = window.with_columns(entries, place=window.running_sum(lit(1)))
    totals = entries.groupBy("chart").agg(F.sum("orders").alias("chart_orders"))
    shop_share = col("orders") / products.agg(F.sum("orders")).scalar()
    return lookup(ranked, totals, "chart").select(
        "chart",
        "place",
        "product_id",
        expr("orders / chart_orders AS chart_share"),
        shop_share.alias("shop_share"),
    )


def _candidate_ranks(purchases: DataFrame, per_customer: int) -> DataFrame:
    """Generate the top ranks of each ranking a customer has purchased from, spreading heavy buyers across tasks."""
    purchase_counts = (
        purchases.withColumn("chart", _explode_ranking_scopes())
        .groupBy("customer_id", "chart")
        .agg(count("*").alias("bought"))
    )
    max_rank = col("bought") + per_customer
    return (
        purchase_counts.withColumn(
            "all_bought", F.max("bought").over(Window.partitionBy("customer_id"))
        )
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(PLACES_PER_ROW))))
        .repartition(
            get_shuffle_partitions(purchases.sparkSession), "customer_id", "first"
        )
        .withColumn(
            "place",
            explode(
                sequence("first", least(col("first") + PLACES_PER_ROW - 1, max_rank))
            ),
        )
    )


def recommend_products(
    spark: SparkSession, data_dir: str, per_customer: int = 5
) -> DataFrame:
    """Return the top recommendations for each customer, excluding products they have already purchased."""
    silver = open_silver(spark, data_dir)
    lines = silver.lines("order_id", "customer_id", "product_id")
    products = silver.assortment().products
    return compute_with_small_partitions(
        silver.line_scan(), lambda: recommend(lines, products, per_customer)
    )
