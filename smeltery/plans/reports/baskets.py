"""Market basket analysis: order value, weight and volume, and product co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from smeltery.operators.baskets import frequent_pairs
from smeltery.operators.joins import lookup
from smeltery.plans.silver.layer import open_silver
from smeltery.sources.scratch import materialize


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line count, distinct product count, total value, and shipped weight and volume.

    Weight and volume exclude returns and missing measurements; ``unweighed_lines`` counts shipped lines with no weight.
    """
    silver = open_silver(spark, data_dir)
    measurements = silver.dimension("products").selectExpr(
        "product_id",
        "IF(weight_grams > 0, weight_grams, NULL) AS unit_weight",
        "IF(length_cm > 0 AND width_cm > 0 AND height_cm > 0, length_cm * width_cm * height_cm, NULL) AS unit_volume",
    )
    lines = lookup(
        silver.lines("order_id", "product_id", "quantity", "line_total"),
        measurements,
        "product_id",
    )
    by_order = lines.withColumn(
        "shipped", expr("IF(quantity > 0, quantity, NULL)")
    ).groupBy("order_id")
    return by_order.agg(
        expr("count(*) AS line_items"),
        expr("count(DISTINCT product_id) AS products"),
        expr("sum(line_total) AS order_total"),
        expr("sum(shipped * unit_weight) AS weight_grams"),
        expr("sum(shipped * unit_volume) AS volume_cm3"),
        expr(
            "count_if(shipped IS NOT NULL AND unit_weight IS NULL) AS unweighed_lines"
        ),
    )


def product_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    line_items = lines.filter("product_id IS NOT NULL").selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    basket_items = materialize(line_items.distinct())
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "orders_both"
    )
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    return pairs.withColumn(
        "lift",
        expr("double(orders_both)")
        * total_orders
        / expr("double(orders_a) * orders_b"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs frequently bought together, with their lift. Orders of any size are included."""
    return product_pairs(
        open_silver(spark, data_dir).lines("order_id", "product_id"), min_orders
    )
