"""Restate historical revenue when a new product export reassigns products to other brands or categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from smeltery.environment import FACT_TABLE, GOLD_TABLE, Environment
from smeltery.functions.totals import sum_counts, sum_money
from smeltery.plans.gold.daily_revenue import GOLD_KEY, rebuild_gold, store_gold_inputs
from smeltery.plans.loads import split_off_last_day
from smeltery.plans.silver.assortment import Assortment
from smeltery.plans.silver.dimensions import conform_product_codes
from smeltery.plans.silver.fact import restate_lookups
from smeltery.plans.silver.layer import open_silver
from smeltery.session import run_concurrently
from smeltery.sources.raw import read_raw


def restate_revenue(
    env: Environment, assortment: Assortment, new_products: DataFrame
) -> DataFrame:
    """Write the new conformed products, restate the fact and Gold tables, and return the changed Gold groups.

    :param assortment: the dimensions used to enrich the existing fact rows.
    """
    gold = env.table(GOLD_TABLE)
    before = gold.read()
    updated_assortment = assortment._replace(
        products=env.table("silver_products").store(new_products)
    )
    restate_lookups(
        env.table(FACT_TABLE), updated_assortment, previous=assortment, built_from={}
    )
    return diff_gold_groups(before, gold.read(rebuild_gold(env)))


def diff_gold_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return groups whose revenue or line count differs between two Gold snapshots. Missing groups count as 0."""
    combined = before.selectExpr(
        *GOLD_KEY, "revenue AS revenue_before", "line_items AS lines_before"
    ).unionByName(
        after.selectExpr(
            *GOLD_KEY, "revenue AS revenue_after", "line_items AS lines_after"
        ),
        allowMissingColumns=True,
    )
    totals = combined.groupBy(*GOLD_KEY).agg(
        *(sum_money(name).alias(name) for name in ("revenue_before", "revenue_after")),
        *(sum_counts(name).alias(name) for name in ("lines_before", "lines_after")),
    )
    return totals.filter(
        expr("revenue_before != revenue_after OR lines_before != lines_after")
    )


def gold_restate_after_product_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold groups that change when the latest product snapshot replaces the product export."""
    silver = open_silver(spark, data_dir)
    assortment = silver.assortment()
    env = store_gold_inputs(silver, silver.raw("order_items"))
    run_concurrently(
        spark,
        lambda: rebuild_gold(env),
        lambda: env.table("silver_products").replace(assortment.products),
    )
    _, latest_snapshot = split_off_last_day(
        read_raw(spark, data_dir, "product_snapshots"), "snapshot_date"
    )
    return restate_revenue(env, assortment, conform_product_codes(latest_snapshot))
