"""Row-level data quality rules for the shop's datasets."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_sort, concat_ws, expr, lit, when

from smeltery.environment import Environment
from smeltery.operators.expectations import (
    MAX_DROP_RATE,
    Rule,
    evaluate_rules,
    write_with_expectations,
)
from smeltery.plans.silver.layer import Silver, open_silver
from smeltery.plans.silver.lines import LINE_KEY, clean_lines
from smeltery.session import run_concurrently
from smeltery.sources.table import Table

NUMERIC_RANGE_RULES = (
    Rule("positive_quantity", "quantity > 0", "drop"),
    Rule("valid_discount", "discount_pct BETWEEN 0 AND 1", "drop"),
)
LINE_RULES = (
    *NUMERIC_RANGE_RULES,
    Rule("has_customer", "customer_id IS NOT NULL"),
    Rule("has_date", "order_date IS NOT NULL"),
    Rule("known_channel", "channel IN ('app', 'web')"),
    Rule("has_landing_date", "landing_date IS NOT NULL", "fail"),
)
DATE_RULES = (
    Rule("valid_week_of_year", "week_of_year BETWEEN 1 AND 53", "drop"),
    Rule("valid_quarter", "quarter BETWEEN 1 AND 4", "drop"),
)
PRODUCT_RULES = (
    Rule("positive_weight", "weight_grams > 0", "drop"),
    Rule("positive_length", "length_cm > 0", "drop"),
    Rule("valid_rating_count", "rating_count >= 0", "drop"),
)


def expect_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned order lines, then write and return the retained rows with their warnings."""
    lines = clean_lines(open_silver(spark, data_dir).raw("order_items"))
    table = Environment.scratch(spark).table("silver_checked_order_items")
    columns = [*LINE_KEY, "landing_date", "line_total", "warnings"]
    return table.read(
        write_with_expectations(
            table, lines, LINE_RULES, columns, max_drop_rate=Fraction(1)
        )
    )


def violation_rates(
    spark: SparkSession, data_dir: str, max_drop_rate: Fraction = MAX_DROP_RATE
) -> DataFrame:
    """Return each drop rule's violation rate and whether it is enforced or downgraded to a warning."""
    datasets = _datasets_with_rules(open_silver(spark, data_dir)).values()
    return reduce(
        DataFrame.union,
        (evaluate_rules(df, rules, max_drop_rate) for df, rules in datasets),
    )


def guarded_silver_write(
    spark: SparkSession, data_dir: str, max_drop_rate: Fraction = MAX_DROP_RATE
) -> DataFrame:
    """Write three Silver tables, downgrading drop rules to warnings when they exceed ``max_drop_rate``.

    Returns the input and stored row counts, grouped by table and violated rules.
    """
    env = Environment.scratch(spark)

    def write_and_count(name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        table = env.table(f"silver_{name.removeprefix('silver_')}")
        write_with_expectations(table, df, rules, df.columns, max_drop_rate)
        return _count_input_and_stored_rows(table, df, rules).select(
            lit(name).alias("table_name"), "*"
        )

    datasets = _datasets_with_rules(open_silver(spark, data_dir))
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(write_and_count, name, *datasets[name]) for name in datasets),
        ),
    )


def _datasets_with_rules(silver: Silver) -> dict[str, tuple[DataFrame, Sequence[Rule]]]:
    return {
        "silver_dates": (silver.dimension("dates"), DATE_RULES),
        "silver_products": (silver.dimension("products"), PRODUCT_RULES),
        "clean_order_items": (
            clean_lines(silver.raw("order_items")),
            NUMERIC_RANGE_RULES,
        ),
    }


def _count_input_and_stored_rows(
    table: Table, input_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    violations = concat_ws(
        ",", array_sort(array(*(when(rule.broken, rule.name) for rule in rules)))
    )
    combined = input_df.select(violations, lit(False)).union(
        table.read().select(violations, lit(True))
    )
    by_rules = combined.toDF("broken_rules", "stored").groupBy("broken_rules")
    return by_rules.agg(
        expr("count_if(NOT stored) AS offered_rows"),
        expr("count_if(stored) AS stored_rows"),
    )
