"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, exp, lit

from smeltery.operators.regression import fit_linear
from smeltery.plans.reports.customers import purchases
from smeltery.plans.silver.layer import open_silver
from smeltery.sources.scratch import materialize, materialize_measured

SCORING_DAY = date(2026, 1, 4)
HORIZON = timedelta(weeks=4)
FEATURES = {
    "frequency": "ln(past_orders)",
    "fading_frequency": "ln(0.01 + fading_orders)",
    "absence": "ln(7 + days_since_last)",
}


def build_buyer_features(
    orders: DataFrame, as_of_date: date, horizon: timedelta
) -> DataFrame:
    """Build features for buyers before ``as_of_date``, labeled by whether they ``bought_again`` within the horizon."""
    orders_with_age = orders.withColumn("age", datediff(lit(as_of_date), "order_date"))
    buyers = (
        orders_with_age.filter(col("age") > -horizon.days)
        .groupBy("customer_id")
        .agg(
            F.expr("count(DISTINCT IF(age > 0, order_id, NULL)) AS past_orders"),
            F.expr(f"sum(IF(age > 0, exp(-age / {horizon.days}), 0)) AS fading_orders"),
            F.expr("min(IF(age > 0, age, NULL)) AS days_since_last"),
            F.expr("any(age <= 0) AS bought_again"),
        )
    )
    return buyers.filter("past_orders > 0").withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


def score_buyers(
    lines: DataFrame, as_of_date: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Score existing buyers with a logistic regression that uses only data from before ``as_of_date``.

    The model is trained one horizon earlier, where labels are already known. If the history is too
    short to contain both classes, falls back to a Poisson model with the time-decayed order count as its rate.
    """
    orders = materialize(
        lines.select("customer_id", "order_id", "order_date").distinct()
    )
    train_df, class_counts = materialize_measured(
        build_buyer_features(orders, as_of_date - horizon, horizon).select(
            *FEATURES, F.expr("double(bought_again) AS label")
        ),
        returned=count_if(col("label") == 1),
        stayed_away=count_if(col("label") == 0),
    )
    score = (
        _fit_purchase_probability(train_df)
        if all(class_counts.values())
        else F.expr("1 - exp(-fading_orders)")
    )
    buyers = build_buyer_features(orders, as_of_date, horizon)
    return buyers.select(
        "customer_id", "past_orders", "bought_again", score.alias("score")
    )


def _fit_purchase_probability(train_df: DataFrame) -> Column:
    # With so few features, iteratively reweighted least squares (IRLS) needs fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3)
    log_odds = fit_linear(estimator, train_df, [col(name) for name in FEATURES])
    return 1 / (1 + exp(-log_odds))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of_date: date = SCORING_DAY
) -> DataFrame:
    """Return each existing buyer's probability of ordering within four weeks from ``as_of_date``, and the outcome."""
    return score_buyers(purchases(open_silver(spark, data_dir), "order_id"), as_of_date)
