"""Daily revenue forecast per category, based on weekly seasonality and the overall growth trend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    percentile,
    sequence,
    tanh,
    weekday,
)

from smeltery.functions.totals import money_or_zero
from smeltery.plans.reports.revenue import daily_category_revenue
from smeltery.sources.scratch import materialize

FORECAST_START = date(2026, 1, 11)
# Decay half-lives, in weeks, for the short-term and long-term level estimates.
SHORT_HALF_LIFE = 2
LONG_HALF_LIFE = 8
# Lags, in weeks, over which growth is measured.
GROWTH_LAGS = (1, 2, 3, 4, 6, 8, 13)
# Number of observed slopes at which the growth estimate is shrunk by half.
SHRINKAGE_SLOPES = 50


def forecast_daily_revenue(
    daily_revenue: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Return actual and forecast revenue per category for ``days`` days from ``start_date``, fitted on prior days only.

    The forecast averages two estimates per weekday, both over the full history with exponentially decaying weights.
    A mean with a short half-life reacts quickly to level shifts. A median with a long half-life,
    adjusted for the overall growth trend, is robust to sales spikes and outlier orders.
    """
    date_range = sequence("since", lit(start_date + timedelta(days=days - 1)))
    past_revenue = daily_revenue.filter(col("order_date") < start_date)
    categories = past_revenue.groupBy("category_name").agg(
        F.min("order_date").alias("since")
    )
    gap_filled = (
        categories.withColumn("order_date", explode(date_range))
        .join(daily_revenue, ["category_name", "order_date"], "left")
        .withColumns(
            {
                "revenue": money_or_zero("revenue"),
                "weekday": weekday("order_date"),
                "week": floor(datediff("order_date", lit(start_date)) / 7),
            }
        )
    )
    history = gap_filled.filter("week < 0").withColumn(
        "revenue", col("revenue").cast("double")
    )
    # Damp the trend so that it stays bounded for any length of history.
    damping_weeks = 2 * LONG_HALF_LIFE
    trend = exp(
        _weekly_growth(history) * damping_weeks * tanh(col("week") / damping_weeks)
    )
    short_term_weight = _decay_weight(SHORT_HALF_LIFE)
    weekday_levels = history.groupBy("category_name", "weekday").agg(
        (F.sum(short_term_weight * col("revenue")) / F.sum(short_term_weight)).alias(
            "recent"
        ),
        _decay_weighted_median(col("revenue") / trend).alias("typical"),
    )
    forecast = (col("recent") + col("typical") * trend) / 2
    return (
        gap_filled.filter("week >= 0")
        .join(weekday_levels, ["category_name", "weekday"], "left")
        .select(
            "category_name",
            "order_date",
            col("revenue").alias("actual_revenue"),
            greatest(forecast, lit(0.0)).alias("forecast_revenue"),
        )
    )


def _weekly_growth(history: DataFrame) -> float:
    """Estimate growth as the median weekly change in log revenue for the same weekday, across all categories."""
    weekday_window = Window.partitionBy("category_name", "weekday").orderBy("week")
    log_revenue = log("revenue")
    slopes = array(
        *(
            (log_revenue - F.lag(log_revenue, lag).over(weekday_window)) / lag
            for lag in GROWTH_LAGS
        )
    )
    slopes_df = history.select("week", slopes.alias("slopes")).select(
        "week", explode("slopes").alias("slope")
    )
    median, count = slopes_df.agg(
        _decay_weighted_median(col("slope")), F.count("slope")
    ).first()
    return (median or 0.0) * count / (count + SHRINKAGE_SLOPES)


def _decay_weight(half_life: int) -> Column:
    return F.pow(2, col("week") / half_life)


def _decay_weighted_median(value: Column) -> Column:
    return percentile(value, 0.5, ceil(1e9 * _decay_weight(LONG_HALF_LIFE)) + 1)


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FORECAST_START,
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily revenue per category, for two weeks by default."""
    daily_revenue = daily_category_revenue(spark, data_dir).filter(
        "category_name IS NOT NULL"
    )
    return forecast_daily_revenue(materialize(daily_revenue), start_date, days)
