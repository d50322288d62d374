"""Taxi fare prediction using linear regression on distance and duration, with per-zone corrections."""

import math
import sys
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from smeltery.operators.joins import lookup
from smeltery.operators.regression import fit_linear
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize

TRAINING_END = date(2026, 1, 18)
ZONES = ("pickup_zip", "dropoff_zip")
# Spark sorts NaN above infinity, so the last predicate excludes both.
VALID_TRIP_CONDITION = """
    pickup_time IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
    AND greatest(trip_distance, fare_amount) < double('inf')
"""

# A duration gets half weight when it is this many times longer or shorter than expected for its distance.
HALF_WEIGHT_RATIO = 8
# Weighted trip count at which a zone's correction is shrunk by half.
SHRINKAGE_TRIPS = 20


def predict_fares(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a fare model on ``train_df`` and add ``predicted_fare`` to ``trips``, or 0 if there is no training data.

    Outliers, such as fares with a misplaced decimal point, are kept but down-weighted by their deviation from the
    typical fare for the distance. Errors grow with distance, so the regression also down-weights long trips.
    """
    # Adding one mile for the base fare and boarding time makes fare and duration roughly proportional to distance.
    adjusted_miles = 1 + col("trip_distance")
    median_rates = (
        percentile_approx(measure / adjusted_miles, 0.5)
        for measure in (col("fare_amount"), _duration_minutes())
    )
    fare_per_mile, minutes_per_mile = train_df.agg(*median_rates).first()
    if not fare_per_mile:
        return trips.withColumn("predicted_fare", lit(0.0))

    log_residual = log("fare_amount") - log(adjusted_miles) - math.log(fare_per_mile)
    examples = train_df.withColumn("weight", exp(-log_residual * log_residual))
    estimator = LinearRegression(
        labelCol="fare_amount", weightCol="weight", regParam=1e-3, solver="normal"
    )
    reweighted = examples.withColumn(
        "weight", col("weight") / adjusted_miles / adjusted_miles
    )
    baseline = fit_linear(
        estimator,
        reweighted,
        _fare_features((minutes_per_mile or 1.0) * adjusted_miles),
    )
    examples = examples.withColumn("predicted_fare", baseline)
    trips = trips.withColumn("predicted_fare", baseline)
    for zone_col in ZONES:
        corrections = materialize(_fit_zone_corrections(examples, zone_col))
        examples = _apply_zone_corrections(examples, corrections, zone_col)
        trips = _apply_zone_corrections(trips, corrections, zone_col)
    finite_fare = least("predicted_fare", lit(sys.float_info.max))
    return trips.withColumn("predicted_fare", greatest(finite_fare, lit(0.0)))


def _duration_minutes() -> Column:
    """Return the trip duration in minutes, or null if it is not positive."""
    minutes = expr("CAST(dropoff_time - pickup_time AS bigint) / 60")
    return when(minutes > 0, minutes)


def _fare_features(expected_minutes: Column) -> list[Column]:
    """Build distance and duration features. Outlier durations shift weight to a separate base fare and mileage rate."""
    outlier_score = F.pow(
        (log(_duration_minutes()) - log(expected_minutes))
        / math.log(HALF_WEIGHT_RATIO),
        8,
    )
    confidence = zeroifnull(F.pow(0.5, outlier_score))
    miles = col("trip_distance")
    return [
        miles,
        confidence * zeroifnull(_duration_minutes()),
        1 - confidence,
        (1 - confidence) * miles,
    ]


def _fit_zone_corrections(examples: DataFrame, zone_col: str) -> DataFrame:
    """Fit a weighted linear regression of residuals on predictions per zone. A flat fare gives a slope of -1."""
    prediction = col("predicted_fare")
    residual = col("fare_amount") - prediction
    weight = col("weight") / F.pow(1 + col("trip_distance"), 2)

    def weighted_mean(*factors: Column) -> Column:
        return try_divide(F.sum(math.prod(factors, start=weight)), F.sum(weight))

    covariance = weighted_mean(residual, prediction) - weighted_mean(
        residual
    ) * weighted_mean(prediction)
    variance = weighted_mean(prediction, prediction) - weighted_mean(
        prediction
    ) * weighted_mean(prediction)
    return examples.groupBy(zone_col).agg(
        (F.sum("weight") / (F.sum("weight") + SHRINKAGE_TRIPS)).alias("trust"),
        weighted_mean(residual).alias("mean_error"),
        weighted_mean(prediction).alias("mean_prediction"),
        try_divide(covariance, variance + 1).alias("slope"),
    )


def _apply_zone_corrections(
    trips: DataFrame, corrections: DataFrame, zone_col: str
) -> DataFrame:
    expected_residual = expr("mean_error + slope * (predicted_fare - mean_prediction)")
    corrected_fare = col("predicted_fare") + zeroifnull(
        col("trust") * expected_residual
    )
    return (
        lookup(trips, corrections, zone_col)
        .withColumn("predicted_fare", corrected_fare)
        .select(*trips.columns)
    )


def taxi_fare_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on valid trips before ``training_end`` and predict fares for those on or after it."""
    valid_trips = read_raw(spark, data_dir, "taxi_trips").filter(VALID_TRIP_CONDITION)
    is_training = col("pickup_time") < lit(training_end).cast("timestamp_ntz")
    predictions = predict_fares(
        valid_trips.filter(is_training), valid_trips.filter(~is_training)
    )
    return predictions.select(
        "pickup_time", *ZONES, "trip_distance", "fare_amount", "predicted_fare"
    )
