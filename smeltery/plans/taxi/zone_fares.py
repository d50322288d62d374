"""Daily taxi job: load trips into Bronze and aggregate their fares by pickup zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from smeltery.environment import Environment
from smeltery.sources.raw import read_raw

PREVIEW_ROWS = 5


def refresh_zone_fares(env: Environment, trips_df: DataFrame) -> DataFrame:
    """Print a preview, overwrite the Bronze trips table, then overwrite and return the Gold zone fares."""
    trips_df.show(PREVIEW_ROWS)
    df = env.table("bronze_taxi_trips").store(trips_df)
    return env.table("gold_zone_fares").store(
        df.groupBy("pickup_zip").agg(F.sum("fare_amount").alias("total_fare"))
    )


def taxi_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fares per pickup zone. Trips with a null zone form one group."""
    return refresh_zone_fares(
        Environment.scratch(spark), read_raw(spark, data_dir, "taxi_trips")
    )


def first_taxi_trips(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest trips as a deterministic preview. Each task keeps only its local top N rows."""
    trips_df = read_raw(spark, data_dir, "taxi_trips")
    return trips_df.orderBy(*map(asc_nulls_last, trips_df.columns)).limit(num_rows)
