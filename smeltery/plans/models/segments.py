"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    unix_date,
    zeroifnull,
)

from smeltery.plans.reports.customers import purchases
from smeltery.plans.silver.layer import open_silver
from smeltery.sources.scratch import materialize_measured

RFM_FEATURES = ("recency_days", "orders", "revenue")
SEED = 7


def segment_buyers(lines: DataFrame, num_segments: int) -> DataFrame:
    """Cluster buyers with k-means. ``segment_no`` ranks the segments by spend, highest first.

    Features are log-transformed and standardized; otherwise a few heavy buyers would each form
    their own cluster.
    """
    totals = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        count_distinct("order_id").alias("orders"),
        F.sum("line_total").alias("revenue"),
    )
    last_order_day = unix_date("last_date")
    buyers, metrics = materialize_measured(
        totals, buyers=count("*"), today=zeroifnull(F.max(last_order_day))
    )
    buyers = buyers.withColumn("recency_days", metrics["today"] - last_order_day)
    if metrics["buyers"] < 2:
        return buyers.select("customer_id", *RFM_FEATURES, lit(1).alias("segment_no"))

    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_FEATURES))
    features_df = buyers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[
            scaler,
            KMeans(k=num_segments, seed=SEED, initSteps=3, tol=0.01, maxIter=50),
        ]
    ).fit(features_df)
    centroid_spend = [
        centroid[RFM_FEATURES.index("revenue")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__, reverse=True
    )
    segment_no = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        "customer_id", *RFM_FEATURES, segment_no.alias("segment_no")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each buyer's recency, order count, revenue and assigned segment."""
    return segment_buyers(
        purchases(open_silver(spark, data_dir), "order_id", "line_total"), num_segments
    )
