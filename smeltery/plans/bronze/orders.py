"""Ingest order extracts into Bronze from any supported file format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from smeltery.sources.files import infer_format, read_delivery
from smeltery.sources.raw import SCHEMAS
from smeltery.sources.table import Table
from smeltery.sources.versions import Version


def ingest_order_extract(
    bronze: Table, path: str, source_format: str | None = None
) -> Version:
    """Read an extract with the declared schema and append it to Bronze with a ``source_format`` column.

    If no format is given, it is inferred from the file extension.
    """
    source_format = source_format or infer_format(path)
    df = read_delivery(bronze.spark, path, source_format, SCHEMAS["raw_orders"])
    return bronze.append(df.withColumn("source_format", lit(source_format)))


def totals_by_format(bronze_orders: DataFrame) -> DataFrame:
    """Compute control totals per source format and status to detect values altered by a file format."""
    return bronze_orders.groupBy("source_format", "status").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.max("order_time").alias("last_order_time"),
    )
