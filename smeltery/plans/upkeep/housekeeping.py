"""Compaction and version expiry for the order line tables, with reconciliation reports to check for data loss."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from smeltery.environment import Environment
from smeltery.functions.totals import sum_money
from smeltery.operators.maintenance import (
    RETENTION,
    ExpiryResult,
    compact,
    expire_versions,
)
from smeltery.plans.loads import split_into_loads
from smeltery.plans.upkeep.time_travel import HALF_MONTH_ENDS, LOAD_TIMES, replay_loads
from smeltery.session import small_frame
from smeltery.sources.raw import read_raw
from smeltery.sources.table import Table


def describe_expiry(fact: Table, expiry: ExpiryResult) -> DataFrame:
    """Return one row per version, with totals read back if it was retained or files reclaimed if it expired.

    Each file counts toward the last version that referenced it, whether it was deleted or only listed for deletion.
    """
    version_rows = [
        (version.number, version.committed_at.replace(tzinfo=None), is_retained)
        for is_retained, versions in ((False, expiry.retired), (True, expiry.kept))
        for version in versions
    ]
    totals = count("*").alias("line_items"), sum_money("line_total").alias("revenue")
    totals_dfs = (
        fact.read(version).agg(lit(version.number).alias("version_no"), *totals)
        for version in expiry.kept
    )
    reclaimed_totals = count("*").alias("files_reclaimed"), F.sum("bytes").alias(
        "bytes_reclaimed"
    )
    return (
        small_frame(
            fact.spark,
            version_rows,
            "version_no int, committed_at timestamp_ntz, kept boolean",
        )
        .join(reduce(DataFrame.union, totals_dfs), "version_no", "left")
        .join(
            expiry.unneeded.groupBy("version_no").agg(*reclaimed_totals),
            "version_no",
            "left",
        )
        .fillna({"files_reclaimed": 0, "bytes_reclaimed": 0})
    )


def compact_bronze_files(
    spark: SparkSession, data_dir: str, target_file_bytes: int | None = None
) -> DataFrame:
    """Write the raw lines as daily files and compact them. Return daily control totals and the file counts."""
    bronze = Environment.scratch(spark).table("bronze_order_items")
    raw_df = read_raw(spark, data_dir, "raw_order_items")
    initial_version = bronze.append(
        raw_df.hint("rebalance", "landing_date"), files_by="landing_date"
    )
    compacted_version = compact(bronze, target_file_bytes)
    return (
        bronze.read(compacted_version)
        .groupBy("landing_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("orders"),
            count_distinct("product_id").alias("products"),
            lit(initial_version.file_count).cast("bigint").alias("files_before"),
            lit(compacted_version.file_count).cast("bigint").alias("files_after"),
        )
    )


def expire_old_versions(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = RETENTION,
    now: datetime = LOAD_TIMES[-1],
) -> DataFrame:
    """Replay timestamped fact loads, then expire versions past the retention period and reclaim their files."""
    fact = replay_loads(
        split_into_loads(read_raw(spark, data_dir, "raw_order_items"), HALF_MONTH_ENDS),
        LOAD_TIMES,
    )
    return describe_expiry(fact, expire_versions(fact, retention, now))
