"""Performance tuning based on input and cluster size. None of it affects query results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.session import temporary_settings
from smeltery.sources.scratch import materialize

# Spark reads a file of this size with one or two tasks, regardless of the number of cores.
FEW_SPLITS_BYTES = 8 * 2**20

# Spark sizes tasks by compressed bytes, but a sort or hash table needs about this much memory per row.
UNCOMPRESSED_ROW_BYTES = 256
ADVISORY_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
MIN_PARTITION_ROWS = 1000
# Compressed input up to this fraction of the advisory partition size fits in one task's memory.
SMALL_SCAN_FRACTION = 1 / 8
# The number of keys sampled per partition, and the number of partitions a key must exceed to count as hot.
SAMPLES_PER_PARTITION = 100
HOT_KEY_PARTITIONS = 3

# Without this lock, threads overriding the same settings concurrently would restore each other's values.
_partition_size_lock = RLock()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The value of ``spark.sql.autoBroadcastJoinThreshold``, which is negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan, such as one daily file, across all cores before expensive per-row work.

    A downstream aggregation on ``keys`` reuses the shuffle. Larger input is returned unchanged: it has enough
    splits, and only :func:`repartition_by_key` guards against skew from a hot key.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        scan.isStreaming
        or estimated_bytes(scan) > FEW_SPLITS_BYTES
        or 2 * len(scan.inputFiles()) >= cores
    ):
        return scan
    return scan.repartition(cores, *keys)


def repartition_by_key(df: DataFrame, scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by key, bounding the rows per partition, before aggregating on that key.

    When most keys are unique, map-side aggregation saves nothing and holds an entire uncompressed split in
    memory. The partition count is estimated from a sample of the keys. If the sample shows a hot key, the
    input is returned unchanged so that map-side aggregation runs first.

    :param scan: the source of ``df``, from which the keys are cheap to read.
    """
    spark = df.sparkSession
    if df.isStreaming or _is_small(scan):
        return df
    key_counts_df = (
        scan.sample(SAMPLES_PER_PARTITION / _rows_per_partition(spark), seed=0)
        .groupBy(*keys)
        .count()
    )
    sample_size, max_key_count = key_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    num_partitions = ceil((sample_size or 0) / SAMPLES_PER_PARTITION)
    if (
        num_partitions <= 1
        or max_key_count > HOT_KEY_PARTITIONS * SAMPLES_PER_PARTITION
    ):
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def compute_with_small_partitions(
    scan: DataFrame,
    build_report: Callable[[], DataFrame],
    share: float = SMALL_SCAN_FRACTION,
) -> DataFrame:
    """Compute a report that expands each row of a large scan into several groups.

    These groups compress so well that a default-sized partition holds millions of them, so the report is
    materialized within :func:`bounded_tasks` with a small ``share``.
    """
    if _is_small(scan):
        return build_report()
    with bounded_tasks(scan, share):
        return materialize(build_report())


@contextmanager
def bounded_tasks(scan: DataFrame, share: float = 1) -> Iterator[None]:
    """Bound task sizes for a large scan within a ``with`` block, without changing query plans.

    The shuffle partition count scales with the scan, and a skewed join partition is split as soon as it exceeds
    the target size. By default, Spark lets it grow to several times that size, which makes its sort spill.

    :param share: the fraction of the session's file split and advisory partition sizes to use per task.
    """
    spark = scan.sparkSession
    if _is_small(scan):
        yield
        return
    with _partition_size_lock:
        num_partitions = max(
            ceil(2 * scan.count() / _rows_per_partition(spark)),
            get_shuffle_partitions(spark),
        )
        partition_bytes = ceil(share * _get_conf_bytes(spark, ADVISORY_BYTES))
        overrides = {
            ADVISORY_BYTES: str(partition_bytes),
            SPLIT_BYTES: str(ceil(share * _get_conf_bytes(spark, SPLIT_BYTES))),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
                partition_bytes
            ),
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
        with temporary_settings(spark, overrides):
            yield


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(conf_key)
    )


def _rows_per_partition(spark: SparkSession) -> int:
    return max(
        _get_conf_bytes(spark, ADVISORY_BYTES) // UNCOMPRESSED_ROW_BYTES,
        MIN_PARTITION_ROWS,
    )


def _is_small(scan: DataFrame) -> bool:
    return estimated_bytes(scan) <= SMALL_SCAN_FRACTION * _get_conf_bytes(
        scan.sparkSession, ADVISORY_BYTES
    )
