"""Event and denial counts per action and 15-minute window, updated incrementally from the audit stream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr, window

from smeltery.environment import Environment
from smeltery.operators.joins import matching
from smeltery.operators.merge import merge
from smeltery.plans.access.audit import STATUS_DENIED
from smeltery.session import temporary_settings
from smeltery.sources.scratch import materialize
from smeltery.streaming.batches import process_available

WINDOW_KEY = ("window_start", "action_name")
COUNTS = ("event_count", "denied_count")

# Deduplication state grows with the log, so it is kept on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event once, in the micro-batch where it first appears. Requires the ``update`` output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. There is deliberately
    no watermark: events can arrive days late, and an audit must not drop any.
    """
    timestamped = events.withColumn("batch_time", current_timestamp())
    by_event = timestamped.groupBy(
        "event_id", "event_time", "action_name", "status_code"
    )
    return (
        by_event.agg(expr("min(batch_time) = max(batch_time) AS is_first"))
        .filter("is_first")
        .drop("is_first")
    )


def count_per_window(
    events: DataFrame, window_duration: str = "15 minutes"
) -> DataFrame:
    """Count events and denials per action and event-time window."""
    counts = events.groupBy(window("event_time", window_duration), "action_name").agg(
        count("*").alias("event_count"),
        count_if(col("status_code") == STATUS_DENIED).alias("denied_count"),
    )
    return counts.selectExpr("window.start AS window_start", "action_name", *COUNTS)


def maintain_audit_windows(env: Environment, events: DataFrame) -> DataFrame:
    """Add each micro-batch's new events to the stored window counts and return the updated counts."""
    target = env.table("gold_audit_windows")
    target.declare(count_per_window(events).schema)

    def process_batch(new_events: DataFrame, position: Mapping[str, int]) -> None:
        # Even an already committed batch must be evaluated again after a restart, to rebuild the state store.
        batch_counts = materialize(count_per_window(new_events))
        if not target.latest().has_applied(position):
            combined_counts = batch_counts.unionByName(
                matching(target.read(), batch_counts, *WINDOW_KEY)
            )
            totals = combined_counts.groupBy(*WINDOW_KEY).agg(
                *(F.sum(name).alias(name) for name in COUNTS)
            )
            merge(target, totals, WINDOW_KEY, progress=position)

    with temporary_settings(env.spark, ROCKSDB_STATE_SETTINGS):
        process_available(
            deduplicate_events(events),
            env.checkpoint(target.name),
            process_batch,
            output_mode="update",
        )
    return target.read()
