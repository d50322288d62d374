"""Table lineage derived from write events in the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode

from smeltery.operators.dedup import keep_greatest
from smeltery.operators.graph import shortest_paths
from smeltery.operators.joins import lookup
from smeltery.plans.access.audit import filter_successful_events
from smeltery.sources.raw import read_raw


def extract_lineage_edges(events: DataFrame) -> DataFrame:
    """Return a ``source`` to ``target`` edge for each input table of a successful write."""
    return filter_successful_events(events, "writeTable").selectExpr(
        "explode(source_tables) AS source", "object_name AS target"
    )


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upstream/downstream table pair, at any depth, with its shortest path length."""
    paths = shortest_paths(
        extract_lineage_edges(read_raw(spark, data_dir, "audit_events"))
    )
    return paths.selectExpr(
        "source AS upstream_table", "target AS downstream_table", "hops"
    )


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that need a refresh because a source of their latest write has since been updated."""
    writes = filter_successful_events(
        read_raw(spark, data_dir, "audit_events"), "writeTable"
    ).selectExpr(
        "object_name AS table_name",
        "event_time AS written_at",
        "event_id",
        "source_tables",
    )
    latest_writes = keep_greatest(
        writes.filter("table_name IS NOT NULL"),
        ["table_name"],
        ["written_at", "event_id"],
    )
    dependencies = latest_writes.withColumn(
        "source", explode(array_distinct("source_tables"))
    )
    source_write_times = latest_writes.selectExpr(
        "table_name AS source", "written_at AS source_written_at"
    )
    newer_sources = lookup(dependencies, source_write_times, "source").filter(
        "source_written_at > written_at"
    )
    return newer_sources.groupBy("table_name", "written_at").agg(
        count("*").alias("newer_sources"),
        F.max("source_written_at").alias("source_written_at"),
    )
