"""Seed an environment's landing folders from raw tables, for example to set up a development environment."""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, trunc

from smeltery.environment import Environment
from smeltery.operators.joins import matching
from smeltery.session import run_concurrently, temporary_settings
from smeltery.sources.files import csv_writer, read_back_csv
from smeltery.sources.raw import DIMENSIONS, SCHEMAS, read_raw

log = logging.getLogger(__name__)

# Each task keeps writers open for up to this many daily partitions before falling back to sorting its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# Cap the file size because each CSV file is read by a single task.
LINES_PER_FILE = 1_000_000


def import_raw_tables(
    env: Environment, data_dir: str, all_customers: bool = False
) -> None:
    """Write the order lines and all five dimension exports to the landing folders as CSV.

    If an export already exists, the import fails before any duplicate order lines are written.

    :param all_customers: also import customers not referenced by any order line.
    """
    exports = {
        name: read_raw(env.spark, data_dir, f"raw_{name}") for name in DIMENSIONS
    }
    lines = read_raw(env.spark, data_dir, "raw_order_items")
    write_jobs = {
        name: partial(land_export, env, name, df) for name, df in exports.items()
    }
    if not all_customers:
        write_jobs["customers"] = partial(
            land_referenced_customers, env, exports["customers"], lines
        )
    run_concurrently(env.spark, *write_jobs.values())
    land_order_lines(env, lines)


def land_export(
    env: Environment, name: str, rows: DataFrame, compression: str = "none"
) -> int:
    """Write a full export as CSV to its landing folder, which must not exist yet. Returns the row count."""
    observation = Observation()
    csv_writer(rows.observe(observation, count("*").alias("rows"))).save(
        env.landing(name), compression=compression
    )
    return observation.get["rows"]


def land_order_lines(
    env: Environment, rows: DataFrame, compression: str = "none"
) -> str:
    """Write CSV files partitioned by landing date, splitting large days across files. Returns the new folder."""
    batch_dir = f"{env.landing('order_items')}/{uuid4().hex}"
    partition_cols = {
        "month": trunc("landing_date", "month"),
        "day": col("landing_date"),
    }
    with temporary_settings(rows.sparkSession, CONCURRENT_WRITER_CONF):
        writer = csv_writer(rows.withColumns(partition_cols)).partitionBy(
            *partition_cols
        )
        writer.save(
            batch_dir, compression=compression, maxRecordsPerFile=LINES_PER_FILE
        )
    return batch_dir


def land_referenced_customers(
    env: Environment, customers: DataFrame, raw_lines: DataFrame
) -> None:
    """Land only the customers referenced by an order line, which preserves all join matches."""
    written_count = land_export(
        env, "customers", matching(customers, raw_lines, "customer_id")
    )
    log.info("kept %d of %d customer rows", written_count, customers.count())


def import_referenced_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the customers referenced by order lines as CSV files and read them back."""
    env = Environment.scratch(spark)
    read_source = partial(read_raw, spark, data_dir)
    land_referenced_customers(
        env, read_source("raw_customers"), read_source("raw_order_items")
    )
    return read_back_csv(spark, env.landing("customers"), SCHEMAS["raw_customers"])
