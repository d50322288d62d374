"""All-or-nothing write validation and recovery from interrupted writes."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from smeltery.environment import Environment
from smeltery.functions.totals import sum_money
from smeltery.operators.joins import lookup, matching
from smeltery.operators.merge import draft_merge, merge, find_merge_conflicts
from smeltery.plans.loads import BACKFILL_END, split_off_last_day
from smeltery.plans.silver.fact import load_lines, new_fact_table
from smeltery.plans.silver.lines import LINE_KEY, clean_lines, current_lines
from smeltery.session import run_concurrently
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import cached, materialize, materialize_measured
from smeltery.sources.table import Table

log = logging.getLogger(__name__)

REQUIRED_IN_ORDERS = ("order_id", "amount", "order_time")


def merge_if_unique_keys(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the source only if it has no duplicate keys. Return the conflicting keys, if any."""
    conflicts_df, metrics = materialize_measured(
        find_merge_conflicts(table, source_df, keys), keys=count("*")
    )
    if metrics["keys"]:
        log.warning(
            "%s: merge refused, since %d keys are held by several source rows",
            table.name,
            metrics["keys"],
        )
    else:
        merge(table, source_df, keys)
    return conflicts_df


def append_valid_batches(table: Table, df: DataFrame, batch_col: str) -> DataFrame:
    """Append the batches with no nulls in the table's required columns, and return a report on every batch.

    The non-null column ``batch_col`` groups rows that are accepted or rejected together. Regardless of
    the number of batches, one pass validates them all and a second pass appends the valid ones.
    """
    current_version = table.latest()
    current_version.check_fit(df)
    has_nulls = expr(
        " OR ".join(f"{name} IS NULL" for name in current_version.required) or "false"
    )
    counts_df = df.groupBy(batch_col).agg(
        count("*").alias("offered_rows"), count_if(has_nulls).alias("bad_rows")
    )
    validation_df = materialize(counts_df.withColumn("appended", col("bad_rows") == 0))
    new_version = table.append(
        matching(df, validation_df.filter("appended"), batch_col)
    )
    stored_counts_df = (
        table.read(new_version).groupBy(batch_col).agg(count("*").alias("stored_rows"))
    )
    return lookup(validation_df, stored_counts_df, batch_col).fillna({"stored_rows": 0})


def merge_duplicate_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that block a strict merge of the last daily file, or no rows if it merged."""
    earlier_df, last_day_df = split_off_last_day(
        read_raw(spark, data_dir, "raw_order_items")
    )
    fact = new_fact_table(spark)
    load_lines(fact, earlier_df)
    return merge_if_unique_keys(fact, clean_lines(last_day_df), LINE_KEY)


def schema_enforced_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append nightly order extracts with schema enforcement. Return each extract's status and row counts."""
    extracts_df = read_raw(spark, data_dir, "raw_orders")
    orders = Environment.scratch(spark).table("bronze_orders")
    orders.declare(extracts_df.schema, required=REQUIRED_IN_ORDERS)
    return append_valid_batches(orders, extracts_df, "extract_date")


def merge_restart_and_rerun(
    spark: SparkSession,
    data_dir: str,
    backfill_end: date = BACKFILL_END,
    reruns: int = 3,
) -> DataFrame:
    """Simulate failure recovery. Return control totals after an initial load, an uncommitted merge and each rerun."""
    raw = read_raw(spark, data_dir, "raw_order_items")
    fact = new_fact_table(spark)
    # The cached lines stay partitioned by key, so the merges do not shuffle them again.
    with cached(current_lines(raw)) as lines:
        run_concurrently(
            spark,
            lambda: load_lines(fact, raw.filter(col("landing_date") < backfill_end)),
            lines.count,
        )
        snapshots = {"first_load": fact.read()}
        draft_merge(fact, lines, LINE_KEY, search_files=False)
        snapshots["stopped_merge"] = fact.read()
        for run in range(1, reruns + 1):
            merge(fact, lines, LINE_KEY, search_files=False)
            snapshots[f"run_{run}"] = fact.read()
    return reduce(
        DataFrame.union, (_control_totals(stage, df) for stage, df in snapshots.items())
    )


def _control_totals(stage: str, lines_df: DataFrame) -> DataFrame:
    return lines_df.agg(
        lit(stage).alias("stage_name"),
        count("*").alias("line_items"),
        count_distinct("order_id").alias("orders"),
        sum_money("line_total").alias("revenue"),
    )
