"""Incrementally update the fact table and live revenue totals from a stream of raw order lines."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.environment import FACT_TABLE, LIVE_LINES, Environment
from smeltery.operators.merge import merge
from smeltery.plans.silver.assortment import Assortment
from smeltery.plans.silver.fact import load_lines
from smeltery.plans.silver.lines import (
    LINE_KEY,
    PRECEDENCE,
    clean_lines,
    current_lines,
    rejected_lines,
    with_parsed_numbers,
)
from smeltery.session import run_concurrently
from smeltery.sources.scratch import cached
from smeltery.sources.table import Table
from smeltery.streaming.batches import process_available

TOTALS_COLUMNS = (
    "order_date date, category_name string, revenue decimal(38,2), line_items bigint"
)


def merge_line_stream(
    env: Environment, raw_lines: DataFrame, assortment: Assortment
) -> DataFrame:
    """Upsert each micro-batch into the fact table, quarantine unparseable rows, and return the fact table.

    A late-arriving row is merged like any other, and is ignored only if the existing row has higher precedence.
    """
    fact = env.table(FACT_TABLE)
    quarantine = env.table("silver_order_items_quarantine")
    fact.declare(assortment.enrich(clean_lines(raw_lines)).schema)

    def process_batch(batch_df: DataFrame, position: Mapping[str, int]) -> None:
        with cached(with_parsed_numbers(batch_df)) as parsed:
            writes = [partial(quarantine.append, rejected_lines(parsed), position)]
            if not fact.latest().has_applied(position):
                writes.append(
                    partial(load_lines, fact, parsed, assortment, progress=position)
                )
            run_concurrently(env.spark, *writes)

    process_available(raw_lines, env.checkpoint(fact.name), process_batch)
    return fact.read()


def maintain_category_revenue(
    env: Environment, raw_lines: DataFrame, assortment: Assortment
) -> DataFrame:
    """Update revenue per date and category after each micro-batch and return the totals.

    The highest-precedence row for each order line is stored in a separate table, so that a correction can
    retract it no matter how late it arrives. The merge passes signed deltas to the totals table, which commits
    first, together with the batch position, so a batch replayed after a restart is not double-counted.
    """
    lines = env.table(LIVE_LINES)
    totals = env.table("gold_live_category_revenue")
    columns = lines.declare(
        _deduplicated_line_amounts(raw_lines, assortment).schema
    ).columns
    totals.declare(StructType.fromDDL(TOTALS_COLUMNS))
    precedence = [name for name in PRECEDENCE if name in columns]

    def process_batch(batch_df: DataFrame, position: Mapping[str, int]) -> None:
        if not lines.latest().has_applied(position):
            apply_deltas = partial(_update_totals, totals, position)
            amounts = _deduplicated_line_amounts(batch_df, assortment)
            merge(
                lines,
                amounts,
                LINE_KEY,
                precedence=precedence,
                progress=position,
                on_changes=apply_deltas,
            )

    process_available(raw_lines, env.checkpoint(totals.name), process_batch)
    return totals.read()


def _update_totals(
    totals: Table, position: Mapping[str, int], signed_lines: DataFrame
) -> None:
    version = totals.latest()
    if version.has_applied(position):
        return
    deltas = signed_lines.selectExpr(
        "order_date",
        "category_name",
        "sign * line_total AS revenue",
        "sign AS line_items",
    )
    grouped = deltas.unionByName(totals.read(version)).groupBy(
        "order_date", "category_name"
    )
    updated_totals = grouped.agg(
        F.sum("revenue").alias("revenue"), F.sum("line_items").alias("line_items")
    )
    totals.replace(updated_totals.filter("line_items > 0"), progress=position)


def _deduplicated_line_amounts(
    raw_lines: DataFrame, assortment: Assortment
) -> DataFrame:
    """Deduplicate order lines, keeping only the columns needed for merge precedence and the revenue totals."""
    return assortment.enrich(
        current_lines(raw_lines, ["line_total", "order_date", "product_id"]),
        ["category_name"],
    )
