"""Nightly pipeline from landing files to the Gold revenue table."""

from pyspark.sql import DataFrame

from smeltery.environment import Environment
from smeltery.plans.bronze.dimensions import refresh_bronze_dimensions
from smeltery.plans.gold.daily_revenue import refresh_gold
from smeltery.plans.silver.refresh import refresh_silver
from smeltery.session import run_concurrently
from smeltery.streaming.ingest import ingest_order_lines


def run_nightly(
    env: Environment, changed_dates_only: bool = False, allow_new_columns: bool = False
) -> DataFrame:
    """Run both Bronze tasks, then Silver, then Gold, and return the stored Gold table.

    A task starts only after its upstream tasks succeed. Every write commits atomically with its input
    progress, so an interrupted run can safely be restarted.

    :param changed_dates_only: recompute only the affected Gold dates instead of doing a full refresh.
    :param allow_new_columns: allow order line files to add columns to Bronze (schema evolution).
    """
    env.create_layers()
    run_concurrently(
        env.spark,
        lambda: ingest_order_lines(env, allow_new_columns=allow_new_columns),
        lambda: refresh_bronze_dimensions(env),
    )
    refresh_silver(env)
    return refresh_gold(env, changed_dates_only)
