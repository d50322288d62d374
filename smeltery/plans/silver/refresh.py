"""Silver refresh job: rebuild the dimension tables, then update the fact table."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from smeltery.environment import BRONZE_LINES, FACT_TABLE, Environment
from smeltery.plans.silver.dimensions import CONFORMERS, warn_of_invalid_weeks
from smeltery.plans.silver.fact import load_lines, restate_lookups
from smeltery.plans.silver.layer import StoredSilver, open_silver
from smeltery.plans.silver.lines import report_dropped_lines
from smeltery.session import run_concurrently, small_frame
from smeltery.sources.raw import DIMENSIONS, declared_columns, with_missing_columns
from smeltery.sources.versions import Version


class TableReport(NamedTuple):
    """Row counts for one table in a single run."""

    table_name: str
    rows_read: int
    rows_stored: int
    rows_warned: int


def refresh_silver(env: Environment, full: bool = False) -> list[TableReport]:
    """Refresh Silver from the environment's Bronze tables.

    Only order lines added to Bronze since the last run are merged, unless ``full`` is set.
    """
    bronze = env.table(BRONZE_LINES)
    latest = bronze.latest()
    last_merged = (
        Version()
        if full
        else bronze.version_named_in(env.table(FACT_TABLE).latest().progress)
    )
    exports = {name: env.table(f"bronze_{name}").read() for name in DIMENSIONS}
    new_lines_df = with_missing_columns(
        bronze.read_added(latest, last_merged), declared_columns("raw_order_items")
    )
    return refresh_silver_from(env, exports, new_lines_df, {bronze.name: latest.number})


def refresh_silver_from(
    env: Environment,
    exports: Mapping[str, DataFrame],
    raw_lines_df: DataFrame,
    progress: Mapping[str, int] | None = None,
) -> list[TableReport]:
    """Overwrite the five dimensions with the given exports, then merge the given raw order lines."""
    env.create_layers("silver")
    dimension_tasks = (
        partial(_replace_dimension, env, name, exports[name]) for name in DIMENSIONS
    )
    reports = run_concurrently(env.spark, *dimension_tasks)
    fact_version = _update_fact(env, raw_lines_df, progress)
    counts = report_dropped_lines(raw_lines_df, fact_version.summary["accepted_rows"])
    fact_df = env.table(FACT_TABLE).read(fact_version)
    return [
        *reports,
        TableReport(FACT_TABLE, counts.total, fact_df.count(), counts.dropped),
    ]


def _replace_dimension(env: Environment, name: str, export: DataFrame) -> TableReport:
    table = env.table(f"silver_{name}")
    version = table.replace(CONFORMERS[name](export))
    warning_count = warn_of_invalid_weeks(export) if name == "dates" else 0
    return TableReport(
        table.name, export.count(), version.counts["written"], warning_count
    )


def _update_fact(
    env: Environment, raw_lines_df: DataFrame, progress: Mapping[str, int] | None
) -> Version:
    """Restate existing lines for reassigned products, then merge the new lines. The result matches a full load."""
    silver = StoredSilver(env)
    fact = env.table(FACT_TABLE)
    assortment = silver.assortment()
    assortment_versions = silver.assortment_versions()
    base = fact.latest()
    if base.folders:
        restate_lookups(
            fact,
            assortment,
            silver.assortment_at(base.built_from),
            built_from=assortment_versions,
        )
    return load_lines(
        fact,
        raw_lines_df,
        assortment,
        progress=progress,
        built_from=assortment_versions,
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on the raw tables instead of Bronze and return row counts per table."""
    source = open_silver(spark, data_dir)
    exports = {name: source.raw(name) for name in DIMENSIONS}
    reports = refresh_silver_from(
        Environment.scratch(spark), exports, source.raw("order_items")
    )
    return small_frame(
        spark,
        reports,
        "table_name string, rows_read bigint, rows_stored bigint, rows_warned bigint",
    )
