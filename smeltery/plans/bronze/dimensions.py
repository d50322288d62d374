"""Load full CSV dimension exports into Bronze, uncleaned and with all columns as strings."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from smeltery.environment import Environment
from smeltery.functions.totals import sum_counts
from smeltery.operators.profiling import value_counts
from smeltery.session import run_concurrently
from smeltery.sources.files import read_delivery
from smeltery.sources.raw import DIMENSIONS

log = logging.getLogger(__name__)


def refresh_bronze_dimensions(env: Environment) -> dict[str, int]:
    """Overwrite each Bronze dimension with the export in its landing folder. Logs and returns the row counts.

    Columns are taken from the CSV header, so new source columns require no code change.
    """
    env.create_layers("bronze")
    return dict(
        run_concurrently(
            env.spark,
            *(partial(_overwrite_from_export, env, name) for name in DIMENSIONS),
        )
    )


def _overwrite_from_export(env: Environment, name: str) -> tuple[str, int]:
    table = env.table(f"bronze_{name}")
    version = table.replace(read_delivery(env.spark, env.landing(name), "csv"))
    log.info("%s now holds %d rows", table.name, version.counts["written"])
    return table.name, version.counts["written"]


def describe_bronze_dimensions(env: Environment) -> DataFrame:
    """Compute per-column control totals for reconciliation with the source system."""
    tables = {
        f"bronze_{name}": env.table(f"bronze_{name}").read() for name in DIMENSIONS
    }
    by_column = value_counts(tables).groupBy("table_name", "column_name")
    return by_column.agg(
        sum_counts("row_count").alias("row_count"),
        sum_counts(expr("IF(value IS NULL, 0, row_count)")).alias("filled_rows"),
        count("value").alias("distinct_values"),
        sum_counts(expr("length(value) * row_count")).alias("total_chars"),
    )
