"""Gold dashboard table: revenue, line count and distinct orders per day, category and brand."""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, lit

from smeltery.environment import FACT_TABLE, GOLD_TABLE, Environment
from smeltery.operators.changes import find_changed_groups
from smeltery.operators.joins import lookup
from smeltery.operators.merge import replace_where
from smeltery.plans.loads import split_off_last_day
from smeltery.plans.silver.assortment import Assortment
from smeltery.plans.silver.fact import dates_changed_by, load_lines
from smeltery.plans.silver.layer import Silver, open_silver
from smeltery.plans.silver.lines import LINE_KEY
from smeltery.session import run_concurrently
from smeltery.sizing import repartition_by_key
from smeltery.sources.table import NO_DATA_CHANGE_OPERATIONS, Table
from smeltery.sources.versions import Version

GOLD_KEY = ("order_date", "category_name", "brand_name")
CALENDAR_COLUMNS = ("order_date", "day_name", "quarter", "year")


def daily_revenue(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate order lines into Gold rows. The date dimension is joined after aggregation, not to every line."""
    totals = lines.groupBy(*GOLD_KEY).agg(
        F.sum("line_total").alias("revenue"),
        count("*").alias("line_items"),
        count_distinct("order_id").alias("orders"),
    )
    return lookup(totals, dates.select(*CALENDAR_COLUMNS), "order_date").select(
        *CALENDAR_COLUMNS,
        "category_name",
        "brand_name",
        "revenue",
        "line_items",
        "orders"
    )


def _repartition_by_order(lines: DataFrame) -> DataFrame:
    """Repartition for the distinct order count, which creates nearly one group per line: too many per file split."""
    return repartition_by_key(lines, lines, *GOLD_KEY, "order_id")


def refresh_gold(env: Environment, changed_dates_only: bool = False) -> DataFrame:
    """Refresh the daily revenue table from Silver and return it."""
    if changed_dates_only:
        refresh_gold_dates(env)
    else:
        rebuild_gold(env)
    return env.table(GOLD_TABLE).read()


def rebuild_gold(env: Environment, file_per_date: bool = False) -> Version:
    """Fully rebuild the Gold table from the stored Silver tables.

    :param file_per_date: write one file per date so that :func:`refresh_gold_dates` rewrites only changed dates.
    """
    fact = env.table(FACT_TABLE)
    calendar = env.table("silver_dates")
    fact_version = fact.latest()
    calendar_version = calendar.latest()
    df = daily_revenue(
        _repartition_by_order(fact.read(fact_version)), calendar.read(calendar_version)
    )
    input_versions = {
        fact.name: fact_version.number,
        calendar.name: calendar_version.number,
    }
    if file_per_date:
        return env.table(GOLD_TABLE).replace(
            _repartition_by_date(df), built_from=input_versions, files_by="order_date"
        )
    return env.table(GOLD_TABLE).replace(df, built_from=input_versions)


def refresh_gold_dates(env: Environment) -> Column:
    """Recompute only the dates whose lines or calendar row changed, and return the predicate that selects them.

    Each date is recomputed in full because distinct order counts are not additive.
    Falls back to a full rebuild if the Silver versions that Gold was built from are unknown or expired.
    """
    gold = env.table(GOLD_TABLE)
    fact = env.table(FACT_TABLE)
    calendar = env.table("silver_dates")
    built_from = gold.latest().built_from
    prev_fact_version = fact.version_named_in(built_from)
    prev_calendar_version = calendar.version_named_in(built_from)
    if not (prev_fact_version.exists and prev_calendar_version.exists):
        rebuild_gold(env, file_per_date=True)
        return lit(True)

    fact_version = fact.latest()
    calendar_version = calendar.latest()
    dates = _changed_dates(
        fact, prev_fact_version, fact_version, [*LINE_KEY, *GOLD_KEY, "line_total"]
    )
    predicate = _date_filter(
        dates
        | _changed_dates(
            calendar, prev_calendar_version, calendar_version, CALENDAR_COLUMNS
        )
    )

    df = daily_revenue(
        _repartition_by_order(fact.read(fact_version).filter(predicate)),
        calendar.read(calendar_version),
    )
    input_versions = {
        fact.name: fact_version.number,
        calendar.name: calendar_version.number,
    }
    replace_where(
        gold,
        predicate,
        _repartition_by_date(df),
        built_from=input_versions,
        files_by="order_date",
    )
    return predicate


def _changed_dates(
    table: Table, start: Version, end: Version, compare_cols: Sequence[str]
) -> set[date | None]:
    """Return the dates changed between versions, using load summaries and diffing rewritten files for other writes."""
    dates = set()
    for before, after in pairwise(
        map(table.version, range(start.number, end.number + 1))
    ):
        if "changed_dates" in after.summary:
            dates |= dates_changed_by(after)
        elif after.operation not in NO_DATA_CHANGE_OPERATIONS:
            dates |= {
                day
                for (day,) in find_changed_groups(
                    table, before, after, "order_date", compare_cols
                ).collect()
            }
    return dates


def _date_filter(dates: Collection[date | None]) -> Column:
    in_dates = isnotnull("order_date") & col("order_date").isin(
        [day for day in dates if day]
    )
    return in_dates | isnull("order_date") if None in dates else in_dates


def _repartition_by_date(gold_df: DataFrame) -> DataFrame:
    """Repartition by date. Each date has at most one row per category and brand, so it fits in a single task."""
    return gold_df.repartition(
        gold_df.sparkSession.sparkContext.defaultParallelism, "order_date"
    )


def store_gold_inputs(
    silver: Silver, raw_lines: DataFrame, assortment: Assortment | None = None
) -> Environment:
    """Create a scratch environment with Gold's inputs: the Silver date dimension and the facts for ``raw_lines``."""
    env = Environment.scratch(raw_lines.sparkSession)
    run_concurrently(
        env.spark,
        lambda: load_lines(
            env.table(FACT_TABLE), raw_lines, assortment or silver.assortment()
        ),
        lambda: env.table("silver_dates").replace(silver.dimension("dates")),
    )
    return env


def gold_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Silver tables, then return revenue, line count and distinct orders per day, category and brand."""
    silver = open_silver(spark, data_dir)
    env = store_gold_inputs(silver, silver.raw("order_items"))
    return env.table(GOLD_TABLE).read(rebuild_gold(env))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table after incrementally merging the last batch; ``refreshed`` flags recomputed dates."""
    silver = open_silver(spark, data_dir)
    initial_load, last_batch = split_off_last_day(silver.raw("order_items"))
    assortment = silver.assortment().materialized()
    env = store_gold_inputs(silver, initial_load, assortment)
    rebuild_gold(env, file_per_date=True)
    load_lines(env.table(FACT_TABLE), last_batch, assortment)
    is_refreshed = refresh_gold_dates(env)
    return env.table(GOLD_TABLE).read().withColumn("refreshed", is_refreshed)
