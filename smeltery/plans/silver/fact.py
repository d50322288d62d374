"""Load raw order lines into the stored Silver fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct

from smeltery.environment import FACT_TABLE, Environment
from smeltery.operators.dedup import keep_greatest
from smeltery.operators.merge import SourceTransforms, merge, update_from
from smeltery.plans.loads import BACKFILL_END
from smeltery.plans.silver.assortment import LOOKUP_COLUMNS, Assortment
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.lines import (
    LINE_KEY,
    PRECEDENCE,
    clean_lines,
    repartition_by_line_key,
    report_dropped_lines,
)
from smeltery.sizing import bounded_tasks
from smeltery.sources.scratch import materialize_measured
from smeltery.sources.table import Table
from smeltery.sources.versions import Version

# Joins and the write sort full rows, which take about four times their shuffle size during the sort.
LINE_PARTITION_FRACTION = 1 / 2

# Per-row merge metadata, aggregated by LOAD_SUMMARY into the metrics stored with the table version.
LINE_OUTCOME_EXPRS = {
    "raw_rows": "raw_rows",
    "changed": "_changed",
    "old_total": "IF(_changed, _old.line_total, NULL)",
    "old_date": "IF(_changed AND _old IS NOT NULL, coalesce(string(_old.order_date), 'null'), NULL)",
}
# The metadata is shuffled with its row, so it omits values that can be derived from the row itself.
REVENUE_DELTA = (
    "IF(_outcome.changed, line_total - coalesce(_outcome.old_total, 0), NULL)"
)
NEW_DATE = "IF(_outcome.changed, coalesce(string(order_date), 'null'), NULL)"
LOAD_SUMMARY = {
    "accepted_rows": "coalesce(sum(_outcome.raw_rows), 0)",
    "revenue_change": f"string(coalesce(sum({REVENUE_DELTA}), 0))",
    "changed_dates": f"array_join(array_union(collect_set(_outcome.old_date), collect_set({NEW_DATE})), ' ')",
}


def load_lines(
    fact: Table, raw: DataFrame, assortment: Assortment | None = None, **options
) -> Version:
    """Clean raw rows and upsert them into the fact table, creating it on the first load.

    A row replaces a stored line only if it has equal or higher precedence, so loads are idempotent and
    order-independent. Brand and category are added if an assortment is given. ``options`` are passed to
    the merge. The returned version's summary holds the ``LOAD_SUMMARY`` metrics.
    """
    if not raw.inputFiles():
        # A key scan is only cheap for file-backed input, so let the merge compute other input once.
        source = _prepare_deduplicated_lines(raw, assortment)
    elif assortment:
        # Duplicate dimension keys can fan out any line, so group and check all lines after the joins.
        source, options["key_scan"] = _prepare_deduplicated_lines(raw, assortment), raw
    else:
        source, options["recipe"] = raw, SourceTransforms(
            _prepare_deduplicated_lines, _prepare_unique_lines
        )
    # By default, assume existing and new lines may have been enriched from different dimension versions.
    options.setdefault("built_from", {})
    options["summarize"] = {name: expr(sql) for name, sql in LOAD_SUMMARY.items()}
    options |= {"notes": LINE_OUTCOME_EXPRS, "unstored": ["raw_rows"]}
    with bounded_tasks(raw, LINE_PARTITION_FRACTION):
        return merge(fact, source, LINE_KEY, precedence=PRECEDENCE, **options)


def _prepare_deduplicated_lines(
    raw: DataFrame, assortment: Assortment | None = None
) -> DataFrame:
    """Clean and deduplicate lines by precedence, counting the accepted input rows per key in ``raw_rows``."""
    lines = clean_lines(raw)
    # Join products first so that deduplication and the merge share one shuffle on the line key.
    lines = assortment.with_codes(lines) if assortment else lines
    deduplicated = keep_greatest(
        repartition_by_line_key(lines, raw), LINE_KEY, PRECEDENCE, raw_rows=count("*")
    )
    return assortment.with_names(deduplicated) if assortment else deduplicated


def _prepare_unique_lines(raw: DataFrame) -> DataFrame:
    """Prepare rows like :func:`_prepare_deduplicated_lines`, assuming their line keys are already unique."""
    return clean_lines(raw).withColumn("raw_rows", lit(1).cast("bigint"))


def dates_changed_by(version: Version) -> set[date | None]:
    """Return the order dates with lines added, removed or updated in a version written by :func:`load_lines`."""
    return {
        None if day == "null" else date.fromisoformat(day)
        for day in version.summary["changed_dates"].split()
    }


def restate_lookups(
    fact: Table, assortment: Assortment, previous: Assortment | None = None, **options
) -> Version:
    """Refresh the brand and category of stored lines. Files without stale rows are not rewritten.

    :param previous: the assortment that all stored lines currently reflect. If given, changed products
        are detected without scanning the fact table.
    """
    if previous:
        changes = _changed_products(previous.catalog(), assortment.catalog(), "full")
    else:
        changes = _changed_products(
            fact.read().select("product_id", *LOOKUP_COLUMNS).distinct(),
            assortment.catalog(),
            "left",
        )
    with bounded_tasks(fact.read(), LINE_PARTITION_FRACTION):
        changes, metrics = materialize_measured(changes, products=count("*"))
        return (
            update_from(fact, changes, "product_id", **options)
            if metrics["products"]
            else fact.latest()
        )


def _changed_products(before: DataFrame, after: DataFrame, join_type: str) -> DataFrame:
    """Return each ``product_id`` whose lookup values changed, with the new values (null if missing from ``after``)."""
    old_columns = [f"earlier_{name}" for name in LOOKUP_COLUMNS]
    joined = (
        before.toDF("product_id", *old_columns)
        .join(after, "product_id", join_type)
        .filter("product_id IS NOT NULL")
    )
    return (
        joined.filter(struct(*old_columns) != struct(*LOOKUP_COLUMNS))
        .drop(*old_columns)
        .distinct()
    )


def new_fact_table(spark: SparkSession) -> Table:
    """Return a fact table in a new scratch environment."""
    return Environment.scratch(spark).table(FACT_TABLE)


def silver_order_items(
    spark: SparkSession, data_dir: str, backfill_end: date = BACKFILL_END
) -> DataFrame:
    """Backfill rows that landed before ``backfill_end``, merge all rows, and return the enriched fact table."""
    silver = open_silver(spark, data_dir)
    raw = silver.raw("order_items")
    assortment = silver.assortment()
    fact = new_fact_table(spark)
    backfill = raw.filter(col("landing_date") < backfill_end)
    load_lines(fact, backfill, assortment)
    version = load_lines(fact, raw, assortment, search_files=False)
    report_dropped_lines(raw, version.summary["accepted_rows"])
    return fact.read(version)
