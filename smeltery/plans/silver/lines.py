"""Parse, validate and deduplicate raw order lines."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    struct,
    when,
)

from smeltery.functions.dates import iso_date
from smeltery.functions.numbers import amount, percent_as_fraction, whole_number
from smeltery.operators.dedup import keep_greatest
from smeltery.sizing import repartition_by_key, repartition_small_scan
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize_measured

log = logging.getLogger(__name__)

LINE_KEY = ("order_id", "item_seq")
NUMERIC_COLUMNS = ("quantity", "unit_price", "discount_pct", "tax_amount")

# Deduplication keeps the row with the latest landing date. The other columns only break ties deterministically.
PRECEDENCE = (
    "landing_date",
    "line_total",
    "order_date",
    "product_id",
    "customer_id",
    "channel",
    *NUMERIC_COLUMNS,
)

# Fields that must be non-null for a row to be accepted, keyed by the name reported as the rejection reason.
REQUIRED = {
    **{key: key for key in LINE_KEY},
    **{column: f"parsed.{column}" for column in NUMERIC_COLUMNS},
}
ACCEPTED_CONDITION = " AND ".join(f"{field} IS NOT NULL" for field in REQUIRED.values())


class LineCounts(NamedTuple):
    """The total raw row count and the number of rows dropped during cleaning."""

    total: int
    dropped: int


def with_parsed_numbers(raw: DataFrame) -> DataFrame:
    """Add a ``parsed`` struct with the four numeric columns, using null for unparseable values.

    Input that already has the struct is returned unchanged, so several outputs can share one parse.
    """
    if dict(raw.dtypes).get("parsed", "").startswith("struct"):
        return raw
    parsed = struct(
        whole_number("quantity").alias("quantity"),
        amount("unit_price").alias("unit_price"),
        percent_as_fraction("discount_pct").alias("discount_pct"),
        amount("tax_amount").alias("tax_amount"),
    )
    # The explode stops Spark from inlining the expression into downstream filters and parsing each value twice.
    return repartition_small_scan(raw, *LINE_KEY).withColumn(
        "parsed", explode(array(parsed))
    )


def line_total() -> Column:
    """Compute a parsed row's discounted amount plus tax using exact arithmetic, then round to cents."""
    exact_total = expr(
        "parsed.quantity * parsed.unit_price * (1 - parsed.discount_pct) + parsed.tax_amount"
    )
    return exact_total.cast("decimal(28,2)")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Return typed rows with a complete key and four parseable numbers. Invalid dates become null; the row is kept."""
    return (
        with_parsed_numbers(raw)
        .filter(ACCEPTED_CONDITION)
        .select(
            *LINE_KEY,
            iso_date("dt").alias("order_date"),
            "product_id",
            "customer_id",
            "channel",
            "parsed.*",
            line_total().alias("line_total"),
            "landing_date",
        )
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_lines` drops, with the invalid columns listed in ``reasons``."""
    reasons = concat_ws(
        ",", *(when(isnull(field), name) for name, field in REQUIRED.items())
    )
    return (
        with_parsed_numbers(raw)
        .filter(f"NOT ({ACCEPTED_CONDITION})")
        .withColumn("reasons", reasons)
        .drop("parsed")
    )


def report_dropped_lines(raw: DataFrame, accepted_count: int) -> LineCounts:
    """Log how many rows :func:`clean_lines` dropped, given the ``accepted_count`` observed during a write.

    This avoids reparsing, and the total row count comes from Parquet metadata.
    """
    total = raw.count()
    counts = LineCounts(total, total - accepted_count)
    level = logging.WARNING if counts.dropped else logging.INFO
    log.log(
        level,
        "dropped %d of %d order lines as unreadable",
        counts.dropped,
        counts.total,
    )
    return counts


def repartition_by_line_key(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Repartition the lines cleaned from ``raw`` by key, into partitions small enough to deduplicate in memory."""
    return repartition_by_key(lines, raw.dropna(subset=list(LINE_KEY)), *LINE_KEY)


def current_lines(raw: DataFrame, columns: Collection[str] = PRECEDENCE) -> DataFrame:
    """Return the latest cleaned row for each line, with its key and at least the requested ``columns``."""
    # Tie-breakers after the last requested column cannot affect the result, so drop them before the shuffle.
    prefix_length = 1 + max(
        (index for index, name in enumerate(PRECEDENCE) if name in columns), default=0
    )
    cleaned = clean_lines(raw).drop(*PRECEDENCE[prefix_length:])
    return keep_greatest(
        repartition_by_line_key(cleaned, raw), LINE_KEY, PRECEDENCE[:prefix_length]
    )


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines with their totals, including duplicates, and log the dropped row count."""
    raw = read_raw(spark, data_dir, "raw_order_items")
    lines, metrics = materialize_measured(clean_lines(raw), rows=count("*"))
    report_dropped_lines(raw, metrics["rows"])
    return lines
