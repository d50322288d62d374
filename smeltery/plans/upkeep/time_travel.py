"""Time travel: list, read and restore earlier table versions."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Context, Decimal
from itertools import groupby, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from smeltery.environment import Environment
from smeltery.functions.totals import sum_money
from smeltery.operators.changes import change_feed, diff_versions
from smeltery.operators.maintenance import describe_commits
from smeltery.plans.loads import split_into_loads, split_off_last_day
from smeltery.plans.silver.fact import load_lines, new_fact_table
from smeltery.plans.silver.lines import LINE_KEY
from smeltery.session import small_frame
from smeltery.sources.raw import read_raw
from smeltery.sources.table import NO_DATA_CHANGE_OPERATIONS, Table, file_group

# Replay defaults: the last landing date of each load except the final one, the commit time of each load,
# and the timestamp for as-of reads.
HALF_MONTH_ENDS = (
    date(2025, 11, 15),
    date(2025, 11, 30),
    date(2025, 12, 15),
    date(2025, 12, 31),
)
LOAD_DAYS = ((2025, 11, 16), (2025, 12, 1), (2025, 12, 16), (2026, 1, 2), (2026, 2, 1))
LOAD_TIMES = tuple(datetime(*day, hour=2, tzinfo=UTC) for day in LOAD_DAYS)
AFTER_NEW_YEAR = datetime(2026, 1, 2, tzinfo=UTC)


def replay_loads(
    loads: Sequence[DataFrame],
    commit_times: Iterable[datetime | None] = repeat(None),
    fact: Table | None = None,
) -> Table:
    """Merge raw lines into a fact table (a new one by default), committing one version per load, even if empty."""
    fact = fact or new_fact_table(loads[0].sparkSession)
    for load_df, commit_time in zip(loads, commit_times, strict=False):
        load_lines(fact, load_df, at=commit_time)
    return fact


def describe_history(fact: Table) -> DataFrame:
    """Return the commit metadata, row count and revenue of each readable version.

    Totals are running sums of the loads' commit metrics, so a history of only loads reads no data files. A
    version is scanned only if another kind of write changed its data or it is the first after an expiry.
    """
    totals = []
    previous_version_no = -1
    row_count = 0
    revenue = Decimal(0)
    for version in fact.versions():
        is_consecutive = version.number == previous_version_no + 1
        if is_consecutive and "revenue_change" in version.summary:
            row_count += version.counts["inserted"]
            revenue = Context(prec=38).add(
                revenue, Decimal(version.summary["revenue_change"])
            )
        elif not (is_consecutive and version.operation in NO_DATA_CHANGE_OPERATIONS):
            row_count, revenue = (
                fact.read(version).agg(count("*"), sum_money("line_total")).first()
            )
        totals.append((previous_version_no := version.number, row_count, revenue))
    totals = small_frame(
        fact.spark, totals, "version_no int, total_rows bigint, revenue decimal(38,2)"
    )
    metrics = ("inserted_rows", "updated_rows", "total_rows", "revenue")
    return (
        describe_commits(fact)
        .join(totals, "version_no")
        .select("version_no", "operation", *metrics, "committed_at")
    )


def backfill_snapshots(table: Table, df: DataFrame, date_col: str) -> None:
    """Commit each daily snapshot as a version that replaces the previous one, timestamped at 00:00 UTC that day.

    The files for all days are written in one pass; each version then references only its own day's files.
    """
    base = table.latest()
    draft = table.draft(
        base,
        "REPLACE",
        df.hint("rebalance", date_col),
        replaces=base.folders,
        files_by=date_col,
    )
    files = table.files(draft)
    for date_str, day_files in groupby(sorted(files), file_group):
        pruned = table.without(draft, files.keys() - day_files)
        snapshot = base.successor(
            "REPLACE",
            columns=pruned.columns,
            folders=pruned.folders,
            dropped=pruned.dropped,
        )
        base = table.commit(
            snapshot, at=datetime.fromisoformat(date_str).replace(tzinfo=UTC)
        )


def undo_last_load(fact: Table) -> DataFrame:
    """Restore the previous version as a new commit. Return the lines that were removed or reverted."""
    rolled_back_version = fact.latest()
    changes_df = diff_versions(
        fact,
        rolled_back_version,
        fact.restore(rolled_back_version.number - 1),
        LINE_KEY,
    )
    before, after = (
        col(name).dropFields("landing_date") for name in ("before", "after")
    )
    return changes_df.filter(~before.eqNullSafe(after)).selectExpr(
        *LINE_KEY,
        "IF(after IS NULL, 'removed', 'reverted') AS effect",
        "before.line_total AS undone_total",
        "after.line_total AS restored_total",
    )


def table_version_history(
    spark: SparkSession, data_dir: str, load_ends: Sequence[date] = HALF_MONTH_ENDS
) -> DataFrame:
    """Load a fact table incrementally and return its version history with insert and update counts."""
    loads = split_into_loads(read_raw(spark, data_dir, "raw_order_items"), load_ends)
    return describe_history(replay_loads(loads))


def read_version_as_of(
    spark: SparkSession,
    data_dir: str,
    version_no: int = 3,
    load_ends: Sequence[date] = HALF_MONTH_ENDS,
) -> DataFrame:
    """Merge all loads, then read the fact table as of the given version."""
    fact = replay_loads(
        split_into_loads(read_raw(spark, data_dir, "raw_order_items"), load_ends)
    )
    return fact.read(fact.version(version_no))


def read_timestamp_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime = AFTER_NEW_YEAR
) -> DataFrame:
    """Return the product snapshot as of a timestamp with its version number, or no rows if none existed yet."""
    snapshots_df = read_raw(spark, data_dir, "product_snapshots")
    products = Environment.scratch(spark).table("bronze_product_snapshots")
    backfill_snapshots(products, snapshots_df, "snapshot_date")
    version = products.version_at(timestamp)
    if version is None:
        return snapshots_df.limit(0).selectExpr("CAST(NULL AS int) AS version_no", "*")
    return products.read(version).select(lit(version.number).alias("version_no"), "*")


def rollback_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the merge of the last daily file and return the affected lines."""
    return undo_last_load(
        replay_loads(split_off_last_day(read_raw(spark, data_dir, "raw_order_items")))
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines inserted or updated by the last daily file, for consumers that replicate the fact table."""
    fact = replay_loads(
        split_off_last_day(read_raw(spark, data_dir, "raw_order_items"))
    )
    before, after = fact.versions()
    return change_feed(fact, before, after, LINE_KEY)
