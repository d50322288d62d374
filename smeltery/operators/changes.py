"""Change data capture: derive current state, diffs and SCD Type 2 history from change logs and snapshots."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from smeltery.operators.dedup import keep_greatest
from smeltery.operators.joins import lookup
from smeltery.operators.merge import merge
from smeltery.operators.windows import MIN_SLICE_ROWS, SlicedWindow, hot_key_slices
from smeltery.sources.scratch import materialize
from smeltery.sources.table import Table
from smeltery.sources.versions import Version


def apply_change_log(
    initial: DataFrame,
    change_log: DataFrame,
    key: str,
    sequence_col: str,
    is_delete: Column,
) -> DataFrame:
    """Return each key's latest change by ``sequence_col``, or its initial row if unchanged. Omit deleted keys.

    Each change contains the full new row. Columns that exist only in the log are null for unchanged keys.
    """
    latest = keep_greatest(
        initial.unionByName(change_log, allowMissingColumns=True), [key], [sequence_col]
    )
    return latest.filter(~is_delete.eqNullSafe(True))


def build_scd2_from_log(
    initial: DataFrame,
    change_log: DataFrame,
    key: str,
    attributes: Sequence[str],
    sequence_col: str,
    time_col: str,
    is_delete: Column,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``start_seq``, ``start_at`` and ``end_at`` per key version.

    Initial rows have a null start, and open versions a null end. A delete closes the open version and is recorded
    in ``end_seq`` and ``deleted``. Duplicate events and updates that change no attribute are ignored.

    A sliced window scans its input twice, so both window inputs are materialized and the log is read only once.
    """
    state = struct(
        when(~is_delete.eqNullSafe(True), struct(*attributes)).alias("values")
    )
    events = initial.unionByName(change_log, allowMissingColumns=True).select(
        key, sequence_col, time_col, state.alias("state")
    )
    events = materialize(events.distinct())
    window = SlicedWindow(
        [key], sequence_col, hot_key_slices(events, key, sequence_col, min_slice_rows)
    )
    with_previous = window.with_columns(events, before=window.previous(col("state")))
    state_changes = materialize(
        with_previous.filter("NOT state <=> before").drop("before")
    )
    is_upsert = isnotnull("state.values")
    end = struct(
        col(time_col).alias("end_at"),
        col(sequence_col).alias("end_seq"),
        (~is_upsert).alias("deleted"),
    )
    versions = window.with_columns(
        state_changes,
        opened=window.running_sum(is_upsert.cast("int")),
        end=window.following(end),
    )
    return versions.filter(is_upsert).select(
        key,
        col("opened").cast("int").alias("version_no"),
        "state.values.*",
        col(sequence_col).alias("start_seq"),
        col(time_col).alias("start_at"),
        "end.*",
    )


def diff_snapshots(
    snapshots: DataFrame, key: str, date_col: str, dates: DataFrame | None = None
) -> DataFrame:
    """Return the changes between consecutive full snapshots, each labelled with its ``operation``.

    ``snapshots`` has one row per date and key. The first snapshot is all inserts, and deletes carry the last known
    values. All consecutive pairs are compared in one window, in which a key has at most one row per snapshot.

    :param dates: a DataFrame with the same dates that is cheaper to scan than ``snapshots``.
    """
    snapshot_dates = (
        (snapshots if dates is None else dates)
        .agg(sort_array(collect_set(date_col)).alias("dates"))
        .select("dates", posexplode("dates").alias("_snapshot", date_col))
        .select(
            date_col, "_snapshot", expr("get(dates, _snapshot + 1)").alias("_next_date")
        )
    )
    values = struct(
        *(name for name in snapshots.columns if name not in (key, date_col))
    )
    window = Window.partitionBy(key).orderBy("_snapshot")
    with_adjacent = lookup(snapshots, snapshot_dates, date_col).select(
        key,
        date_col,
        "_next_date",
        values.alias("_values"),
        lag(values).over(window).alias("_previous_values"),
        lag("_snapshot")
        .over(window)
        .eqNullSafe(col("_snapshot") - 1)
        .alias("_in_previous"),
        lead("_snapshot")
        .over(window)
        .eqNullSafe(col("_snapshot") + 1)
        .alias("_in_next"),
    )
    upsert_op = expr(
        "CASE WHEN NOT _in_previous THEN 'INSERT' WHEN _values != _previous_values THEN 'UPDATE' END"
    )
    delete_op = expr(
        "CASE WHEN NOT _in_next AND _next_date IS NOT NULL THEN 'DELETE' END"
    )
    operations = stack(lit(2), date_col, upsert_op, "_next_date", delete_op).alias(
        date_col, "operation"
    )
    changes = with_adjacent.select(operations, key, "_values").filter(
        "operation IS NOT NULL"
    )
    return changes.select(date_col, key, "operation", "_values.*")


def build_scd2_from_changes(changes: DataFrame, key: str, date_col: str) -> DataFrame:
    """Build an SCD Type 2 history from :func:`diff_snapshots`. ``start_at`` is inclusive and ``end_at`` exclusive."""
    periods = changes.withColumns(
        {
            "start_at": col(date_col),
            "end_at": lead(date_col).over(Window.partitionBy(key).orderBy(date_col)),
        }
    )
    return periods.filter("operation != 'DELETE'").drop(date_col, "operation")


def merge_scd2_snapshot(
    history: Table, snapshot: DataFrame, key: str, snapshot_date: datetime.date
) -> Version:
    """Merge a full snapshot into a stored :func:`build_scd2_from_changes` history without reading earlier snapshots.

    Closes the periods of changed and deleted keys, and opens periods for changed and new keys. This is a no-op
    if the snapshot is not newer than the last one merged by this function.
    """
    progress = {"snapshot day": snapshot_date.toordinal()}
    base = history.latest()
    if base.has_applied(progress):
        return base
    attributes = [name for name in snapshot.columns if name != key]
    opened = snapshot.withColumns(
        {"start_at": lit(snapshot_date), "end_at": lit(None).cast("date")}
    )
    if not base.exists:
        return merge(history, opened, [key, "start_at"], progress=progress)

    def pack_period(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            key,
            struct(struct(*attributes).alias("values"), "start_at", "end_at").alias(
                alias
            ),
        )

    closed = (
        history.read(base)
        .filter("end_at IS NULL")
        .withColumn("end_at", lit(snapshot_date))
    )
    changed = (
        pack_period(closed, "_old")
        .join(pack_period(opened, "_new"), key, "full")
        .filter("NOT _old.values <=> _new.values")
    )
    periods = changed.select(key, inline(array_compact(array("_old", "_new"))))
    return merge(
        history,
        periods.select(key, "values.*", "start_at", "end_at"),
        [key, "start_at"],
        progress=progress,
    )


def diff_versions(
    table: Table, old_version: Version, new_version: Version, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two versions, with ``before`` and ``after`` structs.

    A struct is null if the key is missing from that version. Files shared by both versions are skipped.
    """
    values = struct(*(name for name in new_version.columns if name not in keys))
    # Read both versions with the newer schema so the structs stay comparable after a column is added.
    before = table.read(new_version, table.paths(old_version, new_version)).select(
        *keys, values.alias("before")
    )
    after = table.read_unshared(new_version, old_version).select(
        *keys, values.alias("after")
    )
    return before.join(after, list(keys), "full").filter("NOT before <=> after")


def find_changed_groups(
    table: Table,
    old_version: Version,
    new_version: Version,
    group_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the ``group_col`` values whose rows differ in ``compare_cols`` between two versions.

    Each group is pre-aggregated to a sum of 64-bit row hashes during the scan, so only partial sums are shuffled.
    """
    # xxhash64 skips nulls, so include null flags to detect a value moving from one column to the next.
    row_hash = xxhash64(*compare_cols, *map(isnull, compare_cols)).cast("decimal(20,0)")
    hash_deltas = (
        signed_changes(table, old_version, new_version)
        .groupBy(group_col)
        .agg(F.sum(col("sign") * row_hash).alias("_sum"))
    )
    return hash_deltas.filter("_sum != 0").select(group_col)


def change_feed(
    table: Table, old_version: Version, new_version: Version, keys: Sequence[str]
) -> DataFrame:
    """Return the row-level changes between two versions, each with its ``change_type``.

    The type is ``insert``, ``delete``, or the pair ``update_before`` and ``update_after``.
    """
    row_images_expr = """
        stack(2,
            IF(after IS NULL, 'delete', 'update_before'), before,
            IF(before IS NULL, 'insert', 'update_after'), after
        ) AS (change_type, image)
    """
    changes = diff_versions(table, old_version, new_version, keys).selectExpr(
        *keys, row_images_expr
    )
    return changes.filter("image IS NOT NULL").select("change_type", *keys, "image.*")


def signed_changes(
    table: Table, old_version: Version, new_version: Version
) -> DataFrame:
    """Return rows added between two versions with ``sign`` 1, and rows removed with ``sign`` -1.

    Unchanged rows in rewritten files appear with both signs, so they cancel in any signed sum.
    """
    added = table.read_unshared(new_version, old_version).withColumn("sign", lit(1))
    if not old_version.exists:
        return added
    removed = table.read_unshared(old_version, new_version).withColumn("sign", lit(-1))
    return added.unionByName(removed, allowMissingColumns=True)
