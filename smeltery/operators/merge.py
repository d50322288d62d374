"""Row-level changes to stored tables: merge, update, delete and partial replace.

Each operation finds the files that contain affected rows, rewrites only those, and commits once. If the
affected keys are small enough to broadcast, the other rows in those files are copied without a shuffle.
A merge broadcasts only a bitmap of the keys, so most rows skip the shuffle even for much larger key sets.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    isnotnull,
    lit,
    struct,
    when,
)

from smeltery.operators.dedup import find_duplicate_keys
from smeltery.operators.joins import lookup, matching, anti_join, sift
from smeltery.sizing import fits_broadcast
from smeltery.sources.scratch import materialize, transient_steps
from smeltery.sources.table import Table
from smeltery.sources.versions import Version

Transform = Callable[[DataFrame], DataFrame]


class MergeKeyError(ValueError):
    """The merge source contains a duplicate key or a null in a key column."""


class SourceTransforms(NamedTuple):
    """Transforms that build the merge source from any subset of a scan. Both may drop rows but must not change keys."""

    grouped: Transform
    """Returns at most one row per key."""
    single: Transform
    """Returns the same rows without a shuffle, for input with no duplicate keys."""


class _RewritePlan(NamedTuple):
    """The files a merge replaces, the old/new row pairs with their outcomes, and the rows that bypass the shuffle."""

    touched: list[str]
    pairs: DataFrame
    bystanders: DataFrame | None = None


def merge(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    at: datetime | None = None,
    **options,
) -> Version:
    """Upsert the source and commit; see :func:`draft_merge`. ``at`` sets the commit timestamp for a backfill."""
    return table.commit(draft_merge(table, source, keys, **options), at)


def draft_merge(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    precedence: Sequence[str] = (),
    allow_new_columns: bool = False,
    search_files: bool = True,
    key_scan: DataFrame | None = None,
    recipe: SourceTransforms | None = None,
    notes: Mapping[str, str] | None = None,
    unstored: Sequence[str] = (),
    on_changes: Callable[[DataFrame], object] | None = None,
    **options,
) -> Version:
    """Write an uncommitted table version with matched keys updated and new keys inserted.

    No rows are deleted, and the table is created if it does not exist. The draft records ``inserted``
    and ``updated`` row counts. Duplicate or null source keys raise :class:`MergeKeyError`, even on the
    initial load, because a rerun could not match them.

    :param precedence: if given, a target row is kept when its values in these columns are greater than
        the source's (nulls sort lowest). This allows batches to arrive out of order.
    :param allow_new_columns: add the source's extra columns to the table schema, null in other rows.
    :param search_files: find the files that contain source keys, regardless of table size. Disable only
        for a source that is known to cover the whole table. All target rows are then compared with
        it, and only files with changed rows are rewritten.
    :param key_scan: stored rows containing a superset of the source keys. Used to find the affected files,
        so that an expensive source is written directly to the table without being materialized first.
    :param recipe: transforms that build the rows to merge from the source, which must then be a scan whose
        keys are cheap to read. Rows with a unique, unmatched key are inserted without a shuffle by key.
    :param notes: SQL expressions over each key's ``_old`` and ``_new`` structs and ``_changed`` flag. The
        results become fields of the ``_outcome`` column, for use in the ``summarize`` aggregates.
    :param unstored: source columns that ``notes`` can reference by name but that are not written.
    :param on_changes: called before the write with the new rows (``sign`` 1) and the rows they
        replace (``sign`` -1).
    :param options: passed to :meth:`Table.draft`, such as ``progress`` and ``summarize``.
    """
    base = table.latest()
    split_scan = recipe is not None and search_files and not on_changes
    if recipe:
        key_scan = source
        source = (recipe.single if split_scan else recipe.grouped)(source)
    base.check_fit(source.drop(*unstored), allow_new_columns)
    columns = base.columns | dict(source.drop(*unstored).dtypes)
    target = dataclasses.replace(base, columns=columns)
    add_outcome = partial(
        _with_outcome, keys=keys, precedence=precedence, notes=notes or {}
    )
    with transient_steps(table.spark):
        if split_scan:
            affected_files, pairs, passthrough_df = _rewrite_files_from_split_scan(
                table, target, key_scan, recipe, keys, add_outcome
            )
        elif base.folders and search_files and key_scan is not None and not on_changes:
            affected_files, pairs, passthrough_df = _rewrite_files_in_one_pass(
                table, target, source, key_scan, keys, add_outcome
            )
        elif base.folders:
            plan_rewrite = (
                _rewrite_files_with_keys
                if search_files
                else _rewrite_files_with_changes
            )
            affected_files, pairs, passthrough_df = plan_rewrite(
                table, target, source, keys, add_outcome
            )
        else:
            prepare = _prepare_source_for_reuse if on_changes else _prepare_source
            affected_files, pairs, passthrough_df = _RewritePlan(
                [], add_outcome(_mark_unmatched(prepare(source, keys, target)))
            )
        if on_changes:
            changes_df = pairs.filter("_changed").selectExpr(
                *keys, "stack(2, 1, _new, -1, _old) AS (sign, _row)"
            )
            on_changes(
                changes_df.filter("_row IS NOT NULL").select(*keys, "_row.*", "sign")
            )
        select_exprs = (
            f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns
        )
        output_df = table.arrange(pairs.selectExpr(*select_exprs, "_outcome"))
        if passthrough_df is not None:
            output_df = output_df.unionByName(passthrough_df, allowMissingColumns=True)
        counters = {
            name: col(f"_outcome.{name}")
            for name in ("inserted", "updated", "bad_keys")
        }
        options |= {
            "replaces": affected_files,
            "count": counters,
            "omit": ["_outcome", "_in_place"],
            "arranged": True,
        }
        write_filter = (
            "_in_place IS NULL" if "_in_place" in output_df.columns else "true"
        )
        draft = table.draft(base, "MERGE", output_df, only=write_filter, **options)
    if draft.counts["bad_keys"]:
        table.discard(draft.folders.keys() - base.folders.keys())
        raise MergeKeyError(
            f"{table.name}: {draft.counts['bad_keys']} source keys are repeated or null"
        )
    return draft


def find_merge_conflicts(
    table: Table, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate source keys, each with a ``source_rows`` count and an ``in_target`` flag."""
    duplicate_keys = find_duplicate_keys(source, keys)
    target_keys = matching(
        table.read().select(*keys), duplicate_keys, *keys
    ).withColumn("_stored", lit(True))
    return lookup(duplicate_keys, target_keys, *keys).select(
        *keys,
        col("copies").alias("source_rows"),
        isnotnull("_stored").alias("in_target"),
    )


def update(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> Version:
    """Apply ``assignments`` to the rows that match ``condition``."""
    update_exprs = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    filter_affected = lambda df: df.filter(condition)
    apply_updates = lambda df: df.withColumns(update_exprs)
    return rewrite_affected_files(
        table,
        "UPDATE",
        filter_affected,
        apply_updates,
        arranged=update_exprs.keys().isdisjoint(table.row_order),
    )


def update_from(table: Table, corrections: DataFrame, key: str, **options) -> Version:
    """Update matching rows with the values in ``corrections``, which must have one row per key."""
    value_columns = [name for name in corrections.columns if name != key]
    update_exprs = {
        name: expr(f"IF(_new IS NULL, `{name}`, _new.`{name}`)")
        for name in value_columns
    }
    updates_df, is_broadcast = _broadcast_if_small(
        corrections.select(key, struct(*value_columns).alias("_new"))
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        return lookup(df, updates_df, key).withColumns(update_exprs).drop("_new")

    return rewrite_affected_files(
        table,
        "UPDATE",
        lambda df: matching(df, updates_df, key),
        apply_updates,
        arranged=is_broadcast,
        **options,
    )


def delete_matching(table: Table, doomed: DataFrame, *keys: str) -> Version:
    """Delete the rows whose key occurs in ``doomed``. Rows with a null key are kept."""
    doomed, is_broadcast = _broadcast_if_small(doomed.select(*keys))
    filter_affected = lambda df: matching(df, doomed, *keys)
    apply_deletes = lambda df: anti_join(df, doomed, *keys)
    return rewrite_affected_files(
        table, "DELETE", filter_affected, apply_deletes, arranged=is_broadcast
    )


def replace_where(
    table: Table, condition: Column, replacement_df: DataFrame, **options
) -> Version:
    """Overwrite the rows that match ``condition``. ``options`` are passed to :meth:`Table.draft`."""
    base = table.latest()
    base.check_fit(replacement_df)
    affected_files = table.files_holding(base, lambda df: df.filter(condition))
    output_df = (
        table.read(base, affected_files)
        .filter(~condition.eqNullSafe(True))
        .unionByName(replacement_df)
    )
    return table.commit(
        table.draft(
            base, "REPLACE WHERE", output_df, replaces=affected_files, **options
        )
    )


def rewrite_affected_files(
    table: Table,
    operation: str,
    filter_affected: Transform,
    transform: Transform,
    **options,
) -> Version:
    """Rewrite the files that contain affected rows using ``transform``. If there are none, no version is created."""
    base = table.latest()
    affected_files = table.files_holding(base, filter_affected)
    if not affected_files:
        return base
    output_df = transform(table.read(base, affected_files))
    base.check_fit(output_df)
    return table.commit(
        table.draft(
            base,
            operation,
            output_df.select(*base.columns),
            replaces=affected_files,
            **options,
        )
    )


def _broadcast_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    return (broadcast(df), True) if fits_broadcast(df) else (df, False)


def _filter_to_key_range(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Filter to the min/max key range of ``reference_df``. The predicate is pushed down to the scan."""
    min_key, max_key = reference_df.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    key_type = reference_df.schema[key].dataType
    return df.filter(
        col(key).between(lit(min_key).cast(key_type), lit(max_key).cast(key_type))
    )


def _find_candidate_keys(
    table: Table, base: Version, scan_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the target keys with their ``_file``, and the scan's keys, pruning most keys that cannot match.

    Pruning uses only the leading key column, so that all lines of an order share one bitmap entry.
    """
    target_keys = _filter_to_key_range(
        table.read_traced(base), scan_df, keys[0]
    ).select(*keys, "_file")
    source_keys = _filter_to_key_range(scan_df, target_keys, keys[0]).select(*keys)
    candidate_keys, _ = sift(target_keys, source_keys, keys[0])
    return candidate_keys, source_keys


def _find_matching_stored_keys(
    table: Table, base: Version, scan_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target keys found in the scan, with their ``_file``. Most other keys are pruned before the shuffle."""
    candidate_keys, source_keys = _find_candidate_keys(table, base, scan_df, keys)
    return candidate_keys.join(source_keys.distinct(), list(keys), "left_semi")


def _find_duplicate_or_matched_keys(
    source: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source keys that are duplicated or exist in the target, the latter with their ``_file``."""
    key_counts = source.groupBy(*keys).agg(count("*").alias("_copies"))
    return (
        key_counts.join(target_keys, list(keys), "left")
        .filter("_copies > 1 OR _file IS NOT NULL")
        .drop("_copies")
    )


def _rewrite_files_with_keys(
    table: Table,
    base: Version,
    source: DataFrame,
    keys: Sequence[str],
    judge: Transform,
) -> _RewritePlan:
    """Plan a merge that affects part of the table. Joins keys first, then full rows only for candidate matches."""
    source = materialize(source)
    # Pushing down the source's leading-key range lets the scan skip most of a large table.
    target_keys = _filter_to_key_range(table.read_traced(base), source, keys[0]).select(
        *keys, "_file"
    )
    conflict_keys = materialize(
        _find_duplicate_or_matched_keys(source, target_keys, keys)
    )
    affected_files = table.files_of(base, conflict_keys)
    target_candidates, passthrough_df = sift(
        table.read(base, affected_files), conflict_keys, *keys
    )
    source_candidates, inserts_df = sift(source, conflict_keys, *keys)
    value_struct = _values(base, keys)
    pairs = target_candidates.select(*keys, value_struct.alias("_old")).join(
        _prepare_source(source_candidates, keys, base), list(keys), "full"
    )
    return _RewritePlan(
        affected_files,
        judge(_union_inserts(pairs, inserts_df, value_struct)),
        passthrough_df,
    )


def _rewrite_files_from_split_scan(
    table: Table,
    base: Version,
    scan_df: DataFrame,
    recipe: SourceTransforms,
    keys: Sequence[str],
    judge: Transform,
) -> _RewritePlan:
    """Plan a merge whose source is built from a scan. Splits the scan first, so each row is transformed once."""
    value_struct = _values(base, keys)
    if not base.folders:
        source_candidates, inserts_df = sift(
            scan_df, materialize(find_duplicate_keys(scan_df, keys)), *keys
        )
        pairs = _mark_unmatched(
            _prepare_source(recipe.grouped(source_candidates), keys, base)
        )
        return _RewritePlan(
            [], judge(_union_inserts(pairs, recipe.single(inserts_df), value_struct))
        )
    candidate_keys, _ = _find_candidate_keys(table, base, scan_df, keys)
    conflict_keys = materialize(
        _find_duplicate_or_matched_keys(scan_df, candidate_keys, keys)
    )
    affected_files = table.files_of(base, conflict_keys)
    target_candidates, passthrough_df = sift(
        table.read(base, affected_files), conflict_keys, *keys
    )
    source_candidates, inserts_df = sift(scan_df, conflict_keys, *keys)
    prepared_df = _prepare_source(recipe.grouped(source_candidates), keys, base)
    pairs = prepared_df.join(
        target_candidates.select(*keys, value_struct.alias("_old")), list(keys), "full"
    )
    return _RewritePlan(
        affected_files,
        judge(_union_inserts(pairs, recipe.single(inserts_df), value_struct)),
        passthrough_df,
    )


def _rewrite_files_in_one_pass(
    table: Table,
    base: Version,
    source: DataFrame,
    key_scan: DataFrame,
    keys: Sequence[str],
    judge: Transform,
) -> _RewritePlan:
    """Plan a merge whose keys are known upfront. If the source was just grouped by them, the join reuses that shuffle."""
    matched_keys = materialize(_find_matching_stored_keys(table, base, key_scan, keys))
    affected_files = table.files_of(base, matched_keys)
    target_candidates, passthrough_df = sift(
        table.read(base, affected_files), matched_keys, *keys
    )
    target_df = target_candidates.select(*keys, _values(base, keys).alias("_old"))
    return _RewritePlan(
        affected_files,
        judge(_prepare_source(source, keys, base).join(target_df, list(keys), "full")),
        passthrough_df,
    )


def _rewrite_files_with_changes(
    table: Table,
    base: Version,
    source: DataFrame,
    keys: Sequence[str],
    judge: Transform,
) -> _RewritePlan:
    """Plan a merge whose source covers the table. Compares full rows once and passes only the changes downstream.

    An unchanged source row is reduced to its outcome and flagged ``_in_place``, so that it is still counted.
    """
    old_struct = _values(base, keys).alias("_old")
    target_df = table.read_traced(base).select(*keys, old_struct, "_file")
    compared_df = judge(
        _prepare_source(source, keys, base).join(target_df, list(keys), "left")
    )
    change_struct = when(
        col("_changed"), struct(*keys, "_old", "_new", "_file", "_changed")
    )
    outcomes_df = materialize(
        compared_df.select(change_struct.alias("_change"), "_outcome")
    )
    changes_df = outcomes_df.filter("_change._changed").selectExpr(
        "_change.*", "_change._new AS _row", "_outcome"
    )
    unchanged_df = outcomes_df.filter("_change._changed IS NULL").selectExpr(
        "_outcome", "true AS _in_place"
    )

    updates_df = changes_df.filter("_file IS NOT NULL")
    affected_files = table.files_of(base, updates_df)
    target_candidates, passthrough_df = sift(
        table.read(base, affected_files), updates_df, *keys
    )
    retained_df = target_candidates.select(*keys, old_struct).join(
        updates_df, [*keys, "_old"], "left_anti"
    )
    pairs = changes_df.unionByName(
        retained_df.withColumnRenamed("_old", "_row"), allowMissingColumns=True
    )
    return _RewritePlan(
        affected_files,
        pairs,
        passthrough_df.unionByName(unchanged_df, allowMissingColumns=True),
    )


def _values(base: Version, keys: Sequence[str]) -> Column:
    return expr(_struct_sql([name for name in base.columns if name not in keys]))


def _prepare_source(source: DataFrame, keys: Sequence[str], base: Version) -> DataFrame:
    """Return one row per source key with the ``_new`` struct, the ``_copies`` count and any source-only columns."""
    extra_aggs = (
        first(name).alias(name) for name in source.columns if name not in base.columns
    )
    return source.groupBy(*keys).agg(
        first(_values(base, keys)).alias("_new"),
        count("*").alias("_copies"),
        *extra_aggs,
    )


def _prepare_source_for_reuse(
    source: DataFrame, keys: Sequence[str], base: Version
) -> DataFrame:
    """Like :func:`_prepare_source`, for multiple consumers. Counts keys once and shuffles only possible duplicates."""
    source = materialize(source)
    duplicate_keys = materialize(
        source.groupBy(*keys).agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    duplicate_candidates, unique_df = sift(source, duplicate_keys, *keys)
    grouped_df = _prepare_source(duplicate_candidates, keys, base)
    unique_df = unique_df.withColumns({"_new": _values(base, keys), "_copies": lit(1)})
    return grouped_df.union(unique_df.select(*grouped_df.columns))


def _mark_unmatched(prepared_df: DataFrame) -> DataFrame:
    return prepared_df.selectExpr("*", "IF(false, _new, NULL) AS _old")


def _union_inserts(
    pairs: DataFrame, inserts_df: DataFrame, value_struct: Column
) -> DataFrame:
    """Append an unmatched pair for each row of ``inserts_df``, whose keys must be unique and absent from the target."""
    return pairs.union(
        _mark_unmatched(
            inserts_df.withColumns({"_new": value_struct, "_copies": lit(1)})
        ).select(*pairs.columns)
    )


def _with_outcome(
    pairs: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    notes: Mapping[str, str],
) -> DataFrame:
    """Add each key's merge outcome as ``_outcome`` and ``_changed``, and its resulting values as ``_row``."""
    precedence_sql = (
        f"{_struct_sql(precedence, '_new.')} >= {_struct_sql(precedence, '_old.')}"
        if precedence
        else "true"
    )
    null_key_sql = " OR ".join(f"`{key}` IS NULL" for key in keys)
    outcome_exprs = {
        "inserted": "_old IS NULL",
        "updated": "_old IS NOT NULL AND _wins",
        "bad_keys": f"_new IS NOT NULL AND (_copies > 1 OR {null_key_sql})",
        **notes,
    }
    resolved_df = pairs.withColumn(
        "_wins", expr(f"_new IS NOT NULL AND (_old IS NULL OR {precedence_sql})")
    )
    resolved_df = resolved_df.selectExpr(
        "*", "IF(_wins, _new, _old) AS _row", "_wins AND NOT _new <=> _old AS _changed"
    )
    return resolved_df.withColumn(
        "_outcome",
        struct(*(expr(sql).alias(name) for name, sql in outcome_exprs.items())),
    )


def _struct_sql(columns: Sequence[str], prefix: str = "") -> str:
    fields = ", ".join(f"{prefix}`{name}`" for name in columns)
    return f"struct({fields})"
