"""Maintain the customer table and its history from a CDC stream with duplicate and out-of-order events.

Changed customers are spread across all files, so both jobs append revisions instead of rewriting rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

from smeltery.environment import Environment
from smeltery.operators.dedup import keep_greatest
from smeltery.operators.joins import lookup
from smeltery.operators.revisions import compact_revisions_if_needed
from smeltery.plans.history.customers import (
    ATTRIBUTES,
    IS_DELETE,
    customer_versions,
    latest_changes,
)
from smeltery.sources.scratch import materialize, transient_steps
from smeltery.sources.table import Table
from smeltery.sources.versions import Version
from smeltery.streaming.batches import process_available


def apply_change_stream(
    env: Environment, initial_customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply each micro-batch of changes to the customer table and return the non-deleted customers.

    A deleted customer is kept as a tombstone with the delete's sequence number. Without it, an older
    change that arrives late would recreate the customer.

    :param initial_customers: one row per customer, stored on the first run only.
    """
    customers = env.table("silver_live_customers")
    if not customers.latest().exists:
        default_columns = {
            "loyalty_tier": lit(None).cast("string"),
            "last_change_seq": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        customers.replace(initial_customers.withColumns(default_columns))

    def process_batch(batch_df: DataFrame, position: Mapping[str, int]) -> None:
        new_revisions = latest_changes(batch_df).selectExpr(
            "customer_id",
            *ATTRIBUTES,
            "change_seq AS last_change_seq",
            f"{IS_DELETE} AS deleted",
        )
        customers.append(new_revisions, position)
        compact_revisions_if_needed(customers, _latest_customers)

    process_available(changes, env.checkpoint(customers.name), process_batch)
    return live_customers(customers.read())


def live_customers(revisions: DataFrame) -> DataFrame:
    """Return the current, non-deleted customers from the revisions written by :func:`apply_change_stream`."""
    return _latest_customers(revisions).filter("NOT deleted").drop("deleted")


def maintain_customer_history(
    env: Environment, initial_customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update the SCD Type 2 customer history after each micro-batch of changes and return it.

    All changes are retained in Bronze, because a no-op change can become relevant when an older one arrives late.

    :param initial_customers: one row per customer as of the start of the change log, stored on the first run only.
    """
    change_log = env.table("bronze_customer_updates")
    history = env.table("silver_customer_history")
    change_log.declare(changes.schema)
    snapshot = env.table("silver_initial_customers")
    initial_customers = (
        snapshot.read()
        if snapshot.latest().exists
        else snapshot.store(initial_customers)
    )

    def process_batch(batch_df: DataFrame, position: Mapping[str, int]) -> None:
        change_log.append(batch_df, position)
        catch_up_history(history, initial_customers, change_log)

    process_available(changes, env.checkpoint(history.name), process_batch)
    return live_history(
        history.read(catch_up_history(history, initial_customers, change_log))
    )


def live_history(revisions: DataFrame) -> DataFrame:
    """Return all customer versions from the revisions written by :func:`maintain_customer_history`."""
    return _latest_versions(revisions).drop("end_seq", "deleted", "revision", "holds")


def catch_up_history(
    history: Table, initial_customers: DataFrame, change_log: Table
) -> Version:
    """Incrementally update the history table from an append-only change log.

    A late-arriving change can split a version or invalidate later ones. Each customer with new changes is
    therefore replayed from the earliest of them, starting with the version in effect at that point. The replayed
    versions are appended, along with retractions of the old ones. Scans skip files of older changes and versions.
    """
    history_version = history.latest()
    log_version = change_log.latest()
    processed = change_log.version_named_in(history_version.built_from)
    inputs = {change_log.name: log_version.number}
    if not processed.exists:
        return history.replace(
            _as_base_revision(
                customer_versions(initial_customers, change_log.read(log_version))
            ),
            built_from=inputs,
        )
    replay_starts = (
        change_log.read_added(log_version, processed)
        .groupBy("customer_id")
        .agg(F.min("change_seq").alias("since"))
    )
    min_seq = replay_starts.agg(F.min("since")).first()[0]
    if min_seq is None:
        return history_version

    recent = history.read(history_version).filter(
        f"revision > 0 OR deleted OR end_seq IS NULL OR end_seq >= {min_seq}"
    )
    changes = lookup(
        change_log.read(log_version).filter(col("change_seq") >= min_seq),
        replay_starts,
        "customer_id",
    )
    with transient_steps(history.spark):
        existing = materialize(
            _latest_versions(
                lookup(recent, replay_starts, "customer_id").filter("since IS NOT NULL")
            )
        )
        replayed, retracted = _replay_changes(
            existing, changes.filter("change_seq >= since")
        )
        revised = replayed.withColumn("holds", lit(True)).unionByName(
            retracted.withColumn("holds", lit(False))
        )
        history.append(
            revised.withColumn("revision", lit(log_version.number)), built_from=inputs
        )
    return compact_revisions_if_needed(
        history, lambda revisions: _as_base_revision(_latest_versions(revisions))
    )


def _replay_changes(
    existing: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed versions and the ones they replace, from each customer's ``since`` sequence number."""
    is_affected = expr("end_seq IS NULL OR end_seq >= since")
    in_effect = existing.filter(is_affected).filter(
        "start_seq IS NULL OR start_seq < since"
    )
    seed_rows = in_effect.selectExpr(
        "customer_id", *ATTRIBUTES, "start_seq AS change_seq", "start_at AS changed_at"
    )
    version_offset = coalesce(
        F.min(when(is_affected, col("version_no"))) - 1, F.max("version_no")
    )
    offsets = existing.groupBy("customer_id").agg(version_offset.alias("settled"))
    replayed = lookup(customer_versions(seed_rows, changes), offsets, "customer_id")
    renumbered = replayed.withColumn(
        "version_no", col("version_no") + zeroifnull("settled")
    ).drop("settled")
    return renumbered, existing.filter(is_affected).select(*renumbered.columns)


def _latest_customers(revisions: DataFrame) -> DataFrame:
    return keep_greatest(revisions, ["customer_id"], ["last_change_seq"])


def _latest_versions(revisions: DataFrame) -> DataFrame:
    return keep_greatest(
        revisions, ["customer_id", "version_no"], ["revision", "holds"]
    ).filter("holds")


def _as_base_revision(versions: DataFrame) -> DataFrame:
    """Mark versions as revision 0, range-partitioned into open, superseded (ordered by age) and deleted."""
    sort_columns = ("deleted", "end_seq", "customer_id")
    sorted_versions = versions.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_versions.withColumns({"holds": lit(True), "revision": lit(0)})
