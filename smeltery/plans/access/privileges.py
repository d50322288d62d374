"""Effective privileges per account, and audits for unused grants and unauthorized reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    struct,
    substring_index,
    to_json,
)

from smeltery.operators.dedup import keep_least
from smeltery.operators.joins import (
    many_to_many_join,
    lookup,
    left_join_lookup,
    matching,
    anti_join,
)
from smeltery.operators.windows import as_of
from smeltery.plans.access.audit import (
    get_grant_changes,
    get_active_grants,
    filter_successful_events,
    deduplicate_events,
)
from smeltery.plans.access.groups import (
    get_group_names,
    memberships,
    build_membership_history,
)
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize


def privileges_per_account(grants: DataFrame, direct_members: DataFrame) -> DataFrame:
    """Return each account's privileges, with the nearest grantee providing each one and its distance in ``hops``."""
    members = materialize(
        memberships(direct_members).withColumnRenamed("group_name", "grantee")
    )
    grants = materialize(grants)
    direct_grants = grants.withColumns({"member_name": col("grantee"), "hops": lit(0)})
    account_grants = anti_join(
        direct_grants.unionByName(many_to_many_join(members, grants, "grantee")),
        get_group_names(direct_members),
        "member_name",
    )
    nearest = keep_least(
        account_grants, ["member_name", "object_name", "privilege"], ["hops", "grantee"]
    )
    return nearest.selectExpr(
        "member_name AS principal",
        "object_name",
        "privilege",
        "grantee AS granted_to",
        "hops",
    )


def find_unauthorized_reads(
    events: DataFrame, membership_periods: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return successful reads where, at read time, neither the principal nor their groups had SELECT on the table.

    ``by_owner`` indicates whether the principal or one of those groups owns the table, its schema or its catalog.
    """
    successful_reads = filter_successful_events(events, "readTable").dropna(
        subset=["principal", "object_name"]
    )
    reads = deduplicate_events(
        successful_reads, "principal", "object_name", "event_time"
    )
    grant_key = to_json(array("object_name", "grantee")).alias("right")
    state = expr(
        "struct(event_time, event_id, action_name = 'grant' AS granted) AS state"
    )
    states = materialize(
        get_grant_changes(events)
        .filter("privilege = 'SELECT'")
        .select(grant_key, "event_time", state)
    )

    valid_at_read_time = (
        "valid_from <= event_time AND (event_time < valid_to) IS NOT FALSE"
    )
    grantee_reads = _expand_reads_by_grantee(
        reads, build_membership_history(membership_periods), valid_at_read_time
    )
    candidate_reads = materialize(
        matching(
            grantee_reads.select("event_id", "event_time", grant_key), states, "right"
        )
    )
    authorized_reads = as_of(
        candidate_reads, states, "right", "event_time", "state"
    ).filter("state.granted")

    scope = explode(
        array(
            "object_name",
            *(substring_index("object_name", ".", depth) for depth in (1, 2))
        )
    )
    owned_scopes = owners.selectExpr(
        "object_name AS scope", "lower(owner_name) AS holder"
    )
    read_scopes = grantee_reads.select(
        "event_id", lower("grantee").alias("holder"), scope.alias("scope")
    )
    owner_reads = matching(read_scopes, owned_scopes, "scope", "holder")
    owner_flags = owner_reads.select("event_id", lit(True).alias("by_owner")).distinct()
    return lookup(
        anti_join(reads, authorized_reads, "event_id"), owner_flags, "event_id"
    ).fillna({"by_owner": False})


def _expand_reads_by_grantee(
    reads: DataFrame, members: DataFrame, membership_filter: str = "true"
) -> DataFrame:
    """Expand each read to one row per ``grantee``: the ``principal`` itself and each of its groups."""
    groups = members.withColumnsRenamed(
        {"member_name": "principal", "group_name": "grantee"}
    )
    group_reads = (
        left_join_lookup(reads, groups, "principal")
        .filter("grantee IS NOT NULL")
        .filter(membership_filter)
    )
    return group_reads.select(*reads.columns, "grantee").union(
        reads.withColumn("grantee", col("principal"))
    )


def _get_grant_start_times(changes: DataFrame) -> DataFrame:
    """Return the first grant time after the last revoke, per object and grantee. Repeated grants do not reset it."""
    position = struct("event_time", "event_id")
    keys = ("object_name", "grantee")
    last_revokes = (
        changes.filter("action_name = 'revoke'")
        .groupBy(*keys)
        .agg(F.max(position).alias("revoked"))
    )
    active_grants = lookup(changes, last_revokes, *keys).filter(
        isnull("revoked") | (position > col("revoked"))
    )
    return active_grants.groupBy(*keys).agg(F.min("event_time").alias("held_since"))


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current privileges of each user and service, including those inherited from nested groups."""
    grants = get_active_grants(read_raw(spark, data_dir, "audit_events"))
    return privileges_per_account(grants, read_raw(spark, data_dir, "group_members"))


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revocation candidates: SELECT grants unused by the grantee and its members since they took effect."""
    events = read_raw(spark, data_dir, "audit_events")
    last_read = F.max("event_time").alias("event_time")
    keys = ("object_name", "grantee")
    reads = (
        filter_successful_events(events, "readTable")
        .groupBy("principal", "object_name")
        .agg(last_read)
    )
    usage = (
        _expand_reads_by_grantee(
            reads, memberships(read_raw(spark, data_dir, "group_members"))
        )
        .groupBy(*keys)
        .agg(last_read)
    )
    grants = get_active_grants(events).filter("privilege = 'SELECT'").drop("privilege")
    dated_grants = lookup(
        grants,
        _get_grant_start_times(
            get_grant_changes(events).filter("privilege = 'SELECT'")
        ),
        *keys
    )
    return (
        lookup(dated_grants, usage, *keys)
        .filter("event_time IS NULL OR event_time < held_since")
        .drop("event_time")
    )


def reads_without_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads with no logged grant per principal and table, including owner reads, which a revoke cannot block."""
    sources = (
        read_raw(spark, data_dir, name)
        for name in ("audit_events", "membership_periods", "object_owners")
    )
    return (
        find_unauthorized_reads(*sources)
        .groupBy("principal", "object_name")
        .agg(
            count("*").alias("read_count"),
            count_if("by_owner").alias("owner_reads"),
            F.max("event_time").alias("last_read_at"),
        )
    )
