"""Audit log processing: typed events, recent activity, access reviews and active grants."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)

from smeltery.functions.json_objects import json_integer, parse_json_object, json_string
from smeltery.operators.dedup import keep_greatest
from smeltery.operators.joins import lookup
from smeltery.sources.raw import read_raw

# Event status codes.
STATUS_OK = 200
STATUS_DENIED = 403

LOOK_BACK = timedelta(minutes=15)
TEXT_PARAMETERS = ("client", "grantee", "privilege")
GRANT_KEY = ("object_name", "grantee", "privilege")


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event with its ID and the given columns. Assumes rows with the same ID are identical."""
    return events.select("event_id", *columns).distinct()


def filter_successful_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return the successful events for the given actions."""
    return events.filter(
        col("action_name").isin(*actions) & (col("status_code") == STATUS_OK)
    )


def parse_request_params(events: DataFrame) -> DataFrame:
    """Replace the JSON string ``request_params`` with ``params_state`` and typed columns."""
    # Without explode, Spark would inline this expression into every filter on it and parse the JSON repeatedly.
    parsed_params = explode(
        array(parse_json_object("request_params", [*TEXT_PARAMETERS, "rows"]))
    )
    params_state = (
        when(isnull("request_params"), "missing")
        .when(isnull("params"), "malformed")
        .otherwise("valid")
    )
    typed_columns = {
        "params_state": params_state,
        **{name: json_string(col("params")[name]) for name in TEXT_PARAMETERS},
        "rows_touched": json_integer(col("params")["rows"]),
    }
    return (
        events.withColumn("params", parsed_params)
        .withColumns(typed_columns)
        .drop("params", "request_params")
    )


def filter_recent_events(
    events: DataFrame, now: datetime | None = None, lookback: timedelta = LOOK_BACK
) -> DataFrame:
    """Return the events at or after ``now - lookback``. ``now`` defaults to the latest event time."""
    reference_time = (
        lit(now.isoformat()).cast("timestamp_ntz")
        if now
        else events.agg(F.max("event_time")).scalar()
    )
    return events.filter(col("event_time") >= reference_time - lit(lookback))


def summarize_reads(events: DataFrame, layer: str) -> DataFrame:
    """Count reads by outcome, and successful reads after a denial, per principal and table in a layer."""
    name_parts = split("object_name", r"\.")
    in_layer = (size(name_parts) == 3) & (get(name_parts, 1) == layer)
    reads = events.filter(in_layer & (col("action_name") == "readTable"))
    # A struct join key is never null, so reads with a null principal still match their denials.
    reads = reads.withColumn("access", struct("principal", "object_name"))
    is_allowed = col("status_code") == STATUS_OK
    is_denied = col("status_code") == STATUS_DENIED
    first_denials = (
        reads.filter(is_denied)
        .groupBy("access")
        .agg(F.min("event_time").alias("denied_at"))
    )
    enriched_reads = lookup(
        deduplicate_events(reads, "access", "status_code", "event_time"),
        first_denials,
        "access",
    )
    return enriched_reads.groupBy("access.principal", "access.object_name").agg(
        count_if(is_allowed).alias("allowed_reads"),
        count_if(is_denied).alias("denied_reads"),
        (count("*") - count_if(is_allowed | is_denied)).alias("other_reads"),
        F.min("denied_at").alias("first_denied_at"),
        count_if(is_allowed & expr("event_time > denied_at")).alias(
            "allowed_after_denial"
        ),
    )


def get_grant_changes(events: DataFrame) -> DataFrame:
    """Return the successful grant and revoke events with a non-null object, grantee and privilege."""
    return parse_request_params(
        filter_successful_events(events, "grant", "revoke")
    ).dropna(subset=GRANT_KEY)


def get_active_grants(events: DataFrame) -> DataFrame:
    """Return the latest successful grant per object, grantee and privilege, unless it was later revoked."""
    changes = get_grant_changes(events).select(
        *GRANT_KEY, "event_time", "event_id", "action_name", "principal"
    )
    latest_changes = keep_greatest(changes, GRANT_KEY, ["event_time", "event_id"])
    active_grants = latest_changes.filter("action_name = 'grant'")
    return active_grants.selectExpr(
        *GRANT_KEY, "event_time AS granted_at", "principal AS granted_by"
    )


def silver_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per audit event, with its parameters as typed columns and malformed payloads flagged."""
    events = read_raw(spark, data_dir, "audit_events")
    return parse_request_params(
        deduplicate_events(events, "event_time", "action_name", "request_params")
    )


def recent_audit_events(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the audit events from the last 15 minutes."""
    return filter_recent_events(read_raw(spark, data_dir, "audit_events"), now).select(
        "event_id", "event_time", "action_name"
    )


def bronze_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each principal's Bronze table reads: allowed, denied, and allowed after a denial."""
    return summarize_reads(read_raw(spark, data_dir, "audit_events"), "bronze")


def current_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active grants by replaying the audit log."""
    return get_active_grants(read_raw(spark, data_dir, "audit_events"))
