"""Registry of streaming jobs, each reading from a source folder and the environment's dimension tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.environment import Environment
from smeltery.plans.silver.dimensions import conform_customers
from smeltery.plans.silver.layer import StoredSilver
from smeltery.sources.csv_records import (
    PERMISSIVE_OPTIONS,
    RAW_RECORD,
    validate_records,
    record_schema,
)
from smeltery.sources.raw import SCHEMAS, declared_columns
from smeltery.streaming.audit import maintain_audit_windows
from smeltery.streaming.batches import file_stream, process_available
from smeltery.streaming.customers import apply_change_stream, maintain_customer_history
from smeltery.streaming.order_lines import maintain_category_revenue, merge_line_stream

Job = Callable[[Environment, DataFrame], DataFrame]

# Sequencing columns that order a stream's records. A record cannot be applied without them.
ORDERING = ("landing_date", "change_seq")


def _with_assortment(job: Callable[..., DataFrame]) -> Job:
    return lambda env, lines: job(env, lines, StoredSilver(env).assortment())


def _with_customers(job: Callable[..., DataFrame]) -> Job:
    return lambda env, changes: job(
        env, conform_customers(StoredSilver(env).raw("customers")), changes
    )


# Maps each job name to the source table that defines its input schema, and to the job function.
STREAM_JOBS: dict[str, tuple[str, Job]] = {
    "order-lines": ("raw_order_items", _with_assortment(merge_line_stream)),
    "category-revenue": (
        "raw_order_items",
        _with_assortment(maintain_category_revenue),
    ),
    "customers": ("customer_updates", _with_customers(apply_change_stream)),
    "customer-history": (
        "customer_updates",
        _with_customers(maintain_customer_history),
    ),
    "audit-windows": ("audit_events", maintain_audit_windows),
}


def run_stream(
    env: Environment,
    job: str,
    folder: str,
    source_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job on the new files in a folder and return its output table.

    Malformed CSV records never reach the job. They are quarantined with their raw text in ``bronze_malformed_<job>``.
    """
    source, run_job = STREAM_JOBS[job]
    if source_format != "csv":
        return run_job(
            env,
            file_stream(
                env.spark, folder, source_format, SCHEMAS[source], files_per_batch
            ),
        )
    schema = record_schema(declared_columns(source))
    records = validate_records(
        file_stream(
            env.spark, folder, "csv", schema, files_per_batch, **PERMISSIVE_OPTIONS
        ),
        ORDERING,
    )
    source_file = col("_metadata.file_path").alias("source_file")
    malformed = records.filter("reason IS NOT NULL").select(
        RAW_RECORD, "reason", source_file
    )
    quarantine = env.table(f"bronze_malformed_{job.replace('-', '_')}")
    process_available(malformed, env.checkpoint(quarantine.name), quarantine.append)
    return run_job(env, records.filter("reason IS NULL").drop(RAW_RECORD, "reason"))
