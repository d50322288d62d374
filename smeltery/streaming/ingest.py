"""Exactly-once ingestion of daily order line CSV files into the append-only Bronze table."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from smeltery.environment import BRONZE_LINES, Environment
from smeltery.functions.dates import iso_date
from smeltery.sources.csv_records import (
    RAW_RECORD,
    files_by_header,
    header_candidates,
    validate_records,
    read_records,
)
from smeltery.sources.raw import SCHEMAS, declared_columns, with_missing_columns
from smeltery.sources.scratch import cached
from smeltery.sources.table import Table
from smeltery.sources.versions import SchemaError, Version
from smeltery.streaming.batches import file_stream, process_available

log = logging.getLogger(__name__)

MALFORMED_LINES = "bronze_malformed_order_items"
# Reserved columns: the job adds them, so source files must not contain them.
ADDED_COLUMNS = {"source_file", "ingested_at", RAW_RECORD, "reason"}


def ingest_order_lines(
    env: Environment,
    files_per_batch: int | None = None,
    allow_new_columns: bool = False,
) -> Version:
    """Append unprocessed landing files to Bronze, adding ``source_file`` and ``ingested_at``.

    Columns are matched by name using each file's header, and missing columns are filled with nulls.
    The first load determines the table schema. A later file with a new column evolves the schema if
    ``allow_new_columns`` is set. Otherwise :class:`SchemaError` is raised, and the file stays pending until
    a run allows it.

    No cleaning happens here. Records with the wrong number of fields, a non-numeric key or an invalid
    ``landing_date`` are quarantined in ``MALFORMED_LINES`` with their raw text. Files without that
    column use the date in the file or parent folder name, falling back to the file's modification date.
    """
    landing = env.landing("order_items")
    bronze = env.table(BRONZE_LINES)
    quarantine = env.table(MALFORMED_LINES)
    env.storage.make_folder(landing)
    if not bronze.latest().exists:
        bronze.declare(
            StructType.fromDDL(
                f"{SCHEMAS['raw_order_items']}, source_file string, ingested_at timestamp"
            )
        )
    quarantine_schema = StructType.fromDDL(
        f"landing_date date, {RAW_RECORD} string, reason string, source_file string"
    )
    quarantine.declare(quarantine_schema)

    def process_batch(lines: DataFrame, position: Mapping[str, int]) -> None:
        paths_by_header = files_by_header(lines, "order_id")
        if not paths_by_header:
            return
        _check_columns(paths_by_header, bronze.latest(), allow_new_columns)
        dfs = (
            _read_files_with_header(env.spark, header, paths)
            for header, paths in paths_by_header.items()
        )
        with cached(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        ) as records:
            loaded = _append_well_formed(bronze, records, position).counts.get(
                "written", 0
            )
            malformed = records.filter("reason IS NOT NULL").select(
                *quarantine_schema.names
            )
            rejected = quarantine.append(malformed, position).counts.get("written", 0)
        log.log(
            logging.WARNING if rejected else logging.INFO,
            "loaded %d records and quarantined %d",
            loaded,
            rejected,
        )

    stream = file_stream(env.spark, landing, "text", "value string", files_per_batch)
    process_available(
        header_candidates(stream, "order_id"),
        env.checkpoint(bronze.name),
        process_batch,
    )
    return bronze.latest()


def _check_columns(
    paths_by_header: Mapping[Sequence[str], list[str]],
    version: Version,
    allow_new_columns: bool,
) -> None:
    for header, paths in paths_by_header.items():
        if reserved := ADDED_COLUMNS.intersection(header):
            raise SchemaError(f"{paths[0]} has the reserved columns {sorted(reserved)}")
        if (
            version.folders
            and not allow_new_columns
            and (new_columns := set(header) - version.columns.keys())
        ):
            raise SchemaError(
                f"{paths[0]} has the new columns {sorted(new_columns)}; allow them in order to load it"
            )


def _read_files_with_header(
    spark: SparkSession, header: Sequence[str], paths: Sequence[str]
) -> DataFrame:
    column_types = declared_columns("raw_order_items")
    records = read_records(
        spark, paths, {name: column_types.get(name, "string") for name in header}
    )
    path_date = regexp_extract(
        substring_index("_metadata.file_path", "/", -2), r".*(\d{4}-\d\d-\d\d)", 1
    )
    landing_date = coalesce(
        iso_date(path_date), to_date("_metadata.file_modification_time")
    )
    if "landing_date" in header:
        landing_date = when(isnull("reason"), col("landing_date")).otherwise(
            landing_date
        )
    validated = validate_records(records, required=["landing_date"])
    return validated.withColumns(
        {"landing_date": landing_date, "source_file": col("_metadata.file_path")}
    )


def _append_well_formed(
    bronze: Table, records: DataFrame, position: Mapping[str, int]
) -> Version:
    valid = (
        records.filter("reason IS NULL")
        .drop(RAW_RECORD, "reason")
        .withColumn("ingested_at", current_timestamp())
    )
    version = bronze.declare(valid.schema)
    return bronze.append(
        with_missing_columns(valid, version.columns), position, allow_new_columns=True
    )


def describe_runs(bronze: Table, run_versions: Sequence[Version]) -> DataFrame:
    """Count rows and orders per landing date and ingestion run, given the version returned by each run."""
    run_dfs = (
        bronze.read_added(current, previous).select(
            "landing_date", "order_id", lit(run_no).alias("run_no")
        )
        for run_no, (previous, current) in enumerate(
            pairwise([Version(), *run_versions]), start=1
        )
    )
    by_date_and_run = reduce(DataFrame.union, run_dfs).groupBy("landing_date", "run_no")
    return by_date_and_run.agg(
        count("*").alias("row_count"), count_distinct("order_id").alias("orders")
    )
