"""Read CSV files using each file's own header, without dropping or misparsing malformed records."""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    when,
)

from smeltery.sources.files import CSV_READ_OPTIONS
from smeltery.sources.versions import SchemaError

RAW_RECORD = "raw_record"
# With these options, Spark stores the text of any record that does not match the schema in RAW_RECORD.
PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RAW_RECORD,
    "columnPruning": "false",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}
QUOTED_FIELD = '(?<=^|,)"(?:[^"]++|"")*+"'


def header_candidates(lines_df: DataFrame, key: str) -> DataFrame:
    """Return the non-empty lines in the first block of each text file, in order, for :func:`files_by_header`.

    Lines that do not mention the ``key`` column are blanked so that they are aggregated before any shuffle.
    """
    text = when(col("value").rlike(f"(?i){key}"), col("value")).otherwise("")
    first_block_df = lines_df.filter("_metadata.file_block_start = 0 AND value != ''")
    return first_block_df.select("_metadata.file_path", text.alias("text"))


def files_by_header(
    candidates_df: DataFrame, key: str
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by the trimmed, lowercased column names in their headers.

    Raises :class:`SchemaError` unless each header has distinct, non-empty names that include ``key``.
    """
    numbered_df = candidates_df.withColumn("line_no", monotonically_increasing_id())
    distinct_lines_df = numbered_df.groupBy("file_path", "text").agg(
        F.min("line_no").alias("line_no")
    )
    paths_by_header = defaultdict(list)
    for path, header in sorted(
        distinct_lines_df.groupBy("file_path").agg(min_by("text", "line_no")).collect()
    ):
        names = tuple(name.strip().lower() for name in next(csv.reader([header])))
        if key not in names or len(set(names) - {""}) < len(names) or "`" in header:
            raise SchemaError(
                f"{path} does not begin with a header of distinct names that include {key}"
            )
        paths_by_header[names].append(unquote(path))
    return paths_by_header


def read_records(
    spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read CSV files that have the given columns and SQL types, in that order, for :func:`validate_records`."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    options = CSV_READ_OPTIONS | PERMISSIVE_OPTIONS | {"enforceSchema": "true"}
    return spark.read.load(escaped_paths, "csv", record_schema(columns), **options)


def record_schema(columns: Mapping[str, str]) -> str:
    """Return the DDL schema for reading with ``PERMISSIVE_OPTIONS``, including the corrupt record column."""
    return ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {**columns, RAW_RECORD: "string"}.items()
    )


def validate_records(df: DataFrame, required: Collection[str] = ()) -> DataFrame:
    """Add a ``reason`` column for malformed records. Both it and ``raw_record`` are null for valid records.

    The reason is ``too_many_fields``, ``too_few_fields``, or ``bad_value`` for a type mismatch or an empty
    ``required`` value. Spark keeps no raw text in the last case, so it is reconstructed from the parsed values.
    """
    columns = [name for name in df.columns if name != RAW_RECORD]
    missing_required = expr(
        " OR ".join(f"`{name}` IS NULL" for name in columns if name in required)
        or "false"
    )
    raw_record = coalesce(
        RAW_RECORD, when(missing_required, concat_ws(",", *map(_to_csv_field, columns)))
    )
    field_count = (
        regexp_count(regexp_replace(RAW_RECORD, QUOTED_FIELD, ""), lit(",")) + 1
    )
    reason = (
        when(field_count > len(columns), "too_many_fields")
        .when(field_count < len(columns), "too_few_fields")
        .when(isnotnull(RAW_RECORD), "bad_value")
    )
    return df.withColumn(RAW_RECORD, raw_record).withColumn("reason", reason)


def _to_csv_field(name: str) -> Column:
    text = coalesce(col(f"`{name}`").cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)
