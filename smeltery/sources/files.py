"""Lossless file I/O for CSV, JSON and Parquet."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

# RFC 4180: a header line, doubled quotes, and line breaks inside quoted values.
CSV_DIALECT = {"header": "true", "escape": '"'}
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Maps each input format to its Spark data source and reader options.
FORMATS = {
    "csv": ("csv", CSV_READ_OPTIONS),
    "json_lines": ("json", {}),
    "json_array": ("json", {"multiLine": "true"}),
    "parquet": ("parquet", {}),
}
SUFFIXES = {
    ".csv": "csv",
    ".jsonl": "json_lines",
    ".json": "json_array",
    ".parquet": "parquet",
}


def infer_format(path: str) -> str:
    """Infer the input format from the file extension."""
    suffix = PurePosixPath(path).suffix.lower()
    if suffix not in SUFFIXES:
        raise ValueError(
            f"cannot tell the format of {path}; known suffixes are {', '.join(SUFFIXES)}"
        )
    return SUFFIXES[suffix]


def read_delivery(
    spark: SparkSession, path: str, source_format: str, schema: str | None = None
) -> DataFrame:
    """Read all files under ``path``, converting empty strings to null in every format.

    The read fails if a value does not match its declared type or a CSV header does not match the schema.
    Without a schema, CSV column names come from the header and all columns are strings. In files with
    CRLF line endings, Spark normalizes CRLF inside a value to LF.
    """
    if source_format not in FORMATS:
        raise ValueError(
            f"unknown format {source_format!r}; choose one of {', '.join(FORMATS)}"
        )
    data_source, options = FORMATS[source_format]
    df = spark.read.load(
        path,
        data_source,
        schema,
        mode="FAILFAST",
        recursiveFileLookup="true",
        **options,
    )
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: expr(f"nullif(`{name}`, '')") for name in string_columns}
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves leading and trailing whitespace, quotes, line breaks and microseconds."""
    return df.write.format("csv").options(**CSV_WRITE_OPTIONS)


def read_back_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`csv_writer` losslessly, keeping quoted empty strings distinct from null."""
    null_sentinel = "\uffff\x00"
    return spark.read.load(
        path, "csv", schema, nullValue=null_sentinel, **CSV_READ_OPTIONS
    )
