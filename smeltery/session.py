"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries rerun several large plans in every micro-batch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("smeltery")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small one does not leave the cluster idle.

    Results are returned in submission order. Any exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def small_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metrics, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
