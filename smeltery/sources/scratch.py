"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from smeltery.sources.filesystem import FileSystem

# Directories created by materialize() within this thread's innermost transient_steps() block.
_transient_folders: ContextVar[list[str]] = ContextVar("transient_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(parent, prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Parquet is used instead of ``checkpoint()`` so that downstream steps get column pruning, predicate
    pushdown and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    directory = scratch_folder(spark, "step")
    _transient_folders.get([]).append(directory)
    rows.write.parquet(f"{directory}/rows")
    return spark.read.schema(rows.schema).parquet(f"{directory}/rows")


@contextmanager
def transient_steps(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in a ``with`` block on exit. The block must store its result elsewhere."""
    token = _transient_folders.set(created_dirs := [])
    try:
        yield
    finally:
        _transient_folders.reset(token)
        for directory in created_dirs:
            FileSystem(spark, directory).remove(directory)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`materialize` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, observation.get
