"""Corpus table reader and document transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    isnotnull,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from smeltery.operators.joins import matching, anti_join
from smeltery.sources.scratch import materialize_measured

# With only a few numeric columns, this many rows fit in a broadcast hash table of well under 100 MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def materialize_for_join(df: DataFrame, row_weight_sql: str = "1") -> DataFrame:
    """Materialize a narrow numeric DataFrame and add a broadcast hint if its row count is small enough.

    Broadcasting avoids shuffling the text side of the join. Above ``BROADCAST_ROWS``, both sides are shuffled.
    For rows containing arrays, ``row_weight_sql`` is a SQL expression for how many rows each one counts as.
    """
    materialized, metrics = materialize_measured(
        df, rows=expr(f"coalesce(sum({row_weight_sql}), 0)")
    )
    return (
        broadcast(materialized) if metrics["rows"] <= BROADCAST_ROWS else materialized
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct with a non-null ``key`` that distinguishes texts sharing an id."""
    return docs.select(
        struct("doc_id", xxhash64("text").alias("digest")).alias("key"),
        struct("*").alias("row"),
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``."""
    rejected_ids = rejected.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    return anti_join(docs, materialize_for_join(rejected_ids), "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Only the ids and the rows with a duplicate id are shuffled.
    """
    counts = docs.filter(isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = materialize_for_join(counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    sort_key = struct("text", to_json(struct("*")))
    rows = matching(docs, duplicate_ids, "doc_id").select(
        "doc_id", struct("*").alias("row"), sort_key.alias("order")
    )
    deduped = (
        rows.groupBy("doc_id").agg(max_by("row", "order").alias("row")).select("row.*")
    )
    return anti_join(docs, duplicate_ids, "doc_id").unionByName(deduped)


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash. A prefilter passes about twice that many to the final task."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    id_hash = xxhash64("doc_id")
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` ids, sampled by hash.

    Null labels and null texts are excluded. An id with conflicting labels is treated as positive.
    """
    doc_labels = (
        labels.filter(isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
    )
    sampled_labels = sample_by_hash(doc_labels, max_examples)
    return (
        docs.filter(isnotnull("text"))
        .select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
    )
