"""Build a training mix from raw documents, removing toxic text, near-duplicates, repeats and benchmark overlap.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Null and empty
texts pass the filters but contribute nothing to the mix. The second stage deduplicates rows by id, and rows
with a null id are never treated as duplicates. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from smeltery.llm.corpus import read_table
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.mixing import mix_sources
from smeltery.llm.near_duplicates import MinMaxHasher, drop_near_duplicates
from smeltery.llm.queries import TOXICITY_THRESHOLD, cyclic_weights, toxicity_model
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.toxicity import drop_toxic
from smeltery.sources.scratch import scratch_folder, transient_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinMaxHasher(shingle_words=5, min_percent=80))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of any 20-word sequence, and drop documents that become empty as a result."""
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped = remove_repeated_passages(packed, min_words=20).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    unpacked = deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
    return _recompute_n_chars(unpacked)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, returning one row per sampled copy."""
    return _recompute_n_chars(mix_sources(docs, cyclic_weights(docs)).texts())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes Parquet to the shared scratch directory for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with transient_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
