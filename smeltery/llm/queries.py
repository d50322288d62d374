"""Queries that apply each operator to its full input table, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    length,
    row_number,
    sha2,
    size,
    sort_array,
)

from smeltery.llm.corpus import in_fold, materialize_for_join, read_table
from smeltery.llm.decontamination import benchmark_overlap
from smeltery.llm.expressions import words
from smeltery.llm.html_templates import infer_templates, extract_main_text
from smeltery.llm.language import Vocabulary, identify_languages, train_language_model
from smeltery.llm.licenses import scan_licenses, train_license_model
from smeltery.llm.mixing import mix_sources
from smeltery.llm.near_duplicates import MinMaxHasher, near_duplicate_groups
from smeltery.llm.quality_classifier import score_quality, train_text_classifier
from smeltery.llm.quality_rules import apply_quality_rules, ngram_log_ratios
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from smeltery.operators.joins import lookup

TOXICITY_THRESHOLD = 0.7
# Folds whose labels are held out from training, as (remainder, modulus) of the document id's checksum.
LABEL_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 4)


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so source is used as the host and language as the path."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    docs_with_site = docs.selectExpr("doc_id", "text", "source AS host", "lang AS path")
    scored = score_quality(docs_with_site, train_text_classifier(docs, labels), labels)
    return scored.withColumns(
        {"held_out": in_fold(*LABEL_FOLD), "kept": col("score") >= 0.5}
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using templates inferred from the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating its text."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*LABEL_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a similarity of at least 85%."""
    hasher = MinMaxHasher(shingle_words=3, min_percent=85)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), hasher)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that also starts earlier in the corpus, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=20
    )
    remaining_text = array_join(words(col("text")), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(
        docs.filter(~in_fold(*LANGUAGE_FOLD)), Vocabulary.from_ranks()
    )
    held_out = in_fold(*LANGUAGE_FOLD).alias("held_out")
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families declared in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on the base rules and its n-gram similarity to documents labelled high quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS is_good")
    )
    flagged = lookup(docs, materialize_for_join(trusted_ids.distinct()), "doc_id")
    return apply_quality_rules(docs, ngram_log_ratios(flagged, col("is_good")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by :func:`cyclic_weights`, with the corpus size as the word budget and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs), carried=["doc_id"]).documents
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the distinct sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents, excluding the held-out third of the labels."""
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(*LABEL_FOLD))
