"""Detect benchmark contamination in documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window is its fingerprint. Identical windows have the same fingerprint,
so joining on fingerprints finds every shared window while using less than a third of the k-grams. Each
candidate match is then extended to the full benchmark window and verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from smeltery.llm.corpus import materialize_for_join, with_doc_key
from smeltery.llm.expressions import ASCII_SEPARATORS, bind, ngrams, ngram_starts, words
from smeltery.operators.joins import lookup, matching, anti_join
from smeltery.sources.scratch import materialize

# Words per k-gram. Smaller values produce fewer fingerprints but more false-positive candidates.
GRAM_WORDS = 5
# The low bits of each hash store the k-gram's offset in its window, so the minimum also encodes its position.
POSITION_MASK = 2**10 - 1


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item is split
    into sliding windows of ``window`` words; a shorter item forms one window, and an empty item has none.
    Returns ``doc_id``, ``n_words``, ``hit_words`` (the sorted 0-based positions covered by any matching window)
    and ``items`` (the sorted, distinct ids of the matching items).

    Null and empty texts have no words, and an empty benchmark matches nothing. Each row is evaluated on its
    own text, even if its id is null or duplicated. Items with a null id contribute to ``hit_words`` but are
    omitted from ``items``. Extra columns are ignored.
    """
    n_words = size(words(col("row.text"), ASCII_SEPARATORS)).cast("long")
    word_counts = with_doc_key(docs).select("key", n_words.alias("n_words"))
    arrays = (coalesce(name, array()).alias(name) for name in ("hit_words", "items"))
    return lookup(word_counts, _find_overlaps(docs, benchmark, window), "key").select(
        "key.doc_id", "n_words", *arrays
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows for which :func:`benchmark_overlap` finds a match, preserving all columns."""
    return anti_join(
        with_doc_key(docs),
        materialize_for_join(_find_overlaps(docs, benchmark, window).select("key")),
        "key",
    ).select("row.*")


def winnow(tokens: Column, span: int) -> Column:
    """Return the ``position`` and ``fingerprint`` of the leftmost minimum-hash k-gram in each ``span``-token window."""
    gram_size = min(GRAM_WORDS, span)
    grams_per_window = span - gram_size + 1

    def select_fingerprints(hashes: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            hashes_with_offset = (
                get(hashes, start + offset) + offset
                for offset in range(grams_per_window)
            )
            return start + array_min(array(*hashes_with_offset)).bitwiseAND(
                POSITION_MASK
            ).cast("int")

        positions = array_distinct(
            transform(ngram_starts(hashes, grams_per_window), find_min_position)
        )
        return transform(
            positions,
            lambda i: struct(i.alias("position"), get(hashes, i).alias("fingerprint")),
        )

    return bind(
        ngrams(
            tokens, gram_size, lambda *gram: xxhash64(*gram).bitwiseAND(~POSITION_MASK)
        ),
        select_fingerprints,
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``items`` for documents that contain a benchmark window."""
    if not 1 <= window <= POSITION_MASK:
        raise ValueError(f"a window must have 1 to {POSITION_MASK} words")
    texts = with_doc_key(docs).select("key", "row.text")
    windows = materialize(_build_benchmark_windows(benchmark, window))
    candidates = materialize(_find_candidate_spans(texts, windows))

    def extract_passages(tokens: Column) -> Column:
        def get_passage(span: Column) -> Column:
            return array_join(
                transform(_span_positions(span), lambda i: get(tokens, i)), " "
            )

        valid_spans = F.filter("spans", lambda span: span["end"] <= size(tokens))
        return transform(
            valid_spans,
            lambda span: struct(span.alias("span"), get_passage(span).alias("passage")),
        )

    candidate_docs = matching(
        texts, materialize_for_join(candidates.select("key")), "key"
    )
    passages = lookup(candidate_docs, candidates, "key").select(
        "key", inline(bind(_tokenize_text(), extract_passages))
    )
    items_by_passage = windows.groupBy("passage").agg(
        collect_set("item_id").alias("items")
    )
    matches = lookup(passages, items_by_passage, "passage").filter(isnotnull("items"))
    hit_positions = array_distinct(
        flatten(transform(collect_set("span"), _span_positions))
    )
    return matches.groupBy("key").agg(
        sort_array(hit_positions).alias("hit_words"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split benchmark items into windows, each with a fingerprint and its position in the window.

    Short items are fingerprinted on their first 1, 2, 4 or 8 words, so documents are winnowed at only a few sizes.
    """

    def extract_passages(tokens: Column) -> Column:
        sliding_windows = ngrams(tokens, window, lambda *gram: concat_ws(" ", *gram))
        return when(
            size(tokens).between(1, window), array(array_join(tokens, " "))
        ).otherwise(sliding_windows)

    passages = benchmark.select(
        "item_id", explode(bind(_tokenize_text(), extract_passages)).alias("passage")
    )
    tokens = split("passage", " ")
    spans = sorted(
        {window, *(2**power for power in range(window.bit_length()))}, reverse=True
    )

    def fingerprint_prefix(span: int) -> Column:
        fingerprint = get(
            bind(F.slice(tokens, 1, span), lambda prefix: winnow(prefix, span)), 0
        )
        return fingerprint.withField("span", lit(span))

    fingerprinted = passages.withColumns(
        {"length": size(tokens), "print": coalesce(*map(fingerprint_prefix, spans))}
    )
    return fingerprinted.select("item_id", "passage", "length", "print.*")


def _find_candidate_spans(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Join on fingerprints to find each document's word ``spans`` that may match a benchmark window."""
    spans = sorted(row.span for row in windows.select("span").distinct().collect()) or [
        1
    ]
    fingerprint_index = windows.select(
        "fingerprint", col("position").alias("offset"), "length"
    ).distinct()
    fingerprints = bind(
        _tokenize_text(),
        lambda tokens: concat(*(winnow(tokens, span) for span in spans)),
    )
    hits = texts.select("key", inline(fingerprints)).join(
        materialize_for_join(fingerprint_index), "fingerprint"
    )
    start = col("position") - col("offset")
    span = struct(start.alias("start"), (start + col("length")).alias("end"))
    return hits.filter(start >= 0).groupBy("key").agg(collect_set(span).alias("spans"))


def _tokenize_text() -> Column:
    return words(
        translate("text", string.ascii_uppercase, string.ascii_lowercase),
        ASCII_SEPARATORS,
    )


def _span_positions(span: Column) -> Column:
    return sequence(span["start"], span["end"] - 1)
