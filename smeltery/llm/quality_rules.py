"""Quality filtering with count-based heuristics and a likelihood ratio against trusted text.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023). Token unigrams and bigrams are hashed into buckets, and trusted and raw text each define
a multinomial over them. Here the log ratio is length-normalized and thresholded instead of used for resampling.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.llm.expressions import WHITE_SPACE, bind, listed, ngram_starts, words
from smeltery.sources.scratch import materialize_measured

# The model has at most one row per bucket, which bounds its broadcast size.
BUCKETS = 2**16
# Additive smoothing for a bucket's observed and expected trusted counts, to limit the influence of rare buckets.
PSEUDOCOUNT = 2.0
# Characters that are rare in prose and common in markup, tables and spam.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def ngram_log_ratios(docs: DataFrame, is_trusted: Column) -> DataFrame:
    """Compute, per ``bucket``, the ``log_ratio`` of its probability in trusted documents versus all documents.

    The ``text`` of every row is counted, including duplicate rows. A null flag is treated as untrusted. With
    no trusted text, all log ratios are 0.
    """
    tokens = _with_ngram_buckets(docs.select(is_trusted.alias("is_trusted"), "text"))
    ngrams = tokens.select(
        "is_trusted", explode(array("unigram", "bigram")).alias("bucket")
    ).dropna(subset="bucket")
    counts, totals = materialize_measured(
        ngrams.groupBy("bucket").agg(
            count("*").alias("raw"), count_if("is_trusted").alias("trusted")
        ),
        raw=F.sum("raw"),
        trusted=F.sum("trusted"),
    )
    expected = col("raw") * ((totals["trusted"] or 0) / (totals["raw"] or 1))
    ratio = (col("trusted") + PSEUDOCOUNT) / (expected + PSEUDOCOUNT)
    return counts.select("bucket", log(ratio).alias("log_ratio"))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.5,
) -> DataFrame:
    """Evaluate each row of ``docs`` (``doc_id``, ``text``) using :func:`text_counts` and :func:`ngram_log_ratios`.

    Returns ``doc_id``, the counts, ``base_failed`` (too few words or too many repeated ones), ``kept`` and
    ``log_ratio``, the mean over the text's n-grams. A row is kept if it passes the base rules and its log ratio
    is at least ``min_log_ratio``. Text similar to the trusted set scores about 0 or slightly higher, so the
    default allows for noise. Log ratios are summed as integer millionths, so results are independent of row order.

    Null or empty text has counts and a log ratio of 0, and fails. Every input row produces one output row,
    even if its id is null or duplicated. Extra columns are ignored.
    """
    weights = log_ratios.select("bucket", F.round(col("log_ratio") * 1e6).cast("long"))
    stats = docs.select(
        "doc_id",
        "text",
        xxhash64("text").alias("digest"),
        text_counts(col("text")).alias("counts"),
    )
    group_cols = ["doc_id", "digest", *stats.schema["counts"].dataType.names]
    tokens = _with_ngram_buckets(
        stats.select("*", "counts.*").select(*group_cols, "text")
    )
    for ngram_col in ("unigram", "bigram"):
        tokens = tokens.join(
            broadcast(weights.toDF(ngram_col, f"{ngram_col}_weight")), ngram_col, "left"
        )
    total_weight = F.sum(zeroifnull("unigram_weight") + zeroifnull("bigram_weight"))
    # Tokens are aggregated map-side, before the shuffle. Duplicate rows collapse, so count them by their last tokens.
    scored = tokens.groupBy(*group_cols).agg(
        (
            total_weight / greatest(count("unigram") + count("bigram"), lit(1)) / 1e6
        ).alias("log_ratio"),
        count_if(isnull("bigram")).cast("int").alias("copies"),
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    failed = (col("n_words") < min_words) | too_repetitive
    return scored.withColumn("copies", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        *group_cols[2:],
        failed.alias("base_failed"),
        (~failed & (col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )


def text_counts(text: Column) -> Column:
    """Return a struct of text statistics, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    text = coalesce(text, lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{listed(WHITE_SPACE)}]")
    )

    def build_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(f"[{listed(SYMBOLS)}]")),
            "n_dup_lines": bind(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind(words(text), build_counts)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash and verified by exact text match."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def get_start(packed: Column) -> Column:
        return packed.bitwiseAND(2**31 - 1).cast("int")

    def unpack_ngram(packed: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(get_start(packed))).alias("text"),
            get_start(packed).alias("start"),
        )

    hashed = transform(
        ngram_starts(tokens, REPEAT_WINDOW),
        lambda i: shiftleft(xxhash64(*get_ngram(i)), 32) + i,
    )
    candidates = array_distinct(
        _find_duplicates_by_key(hashed, lambda packed: shiftright(packed, 32))
    )
    repeated = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda candidate: candidate["text"]
    )
    covered = transform(
        repeated["start"], lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``, some of them twice. Items must sort primarily by ``key``."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        starts = F.filter(
            ngram_starts(ordered, 2),
            lambda i: key(get(ordered, i)) == key(get(ordered, i + 1)),
        )
        return flatten(
            transform(starts, lambda i: array(get(ordered, i), get(ordered, i + 1)))
        )

    return bind(sort_array(items), find_adjacent_duplicates)


def _with_ngram_buckets(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per token, holding its ``unigram`` and ``bigram`` hash buckets.

    The bigram starts at the token, so it is null for the last one. Tokenization is case-sensitive and treats
    runs of punctuation as tokens. Text with no tokens produces one row with null buckets.
    """
    punctuation = listed(string.punctuation)
    tokens = regexp_extract_all(
        "text", lit(f"[^{listed(WHITE_SPACE)}{punctuation}]+|[{punctuation}]+"), 0
    )
    pairs = inline_outer(
        arrays_zip("tokens", F.slice("tokens", 2, size("tokens")))
    ).alias("token", "next")
    buckets = {
        "unigram": when(isnotnull("token"), F.hash("token").bitwiseAND(BUCKETS - 1)),
        "bigram": when(
            isnotnull("next"), F.hash("token", "next").bitwiseAND(BUCKETS - 1)
        ),
    }
    exploded = docs.withColumn("tokens", tokens).select("*", pairs)
    return exploded.withColumns(buckets).drop("text", "tokens", "token", "next")
