import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr, lit

from smeltery.llm.quality_rules import (
    PSEUDOCOUNT,
    apply_quality_rules,
    ngram_log_ratios,
    text_counts,
)
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator

EXPECTED_COUNTS = {
    None: (0, 0, 0, 0, 0),
    " \n \n": (0, 0, 0, 0, 0),
    "a b c d a b c": (7, 7, 0, 0, 6),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a b": (5, 5, 0, 0, 4),
    "ab c d a bc d": (6, 8, 0, 0, 0),
    "<é>\n<é>\n<é> \n\n\n<é>\n\U0001f600|#": (5, 15, 10, 2, 4),
}


def test_text_counts_on_short_texts(frame):
    df = frame([(text,) for text in EXPECTED_COUNTS], "text string")
    assert (
        dict(df.select("text", text_counts(col("text"))).collect()) == EXPECTED_COUNTS
    )


def test_log_ratio_matches_multinomial_reference(frame):
    docs = [(1, "a b, a b"), (2, "b c !!! c"), (3, "c c c")]
    tokens_by_doc = {doc_id: re.findall(r"\w+|[^\w\s]+", text) for doc_id, text in docs}
    ngrams_by_doc = {
        doc_id: [*tokens, *pairwise(tokens)] for doc_id, tokens in tokens_by_doc.items()
    }
    trusted = Counter(ngrams_by_doc[1])
    raw = Counter(sum(ngrams_by_doc.values(), []))

    def log_ratio(ngram) -> float:
        return math.log(
            (trusted[ngram] + PSEUDOCOUNT)
            / (raw[ngram] * trusted.total() / raw.total() + PSEUDOCOUNT)
        )

    docs_df = frame(docs, DOCUMENTS_SCHEMA)
    result_df = apply_quality_rules(
        docs_df, ngram_log_ratios(docs_df, col("doc_id") == 1)
    )
    expected = {
        doc_id: sum(map(log_ratio, ngrams)) / len(ngrams)
        for doc_id, ngrams in ngrams_by_doc.items()
    }
    assert dict(tuples(result_df, "doc_id", "log_ratio")) == pytest.approx(
        expected, abs=1e-5
    )


def test_log_ratio_rejects_low_quality_text_that_passes_base_rules(frame):
    generator = TextGenerator(6)
    texts = [generator.text(200) for _ in range(60)] + [
        sep.join(generator.words(200)) for sep in ("%%% ", "!! ") * 3
    ]
    docs_df = frame(
        list(enumerate([*texts, generator.text(49), "again and " * 40])),
        DOCUMENTS_SCHEMA,
    )
    result_df = apply_quality_rules(
        docs_df, ngram_log_ratios(docs_df, col("doc_id") < 30)
    )
    flags = [row[1:] for row in tuples(result_df, "doc_id", "base_failed", "kept")]
    assert flags == [(False, True)] * 60 + [(False, False)] * 6 + [(True, False)] * 2


def test_all_edge_case_rows_are_evaluated_without_trusted_documents(odd_docs):
    result_df = apply_quality_rules(
        odd_docs, ngram_log_ratios(odd_docs, lit(None).cast("boolean"))
    )
    expected_df = odd_docs.select(
        "doc_id", lit(0.0), expr("(regexp_count(text, ' ') >= 50) IS TRUE")
    )
    assert tuples(result_df, "doc_id", "log_ratio", "kept") == tuples(expected_df)


def test_empty_table(no_docs):
    assert apply_quality_rules(no_docs, ngram_log_ratios(no_docs, lit(True))).isEmpty()
