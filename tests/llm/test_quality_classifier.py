import numpy as np
import pytest
from pyspark.sql.functions import col

from smeltery.llm.quality_classifier import (
    TextClassifier,
    score_quality,
    extract_text_features,
    train_text_classifier,
    url_levels,
)
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, LABELS_SCHEMA, TextGenerator

SITE_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, host string, path string"
# This classifier scores all texts equally, so differences in the final score come only from the site.
NEUTRAL_CLASSIFIER = TextClassifier(
    np.zeros(len(np.concatenate(extract_text_features("")))), 0.0, 0.0
)


def score_unlabelled_pages(
    frame, sites: dict[tuple, tuple[int, int]]
) -> dict[tuple, float]:
    """Score one unlabelled page per site, given each site's positive and negative label counts."""
    pages = [
        (*site, label)
        for site, (positives, negatives) in sites.items()
        for label in [None, *[1] * positives, *[0] * negatives]
    ]
    docs_df = frame(
        [(n, "text", host, path) for n, (host, path, _) in enumerate(pages)],
        SITE_DOCUMENTS_SCHEMA,
    )
    labels_df = frame(
        [(n, label, None) for n, (_, _, label) in enumerate(pages)], LABELS_SCHEMA
    )
    scored_rows = score_quality(docs_df, NEUTRAL_CLASSIFIER, labels_df).collect()
    return {
        (row.host, row.path): row.score
        for row in scored_rows
        if pages[row.doc_id][2] is None
    }


def test_sparse_site_scores_shrink_towards_parent_level(frame):
    sites = {
        (host, path): counts
        for host, counts in (("good", (38, 2)), ("bad", (2, 38)))
        for path in "abc"
    }
    sites |= {
        ("good", "forum"): (2, 38),
        ("good", "rare"): (0, 1),
        ("bad", "new"): (0, 0),
    }
    scores = score_unlabelled_pages(
        frame, sites | {("tiny", "a"): (0, 1), ("new", "a"): (0, 0)}
    )
    assert scores["new", "a"] == pytest.approx(0.43, abs=0.02)
    assert (
        scores["bad", "a"]
        < scores["tiny", "a"]
        < scores["new", "a"]
        < scores["good", "rare"]
        < scores["good", "a"]
    )
    assert max(scores["good", "forum"], scores["bad", "new"]) < 0.15


def test_site_differences_within_sampling_noise_are_ignored(frame):
    scores = score_unlabelled_pages(
        frame, {(f"host{n}", "a"): (10 + n % 2, 11 - n % 2) for n in range(8)}
    )
    assert list(scores.values()) == pytest.approx([0.5] * 8, abs=1e-3)


def test_document_label_does_not_leak_into_its_score(frame):
    labels = [(n, int(n < 20), None) for n in range(40)]
    docs_df = frame(
        [(n, "text", f"host{n // 20 if n < 40 else n}", None) for n in range(42)],
        SITE_DOCUMENTS_SCHEMA,
    )
    scored_df = score_quality(
        docs_df,
        NEUTRAL_CLASSIFIER,
        frame([*labels, (40, 1, None), (41, 0, None)], LABELS_SCHEMA),
    )
    assert (
        tuples(scored_df.filter("doc_id >= 40"), "score") == [pytest.approx((0.5,))] * 2
    )


def test_separates_held_out_low_quality_text_from_prose(frame):
    generator = TextGenerator(13)
    low_quality_formatters = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: f"{words[0]} " * 80,
    ]
    formatters = [" ".join] * 3 + low_quality_formatters
    rows = [
        (n, formatters[n % 6](generator.words(generator.randint(40, 200))), "site", "")
        for n in range(240)
    ]
    docs_df = frame(rows, SITE_DOCUMENTS_SCHEMA)
    labels_df = frame([(n, int(n % 6 < 3), None) for n in range(180)], LABELS_SCHEMA)
    scored_df = score_quality(
        docs_df, train_text_classifier(docs_df, labels_df, max_examples=120), labels_df
    )
    assert (
        scored_df.filter("doc_id >= 180 AND (score > 0.5) = (doc_id % 6 < 3)").count()
        == 60
    )


def test_all_edge_case_rows_are_scored_and_blank_texts_score_lowest(frame, odd_docs):
    docs_df = odd_docs.withColumns({"host": col("source"), "path": col("lang")})
    labels_df = frame(
        [
            (1, 0, 0),
            (2, 0, 0),
            (4, 1, 0),
            (4, 1, 0),
            (5, None, 0),
            (6, 0, 0),
            (None, 1, 0),
        ],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        docs_df, train_text_classifier(docs_df, labels_df), labels_df
    ).filter("score BETWEEN 0 AND 1")
    is_blank = ~col("text").rlike(r"\S").eqNullSafe(True)
    assert tuples(scored_df.selectExpr("doc_id", "score < 1e-6")) == tuples(
        docs_df.select("doc_id", is_blank)
    )


def test_empty_tables(frame):
    docs_df = frame([], SITE_DOCUMENTS_SCHEMA)
    labels_df = frame([], LABELS_SCHEMA)
    assert score_quality(
        docs_df, train_text_classifier(docs_df, labels_df), labels_df
    ).isEmpty()


def test_url_levels_extracts_host_and_top_level_directory(frame):
    expected = {
        "https://me@Blog.Example.com:8080/news/2026/a.html?x=/y/": (
            "blog.example.com",
            "news",
        ),
        "example.org/about": ("example.org", ""),
        "": (None, ""),
        None: (None, None),
    }
    parsed_df = frame([(url,) for url in expected], "url string").withColumns(
        url_levels(col("url"))
    )
    assert {url: (host, path) for url, host, path in parsed_df.collect()} == expected
