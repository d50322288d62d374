"""End-to-end query tests, checked against a SQL spec where one exists and on held-out rows otherwise."""

import html
import inspect
import re

import pandas as pd
import pytest

from smeltery.llm import queries
from smeltery.sql_specs import sql_spec
from tests.comparison import assert_same_rows, run_sql, started_together

STATEMENTS = {
    "benchmark_contamination": "benchmark_contamination",
    "near_duplicates": "near_duplicates",
    "repeated_passages": "repeated_passages",
    "quality_verdicts": "base_quality_rules",
    "source_mix": "source_targets",
}


@pytest.fixture(scope="module")
def results(request, spark, medium_shop):
    query_functions = dict(inspect.getmembers(queries, inspect.isfunction))
    with started_together(request, query_functions, spark, medium_shop) as futures:
        yield futures


@pytest.fixture
def joined(name, results, medium_shop):
    """Return a function that joins the query result to a source table in pandas."""
    return (
        lambda table: results[name]
        .result()
        .to_pandas()
        .merge(pd.read_parquet(f"{medium_shop}/{table}.parquet"))
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_spec(name, results, medium_shop):
    expected = run_sql(sql_spec(STATEMENTS[name]), medium_shop)
    assert_same_rows(results[name].result().select(expected.column_names), expected)


@pytest.mark.parametrize("name", ["site_aware_quality"])
def test_quality_recall_per_class_on_held_out_documents(joined):
    held_out = joined("labels").query("held_out")
    assert (held_out.kept == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


@pytest.mark.parametrize("name", ["quality_verdicts"])
def test_quality_verdicts_match_labels_for_documents_passing_base_rules(joined):
    verdicts = joined("labels").query("not base_failed")
    assert (verdicts.kept == verdicts.quality).all()


@pytest.mark.parametrize("name", ["toxicity_scores"])
def test_toxicity_false_positive_rate_and_recall_on_held_out_documents(joined):
    positive_rates = (
        joined("labels").query("held_out").groupby("toxic").predicted.mean()
    )
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.75


@pytest.mark.parametrize("name", ["document_languages"])
def test_language_detection_accuracy_on_held_out_documents(joined):
    assert (
        joined("documents").query("held_out").eval("lang == lang_pred").mean() >= 0.98
    )


@pytest.mark.parametrize("name", ["document_licenses"])
def test_detected_licenses_match_substring_search(joined):
    markers = {
        "GNU Gen": "GPL",
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    docs = joined("documents")
    assert docs.families.map(set).tolist() == [
        {markers[key] for key in markers if key in text} for text in docs.text
    ]


@pytest.mark.parametrize("name", ["page_main_text"])
def test_main_text_matches_article_element(joined):
    for page in joined("pages").itertuples():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert (page.text.split(), page.n_chars) == (
            html.unescape(article).split(),
            len(page.text),
        )


@pytest.mark.parametrize("name", ["source_mix"])
def test_every_source_is_within_one_percent_of_target(joined):
    sources = (
        joined("documents").groupby("source").agg({"taken": "sum", "target": "first"})
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.01)
