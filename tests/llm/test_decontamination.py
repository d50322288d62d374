import re

import pytest
from pyspark.sql.functions import col

from smeltery.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from tests.comparison import tuples
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    TextGenerator,
    make_edge_case_documents,
)


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(text: str | None, items: list[tuple], window: int) -> tuple:
    tokens = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(tokens) - ngram_size + 1 if item_tokens else 0):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(tokens), sorted(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(("window", "broadcast_rows"), [(10, 10**6), (3, 0)])
def test_overlap_matches_brute_force_search(frame, monkeypatch, window, broadcast_rows):
    monkeypatch.setattr("smeltery.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    generator = TextGenerator(1)
    # A two-word vocabulary produces frequent k-gram ties and near misses.
    items = [
        (length, " ".join(generator.choices(["a", "É"], k=length)))
        for length in (0, 5, 7, 9, 10, 11, 25, 40)
    ]
    items += [
        (1, "lone"),
        (2, "Two, WORDS"),
        (None, "no id here"),
        (2, "a " * 12),
        (3, None),
    ]
    docs = [
        (n, " ".join(generator.choices(["A,", "É", "é"], [9, 9, 1], k=n * 4)))
        for n in range(40)
    ]
    docs += [
        (50, "lone two_words"),
        (51, "two lonely words no-id-here"),
        (52, "a " * 9),
        (53, "a " * 30),
    ]
    overlap_df = benchmark_overlap(
        frame(docs, DOCUMENTS_SCHEMA), frame(items, BENCHMARK_SCHEMA), window
    )
    assert tuples(overlap_df) == [
        (doc_id, *brute_force_search(text, items, window)) for doc_id, text in docs
    ]


def test_winnowing_selects_under_a_third_of_positions_and_covers_every_window(frame):
    tokens_df = frame([(TextGenerator(2).words(3000),)], "tokens array<string>")
    positions = tokens_df.select(winnow(col("tokens"), 10)["position"]).first()[0]
    assert len(positions) < 1000
    assert all(
        any(start <= position <= start + 5 for position in positions)
        for start in range(2991)
    )


def test_edge_case_rows_are_checked_independently(frame, odd_docs):
    rows = make_edge_case_documents()
    items = [(1, rows[3][1]), (2, rows[-2][1][:99]), (3, rows[5][1][-200:])]
    actual = benchmark_overlap(odd_docs, frame(items, BENCHMARK_SCHEMA)).collect()
    expected = [
        (doc_id, *brute_force_search(text, items, 10)) for doc_id, text, *_ in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    clean_df = drop_contaminated(odd_docs, frame(items, BENCHMARK_SCHEMA))
    assert tuples(clean_df) == tuples(
        odd_docs.filter("doc_id IN (1, 2, 3, 6, 7) OR text IS NULL")
    )


def test_empty_tables(frame, odd_docs, no_docs):
    assert benchmark_overlap(no_docs, frame([(1, "a")], BENCHMARK_SCHEMA)).isEmpty()
    assert (
        drop_contaminated(odd_docs, frame([], BENCHMARK_SCHEMA)).count()
        == odd_docs.count()
    )
