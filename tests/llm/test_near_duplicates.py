from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from smeltery.llm import near_duplicates
from smeltery.llm.batches import mix64
from smeltery.llm.near_duplicates import (
    MinMaxHasher,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator


def brute_force_near_duplicates(
    docs: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize(
    ("length", "percent", "block_documents"), [(5, 80, 1000), (3, 85, 7)]
)
def test_groups_match_brute_force_pairwise_comparison(
    frame, monkeypatch, length, percent, block_documents
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    generator = TextGenerator(3)
    original = generator.words(120)
    edit_chain = [generator.words(120)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    variants = [generator.edited(original, generator.randint(0, 5)) for _ in range(90)]
    texts = [
        " ".join(words)
        for words in (*edit_chain, *variants, *(generator.words(40) for _ in range(20)))
    ]
    texts += [
        "a b",
        "A\tb ",
        "a b a",
        "a",
        "é",
        "É",
        "go " * 9,
        "go " * 50,
        "",
        "",
        None,
    ]
    docs = list(zip(generator.sample(range(-50, 500), len(texts)), texts, strict=True))
    groups_df = near_duplicate_groups(
        frame(docs, DOCUMENTS_SCHEMA).repartition(4), MinMaxHasher(length, percent)
    )
    assert tuples(groups_df) == brute_force_near_duplicates(docs, length, percent)


def test_similarity_threshold_is_inclusive(frame):
    docs = [
        (doc_id, " ".join(map(str, words)))
        for doc_id, words in enumerate([range(20), range(17), range(4, 20)])
    ]
    groups_df = near_duplicate_groups(
        frame(docs, DOCUMENTS_SCHEMA), MinMaxHasher(1, 85)
    )
    assert tuples(groups_df, "component_id") == [(0,), (0,), (2,)]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hashes = mix64(
        np.concatenate([np.arange(1, 901), np.arange(101, 1001)]).astype(np.uint64)
    )
    left_signature, right_signature = (
        MinMaxHasher(bands=1000).signatures(hashes, np.array([0, 900])).T
    )
    assert (left_signature == right_signature).reshape(-1, 2).mean(
        axis=0
    ) == pytest.approx([0.8, 0.8], abs=0.03)


def test_comparison_count_is_linear_for_large_star_graph(frame, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    generator = TextGenerator(4)
    original = generator.words(200)
    # Each variant matches the original, which has the highest doc_id, but almost no other variant.
    docs = list(
        enumerate(
            map(
                " ".join,
                [*(generator.edited(original, 4) for _ in range(400)), original],
            )
        )
    )
    with mock.patch.object(
        near_duplicates, "_compare", wraps=near_duplicates._compare
    ) as compare_spy:
        assert set(
            tuples(near_duplicate_groups(frame(docs, DOCUMENTS_SCHEMA)), "component_id")
        ) == {(0,)}
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) < 1.1 * len(
        docs
    )


def test_removes_only_duplicates_from_edge_case_rows(odd_docs):
    assert tuples(drop_near_duplicates(odd_docs)) == tuples(
        odd_docs.filter(f"NOT doc_id <=> {2**63 - 1}").distinct()
    )


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()
