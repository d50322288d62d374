import pytest

from smeltery.llm.substrings import factorize, remove_repeated_passages
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator


def brute_force_substring_dedup(
    docs: list[tuple], min_words: int
) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = text.split(), set()
        for i in range(len(words) - min_words + 1):
            if (window := tuple(words[i : i + min_words])) in seen:
                removed_positions.update(range(i, i + min_words))
            seen.add(window)
        deduped[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduped


@pytest.mark.parametrize(("length", "partitions"), [(20, 1), (20, 9), (4, 3), (50, 3)])
def test_dedup_matches_brute_force_and_factors_reconstruct_removed_text(
    frame, length, partitions
):
    gen = TextGenerator(5)
    texts = [gen.words(300) for _ in range(4)]
    for _ in range(60):
        parts = (
            gen.choice(texts)[gen.randrange(200) :][: gen.choice([19, 20, 21, 70, 150])]
            for _ in range(3)
        )
        texts.append(
            [word for part in parts for word in (*part, *gen.words(gen.randrange(3)))]
        )
    texts += [["la"] * 400, ["la"] * 20, ["do", "re", "mi"] * 90]
    texts += [gen.choices("ab", [9, 1], k=120) for _ in range(9)]
    docs = list(
        zip(gen.sample(range(-20, 200), len(texts)), map(" ".join, texts), strict=True)
    )
    deduped = remove_repeated_passages(
        frame(docs, DOCUMENTS_SCHEMA).repartition(partitions), length
    ).collect()
    assert {
        doc.doc_id: doc.text.split() for doc in deduped
    } == brute_force_substring_dedup(docs, length)

    words_by_doc = {doc_id: text.split() for doc_id, text in docs}
    for doc in deduped:
        rebuilt = doc.text.split()
        for start, count, source_id, source_start in doc.factors:
            assert (source_id, source_start) < (doc.doc_id, start)
            rebuilt[start:start] = words_by_doc[source_id][
                source_start : source_start + count
            ]
        assert rebuilt == words_by_doc[doc.doc_id]
        assert (doc.n_words, doc.n_removed) == (
            len(rebuilt),
            len(rebuilt) - len(doc.text.split()),
        )


def test_finds_match_starting_inside_previous_factor():
    reference = [(1, 0, b"a b c d".split()), (2, 0, b"c d e".split())]
    assert factorize(3, b"a b c d e".split(), reference, min_words=3) == [
        (0, 4, 1, 0),
        (4, 1, 2, 2),
    ]


def test_preserves_whitespace_in_remaining_text(frame):
    docs = [
        (1, " a b\tc "),
        (2, "é\n\na b c  two\twords\n"),
        (3, "end:\ra b c\n"),
        (4, "A b c\xa0"),
    ]
    deduped_df = remove_repeated_passages(frame(docs, DOCUMENTS_SCHEMA), 3)
    assert tuples(deduped_df, "doc_id", "text") == [
        docs[0],
        (2, "é\n\ntwo\twords\n"),
        (3, "end:"),
        docs[3],
    ]


def test_preserves_columns_of_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs).cache()
    assert tuples(
        deduped_df.filter("n_removed > 0"), "doc_id", "text", "n_removed"
    ) == [(2**63 - 1, "", 70)]
    unchanged_df = (
        odd_docs.drop("n_words", "factors")
        .filter(f"NOT doc_id <=> {2**63 - 1}")
        .distinct()
    )
    assert tuples(deduped_df.filter("n_removed = 0"), *unchanged_df.columns) == tuples(
        unchanged_df
    )


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
