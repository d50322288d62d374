import math

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.language import (
    LanguageModel,
    Vocabulary,
    identify_languages,
    train_language_model,
)
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, SYLLABLES, TextGenerator

VOCABULARY = Vocabulary(
    [b" a", b" ab", b"ab", b"aba", b"ba", b"babab", "é".encode(), b"ka", b"lo", b" mi"]
)
# Synthetic languages; the first two share an alphabet.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": ["да", "нет", "ли"],
}


def segmentations(text_bytes: bytes) -> list[list[int]]:
    prefixes = (
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if text_bytes.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(text_bytes[len(piece) :])
    ] or [[]]


@pytest.fixture
def random_model():
    counts = np.random.default_rng(1).random((len(VOCABULARY.pieces), 2))
    return LanguageModel(VOCABULARY, ["aa", "bb"], np.zeros(2), counts)


def test_forward_algorithm_matches_sum_over_all_segmentations(random_model):
    texts = ["ababab", "aba Éa\nabab", "z", "ab ab"]
    for text, actual in zip(
        texts, random_model.log_likelihoods(pa.array(texts)), strict=True
    ):
        paths = segmentations(f" {' '.join(text.lower().split())}".encode())
        expected = np.logaddexp.reduce(
            [random_model.log_probabilities[path].sum(axis=0) for path in paths]
        )
        assert actual == pytest.approx(expected, rel=1e-5)


def test_expected_counts_weight_segmentations_by_probability(random_model):
    paths = segmentations(b" ababab")
    expected = np.zeros(random_model.log_probabilities.shape)
    probabilities = [
        math.exp(random_model.log_probabilities[path, 1].sum()) for path in paths
    ]
    for path, probability in zip(paths, probabilities, strict=True):
        np.add.at(expected[:, 1], path, 3 * probability / sum(probabilities))
    word_counts = pa.record_batch(
        {"lang": ["bb", "bb"], "word": ["ababab", "ABABAB"], "count": [1, 2]}
    )
    assert random_model.expected_counts(word_counts) == pytest.approx(
        expected.ravel(), abs=1e-4
    )


def test_log_likelihood_includes_every_byte_of_long_word(random_model):
    space_log_prob, letter_log_prob = (
        random_model.log_probabilities[VOCABULARY.pieces.index(piece)]
        for piece in (b" ", b"z")
    )
    (actual,) = random_model.log_likelihoods(pa.array(["z" * 200_000]))
    assert actual == pytest.approx(space_log_prob + 200_000 * letter_log_prob, rel=1e-4)


def test_identifies_language_of_held_out_texts(frame):
    generator = TextGenerator(10)
    rows = [
        (n, generator.text(40, LANGUAGES[lang]), lang)
        for n, lang in enumerate(list(LANGUAGES) * 40)
    ]
    docs_df = frame(rows, f"{DOCUMENTS_SCHEMA}, lang string")
    model = train_language_model(
        docs_df.filter("doc_id < 90"), VOCABULARY, examples_per_language=15
    )
    assert (
        identify_languages(docs_df.filter("doc_id >= 90"), model)
        .filter("lang_pred = lang AND score > 0.9")
        .count()
        == 30
    )


def test_edge_case_rows_without_letters_are_undetermined(odd_docs):
    predictions_df = identify_languages(
        odd_docs.replace("", "12 + 3!", "text"),
        train_language_model(odd_docs, VOCABULARY),
    )
    assert tuples(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert (
        predictions_df.filter(
            "lang_pred IN ('aa', 'bb') AND score BETWEEN 0.5 AND 1"
        ).count()
        == 8
    )


def test_model_trained_on_empty_table_predicts_undetermined(no_docs, odd_docs):
    model = train_language_model(no_docs, VOCABULARY)
    assert identify_languages(no_docs, model).isEmpty()
    assert set(tuples(identify_languages(odd_docs, model), "lang_pred", "score")) == {
        ("und", 0)
    }
