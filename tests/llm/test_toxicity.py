import math
from itertools import product

import pytest

from smeltery.llm.deobfuscation import (
    NGRAM_ORDER,
    START_PADDING,
    Deobfuscator,
    train_character_model,
)
from smeltery.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from smeltery.session import small_frame
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, LABELS_SCHEMA, TextGenerator

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "loser", "stupid", "trash", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "1053r": "loser",
    "id!ot": "idiot",
    "TR@$H": "trash",
    "st*pid": "stupid",
    "stuupid": "stupid",
    "stuuuuupiiiid": "stupid",
    "foooool": "fool",
    "f00l": "fool",
    "i.d.i.o.t": "idiot",
    "id\u200biot": "idiot",
    "l 0 0 0 s e r": "loser",
    "s t u p i d f o o l": "stupid fool",
}


def train(spark, extra_toxic_texts=()):
    gen, docs = TextGenerator(8), []
    for doc_id in range(400):
        keywords = gen.sample(INSULTS, 2) if doc_id % 4 == 0 else ["good", "tool"]
        docs.append(
            (
                doc_id,
                " ".join([gen.text(30), *keywords, gen.text(gen.randrange(90))]) + ".",
            )
        )
    docs += enumerate(extra_toxic_texts, 400)
    labels = [
        (doc_id, None, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id, _ in docs
    ]
    return train_toxicity_model(
        small_frame(spark, docs, DOCUMENTS_SCHEMA),
        small_frame(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


@pytest.fixture(scope="module")
def rant():
    """Return a toxic text with thousands of words that appear in no other document."""
    return (
        TextGenerator(10).text(
            6_000, ["".join(letters) for letters in product("cghjqwxz", "aeiouy")]
        )
        + " idiot"
    )


def test_training_deduplicates_identical_texts(spark, rant):
    single_model = train(spark, [rant])
    duplicated_model = train(spark, [rant] * 100)
    assert (duplicated_model.hazards, duplicated_model.base) == (
        single_model.hazards,
        single_model.base,
    )
    assert min(map(duplicated_model.score, INSULTS)) >= 0.7


def test_detects_all_insults_after_training_on_long_toxic_near_duplicates(spark, rant):
    model = train(spark, [f"{rant} ya{'ha' * i}" for i in range(100)])
    assert [insult for insult in INSULTS if model.score(insult) >= 0.7] == INSULTS
    assert model.score(rant[:300]) < 0.1


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_obfuscated_insult_is_restored_and_scores_same_as_plain_text(model, disguise):
    assert (
        model.decoder.restore(f"Kalo {disguise}\nmire")
        == f"kalo {OBFUSCATIONS[disguise]} mire"
    )
    assert (
        model.score(f"kalo {disguise} mire")
        == model.score(f"kalo {OBFUSCATIONS[disguise]} mire")
        >= 0.7
    )


@pytest.mark.parametrize(
    "setting",
    ["{}", "[{}]", "*{}*", "you:{}", "you,{}", "“{}”", "‘{}’", "«{}»", "you—{}"],
)
def test_spaced_out_insult_is_restored_after_any_punctuation(model, setting):
    assert model.decoder.restore(setting.format("i d i o t")) == setting.format("idiot")
    assert model.score(setting.format("i d i o t")) >= 0.7


def test_unobfuscated_text_is_unchanged(model):
    text = "good tool, 2024 kalo. 555-0100 3.14"
    assert model.decoder.restore(text) == text


@pytest.mark.parametrize(
    ("span", "spaced"), [("1d11o7", False), ("f0o0*l", False), ("t 0 o 1 a", True)]
)
def test_viterbi_finds_minimum_cost_path(model, span, spaced):
    decoder = model.decoder.spans

    def path_cost(path) -> float:
        words = "".join(candidate for candidate, _ in path).split(" ")[:-1]
        ngrams = (
            f"{START_PADDING}{word} "[i : i + NGRAM_ORDER]
            for word in words
            for i in range(len(word) + 1)
        )
        return math.fsum(
            [
                *(channel_cost for _, channel_cost in path),
                *map(decoder.model.cost, ngrams),
            ]
        )

    best_path = min(product(*decoder.lattice(span, spaced)), key=path_cost)
    assert (
        decoder.decode(span, spaced)
        == "".join(candidate for candidate, _ in best_path).rstrip()
    )


def test_rare_language_is_restored_despite_many_higher_frequency_ngrams(frame):
    # Synthetic text of random ideographs, with about 600,000 distinct n-grams.
    gen = TextGenerator(18)
    ideographs = list(map(chr, range(0x4E00, 0x9FA0)))
    cjk_text = " ".join("".join(gen.choices(ideographs, k=100)) for _ in range(6_000))
    model = train_character_model(
        frame(list(enumerate([cjk_text] * 4 + ["idiot"] * 3)), DOCUMENTS_SCHEMA)
    )
    assert Deobfuscator(model).restore("1d10t") == "idiot"
    assert all(model.is_common(word[-NGRAM_ORDER:]) for word in cjk_text.split())


def test_long_text_causes_no_false_positive_or_false_negative(model):
    long_text = TextGenerator(9).text(20_000)
    assert model.score(long_text) < 0.1 and model.score(f"{long_text} l0ser") >= 0.7


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(model, odd_docs, no_docs):
    assert (
        score_toxicity(odd_docs, model).filter("score BETWEEN 0 AND 0.1").count()
        == odd_docs.count()
    )
    clean_df = drop_toxic(odd_docs.replace("", "1d10t", "text"), model)
    assert tuples(clean_df) == tuples(odd_docs.filter("NOT doc_id <=> 2"))
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 1), (2, 0, 0), (4, None, 1), (4, 1, 0), (5, 1, None), (None, 0, 1)]],
)
def test_model_with_insufficient_labels_predicts_non_toxic(frame, odd_docs, labels):
    docs_df = odd_docs if labels else odd_docs.limit(0)
    model = train_toxicity_model(docs_df, frame(labels, LABELS_SCHEMA))
    assert model.score(None) == model.score("any t3xt") < 0.7
