"""Licence detection using a paragraph classifier whose predictions are verified by template matching.

A sparse multinomial logistic regression on word unigrams and bigrams assigns each paragraph to a licence
family or to the unknown class. The temperature and the unknown-class bias are calibrated on held-out
examples. Inference uses only column expressions and broadcast joins against the small model.
"""

import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from smeltery.llm import license_texts
from smeltery.llm.corpus import with_doc_key, sample_by_hash
from smeltery.llm.expressions import ASCII_SEPARATORS, bind, literal_rows, ngrams, words
from smeltery.operators.joins import lookup

UNKNOWN = "unknown"
PARAGRAPH_BREAK = "\n"
# Minimum number of bigrams for a paragraph to count as a template fragment, such as one wrapped line.
MIN_PART_BIGRAMS = 8
# L1 and L2 regularization strengths, per example.
LASSO, RIDGE = 1e-4, 1e-5
DESCENT_STEPS = 150
EXAMPLES_PER_FAMILY = 120

Example = tuple[set[str], int]


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier. Its size is bounded by the templates, regardless of corpus size."""

    families: list[str]
    intercepts: list[float]
    """Each family's log odds against the unknown class for a paragraph with no weighted n-grams."""
    weights: dict[str, list[float]]
    """Each template n-gram's contribution to the per-family log odds. Many weights are zero."""
    cues: list[str]
    """Prefilter keywords: one word from every n-gram with a nonzero weight."""
    templates: list[list[list[str]]]
    """The bigrams of each template, grouped by family."""


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_background: int = 2_000,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier on the ``(family, paragraph)`` pairs in ``templates``, by default the built-in ones.

    The unknown class is trained on hard negatives and up to ``max_background`` paragraphs hash-sampled from ``docs``
    (``doc_id``, ``text``). Sampled paragraphs that resemble a template are excluded. ``docs`` may be empty.
    """
    labeled_texts = [
        *(templates or license_texts.templates()),
        *((UNKNOWN, text) for text in license_texts.build_negative_examples()),
    ]
    tokenized = (
        literal_rows(docs.sparkSession, labeled_texts, "family string, text string")
        .select("family", _words())
        .collect()
    )
    families = sorted({family for family, _ in labeled_texts} - {UNKNOWN})
    *positives, negatives = (
        [tokens for label, tokens in tokenized if label == family]
        for family in (*families, UNKNOWN)
    )
    vocabulary = sorted({gram for _, tokens in tokenized for gram in _grams(tokens)})
    bigrams = [
        [sorted(_grams(tokens) - set(tokens)) for tokens in texts]
        for texts in positives
    ]

    background = [
        grams
        for grams in _sample_paragraphs(docs, vocabulary, max_background)
        if not any(
            2 * len(grams.intersection(template)) > len(template)
            for family_bigrams in bigrams
            for template in family_bigrams
        )
    ]
    examples = _build_training_examples(
        positives, [*map(_grams, negatives), set()], background, random.Random(seed)
    )
    weights, intercepts = _fit_calibrated(examples, vocabulary, len(families))
    weights_by_gram = dict(zip(vocabulary, weights.round(4).tolist(), strict=True))

    background_counts = Counter(gram for grams in background for gram in grams)
    weighted_grams = (gram.split() for gram in vocabulary if any(weights_by_gram[gram]))
    cues = {
        min(gram, key=lambda word: (background_counts[word], -len(word)))
        for gram in weighted_grams
    }
    return LicenseModel(
        families, intercepts.round(4).tolist(), weights_by_gram, sorted(cues), bigrams
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect licence statements in each row of ``docs`` (``doc_id``, ``text``), treating each line as a paragraph.

    A finding requires a classifier probability of at least ``min_probability`` and a bigram overlap of at least
    ``min_similarity``, in either direction, with a template of that family. Returns ``doc_id``, ``findings`` (the
    0-based ``paragraph``, ``family``, ``probability`` and ``similarity``, in text order), their distinct ``families``
    and ``license``: the family of the most probable finding (ties go to the name that sorts last), or ``unknown``.

    Null or empty text yields no findings. Rows are scanned independently, even if their ids are null or
    duplicated. Other columns are ignored.
    """
    templates = zip(model.families, model.templates, strict=True)
    templates = literal_rows(
        docs.sparkSession, templates, "family string, templates array<array<string>>"
    )

    def compute_overlap(template: Column) -> Column:
        denominator = least(size(template), greatest("bigrams", lit(MIN_PART_BIGRAMS)))
        return try_divide(size(array_intersect(template, "grams")), denominator)

    verified_matches = (
        _classify_paragraphs(with_doc_key(docs), model)
        .filter(col("probability") >= min_probability)
        .join(broadcast(templates), "family")
        .withColumn("similarity", array_max(transform("templates", compute_overlap)))
        .filter(col("similarity") >= min_similarity)
    )
    findings_by_doc = verified_matches.groupBy("key").agg(
        F.max(struct("probability", "family"))["family"].alias("license"),
        sort_array(
            collect_list(struct("paragraph", "family", "probability", "similarity"))
        ).alias("findings"),
    )
    findings = coalesce("findings", array())
    return lookup(with_doc_key(docs).select("key"), findings_by_doc, "key").select(
        "key.doc_id",
        coalesce("license", lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(findings["family"])).alias("families"),
        findings.alias("findings"),
    )


def _classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict each paragraph's most probable ``family`` and its ``probability``.

    Paragraphs without a cue word are skipped: they would score only the intercepts and be classified as unknown.
    """

    def extract_features(tokens: Column) -> Column:
        bigrams = array_distinct(_bigrams(tokens))
        features = struct(
            concat(tokens, bigrams).alias("grams"), size(bigrams).alias("bigrams")
        )
        return when(exists(tokens, lambda word: word.isin(model.cues)), array(features))

    def add_weights(log_odds: Column, gram: Column) -> Column:
        return zip_with(log_odds, gram["weights"], lambda acc, weight: acc + weight)

    def predict_family(log_odds: Column) -> Column:
        max_logit = array_max(log_odds)
        normalizer = aggregate(
            log_odds, exp(-max_logit), lambda acc, logit: acc + exp(logit - max_logit)
        )
        family = element_at(
            lit(model.families), array_position(log_odds, max_logit).cast("int")
        )
        return array(
            struct(family.alias("family"), (1 / normalizer).alias("probability"))
        )

    weights = literal_rows(
        docs.sparkSession, model.weights.items(), "gram string, weights array<double>"
    )
    paragraphs = docs.select(
        "key", posexplode(split("row.text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    )
    matched_grams = (
        paragraphs.select("key", "paragraph", inline(bind(_words(), extract_features)))
        .select("key", "paragraph", "bigrams", explode("grams").alias("gram"))
        .join(broadcast(weights), "gram")
        .groupBy("key", "paragraph", "bigrams")
        .agg(sort_array(collect_set(struct("gram", "weights"))).alias("known"))
    )
    prediction = inline(
        bind(aggregate("known", lit(model.intercepts), add_weights), predict_family)
    )
    return matched_grams.select(
        "key", "paragraph", "bigrams", col("known.gram").alias("grams"), prediction
    )


def _sample_paragraphs(
    docs: DataFrame, vocabulary: list[str], sample_size: int
) -> list[set[str]]:
    """Return the in-vocabulary n-grams of one paragraph from each of up to ``sample_size`` documents."""
    paragraphs = split("text", PARAGRAPH_BREAK)
    paragraph = get(paragraphs, pmod(F.hash("doc_id"), size(paragraphs)))
    sample = sample_by_hash(docs.select("doc_id", paragraph.alias("text")), sample_size)
    grams = bind(_words(), lambda tokens: concat(tokens, _bigrams(tokens)))
    known_grams = array_intersect(split(lit(",".join(vocabulary)), ","), grams)
    return [set(row[0]) for row in sample.select(known_grams).collect()]


def _build_training_examples(
    positives: list[list[list[str]]],
    negatives: list[set[str]],
    background: list[set[str]],
    rng: random.Random,
) -> list[Example]:
    """Build a shuffled training set, roughly balanced across families, with unknown as the last class.

    Templates are augmented to mimic real text: cropped to a line, given a version suffix, or mixed with other words.
    """
    examples = [(grams, len(positives)) for grams in (*background, *negatives * 4)]
    for label, texts in enumerate(positives):
        width = MIN_PART_BIGRAMS + 2
        long_texts = (tokens for tokens in texts if len(tokens) > 1.5 * width)
        fragments = [
            tokens[start : start + width]
            for tokens in long_texts
            for start in range(len(tokens) - width + 1)
        ]
        for tokens in islice(
            cycle(texts + fragments), max(EXAMPLES_PER_FAMILY, len(texts + fragments))
        ):
            noise = (
                rng.choice(background) if background and rng.random() < 0.3 else set()
            )
            examples.append(
                (
                    _grams([*tokens, *rng.choice(license_texts.VERSIONS).split()])
                    | noise,
                    label,
                )
            )
    rng.shuffle(examples)
    return examples


def _fit_calibrated(
    examples: list[Example], vocabulary: list[str], n_families: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on 80% of the examples, then grid-search the temperature and bias that minimize log loss on the rest."""
    feature_index = {gram: column for column, gram in enumerate(vocabulary)}
    features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    for row, (grams, _) in enumerate(examples):
        features[
            row, [-1, *(feature_index[gram] for gram in grams if gram in feature_index)]
        ] = 1
    labels = np.eye(n_families + 1, dtype=np.float32)[[label for _, label in examples]]
    n_held_out = len(examples) // 5
    weights = _fit_sparse(features[n_held_out:], labels[n_held_out:]).astype(float)
    log_odds = features[:n_held_out] @ weights

    def held_out_loss(calibration: tuple[float, float]) -> float:
        return -np.sum(
            labels[:n_held_out]
            * np.log(_softmax(calibration[0] * log_odds + calibration[1]) + 1e-12)
        )

    scale, bias = min(
        product(np.linspace(0.5, 2, 16), np.linspace(-2, 2, 17)), key=held_out_loss
    )
    return scale * weights[:-1], scale * weights[-1] + bias


def _fit_sparse(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit elastic net weights with accelerated projected gradient descent. The last row holds the intercepts.

    N-gram weights are constrained to be non-negative, so other words in a paragraph cannot mask a licence.
    """
    step_size = 2 * len(features) / (features.T @ features.sum(axis=1) + 1)[:, None]
    weights = lookahead = np.zeros((features.shape[1], labels.shape[1] - 1), np.float32)
    for step in range(DESCENT_STEPS):
        gradient = (
            features.T
            @ (_softmax(features @ lookahead) - labels)[:, :-1]
            / len(features)
        )
        updated = lookahead - step_size * (gradient + RIDGE * lookahead)
        updated[:-1] = np.maximum(updated[:-1] - step_size[:-1] * LASSO, 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def _softmax(log_odds: np.ndarray) -> np.ndarray:
    """Convert per-family log odds to probabilities, with the unknown class in the last column."""
    scores = np.pad(log_odds, ((0, 0), (0, 1)))
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _words() -> Column:
    return words(lower("text"), ASCII_SEPARATORS)


def _bigrams(tokens: Column) -> Column:
    return ngrams(tokens, 2, lambda *pair: concat_ws(" ", *pair))


def _grams(tokens: Sequence[str]) -> set[str]:
    return {*tokens, *map(" ".join, pairwise(tokens))}
