"""Toxicity scoring on deobfuscated text.

The model is a noisy-OR: each term (a word or word prefix) has an independent probability of making a text
toxic. An insult therefore contributes the same regardless of text length, and a text with no toxic terms scores
low however long it is. Terms and probabilities are learned from labelled documents; there is no built-in word list.
"""

import math
import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    log,
    sort_array,
    when,
    xxhash64,
)

from smeltery.llm.batches import limit_batch_bytes
from smeltery.llm.corpus import sample_labelled_docs
from smeltery.llm.deobfuscation import LETTER, Deobfuscator, train_character_model
from smeltery.sources.scratch import materialize_measured

WORD_PATTERN = re.compile(f"{LETTER}+")
# Lengths of the word prefixes used as terms, so that a stem generalizes to unseen suffixes.
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum likelihood ratio (G) statistic for a candidate term. About 1 in 10,000 terms reaches it by chance.
MIN_G_STATISTIC = 15.0
# L2 regularization spreads the weight for a toxic text across all its candidate terms, so the
# many rare words in a text with many near-duplicates end up with negligible weights.
L2_PENALTY = 1.0
EM_STEPS = 300
# Terms with a lower hazard barely affect the score and are pruned from the model.
MIN_HAZARD = 0.01


class ToxicityModel:
    """A noisy-OR model with a deobfuscator and per-term hazards that add to every text's ``base`` hazard."""

    def __init__(self, decoder: Deobfuscator, hazards: dict[str, float], base: float):
        self.decoder = decoder
        self.hazards = hazards
        self.base = base
        self._finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in hazards:
            self._finder.add_word(term.rstrip())
        self._finder.make_automaton()

    def score(self, text: str | None) -> float:
        """Return the probability that the full deobfuscated text is toxic."""
        return -math.expm1(
            -self.base - math.fsum(map(self.hazards.get, self.terms_in(text or "")))
        )

    def terms_in(self, text: str) -> set[str]:
        """Return the deobfuscated text's in-vocabulary :func:`terms` without enumerating the rest."""
        deobfuscated = f" {self.decoder.restore(text)} "
        matches = set()
        for end_idx, length in self._finder.iter(deobfuscated) if self.hazards else ():
            if not deobfuscated[end_idx - length].isalpha():
                prefix = deobfuscated[end_idx - length + 1 : end_idx + 1]
                matches |= (
                    {prefix}
                    if deobfuscated[end_idx + 1].isalpha()
                    else {prefix, prefix + " "}
                )
        return matches & self.hazards.keys()


def terms(deobfuscated: str) -> set[str]:
    """Return the distinct words, each with a trailing space, and their prefixes."""
    words = set(WORD_PATTERN.findall(deobfuscated))
    all_terms = {word + " " for word in words}
    for length in reversed(STEM_LENGTHS):
        words = {word[:length] for word in words}
        all_terms.update([word for word in words if len(word) == length])
    return all_terms


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    The character model is trained on all texts. Hazards for all terms that reach ``MIN_G_STATISTIC`` are fitted on
    at most ``max_examples`` labelled documents, which are deobfuscated first. Texts with identical term sets are
    deduplicated into one example, labelled toxic if at least half of them are. Null labels and texts are skipped.
    Unless there are both toxic and clean examples, no terms are selected and all texts get the same score.
    """
    decoder = Deobfuscator(train_character_model(docs))
    sample = sample_labelled_docs(docs, labels, "toxic", max_examples)
    doc_terms = sample.mapInArrow(
        partial(_list_terms, decoder), "label boolean, terms array<string>"
    )
    grouped = doc_terms.groupBy(xxhash64("terms").alias("example"))
    examples, counts = materialize_measured(
        grouped.agg(
            (2 * count_if("label") >= count("*")).alias("label"),
            first("terms").alias("terms"),
        ),
        total=count("*"),
        toxic=count_if("label"),
    )
    if not 0 < counts["toxic"] < counts["total"]:
        return ToxicityModel(
            decoder, {}, -math.log1p(-counts["toxic"] / (counts["total"] + 1))
        )

    example_terms = examples.select("example", "label", explode("terms").alias("term"))
    term_counts = example_terms.groupBy("term").agg(
        count("*").alias("total"), count_if("label").alias("toxic")
    )
    candidates = term_counts.filter(
        _g_statistic(counts["toxic"] / counts["total"]) >= MIN_G_STATISTIC
    )
    toxic_by_term = (
        example_terms.filter("label").join(candidates, "term").groupBy("term", "total")
    )
    postings = (
        toxic_by_term.agg(sort_array(collect_list("example")).alias("examples"))
        .toArrow()
        .sort_by("term")
    )
    _, example_indices = np.unique(
        pc.list_flatten(postings["examples"]).to_numpy(), return_inverse=True
    )
    term_indices = pc.list_parent_indices(postings["examples"]).to_numpy()
    hazards, base = fit_noisy_or(
        example_indices, term_indices, postings["total"].to_numpy(), **counts
    )
    fitted = zip(postings["term"].to_pylist(), hazards.tolist(), strict=True)
    return ToxicityModel(
        decoder, {term: hazard for term, hazard in fitted if hazard >= MIN_HAZARD}, base
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` for each row's ``text``, replacing any existing column of that name.

    Rows are scored independently, so ids are not used. Null or empty text gets the model's lowest score.
    """
    return docs.withColumn("score", _score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(model) < threshold)


def fit_noisy_or(
    example_indices: np.ndarray,
    term_indices: np.ndarray,
    doc_freqs: np.ndarray,
    total: int,
    toxic: int,
) -> tuple[np.ndarray, float]:
    """Fit the per-term hazards and the base hazard using expectation-maximization (EM).

    Toxic example ``example_indices[i]`` contains term ``term_indices[i]``. Clean examples contribute only through
    ``total`` and ``doc_freqs``, the number of examples of either class that contain each term.
    """
    # EM reduces overestimates very slowly, so start by splitting a responsibility of 1 across each example's terms.
    initial_weights = 1 / np.bincount(example_indices)[example_indices]
    hazards = np.bincount(term_indices, initial_weights, len(doc_freqs)) / doc_freqs
    base = 0.1
    for _ in range(EM_STEPS):
        inverse_probs = -1 / np.expm1(
            -base - np.bincount(example_indices, hazards[term_indices], toxic)
        )
        expected_counts = hazards * np.bincount(
            term_indices, inverse_probs[example_indices], len(hazards)
        )
        hazards = (
            2
            * expected_counts
            / (doc_freqs + np.sqrt(doc_freqs**2 + 4 * L2_PENALTY * expected_counts))
        )
        base = (base * inverse_probs.sum() + 0.5) / (total + 1)
    return hazards.round(9), round(float(base), 9)


def _g_statistic(toxic_rate: float) -> Column:
    """Compute the G statistic of a term's class counts against ``toxic_rate``, or 0 if its rate is no higher."""
    toxic = col("toxic")
    clean = col("total") - col("toxic")

    def compute_contribution(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (rate * col("total")))
        ).otherwise(0.0)

    statistic = compute_contribution(toxic, toxic_rate) + compute_contribution(
        clean, 1 - toxic_rate
    )
    return when(toxic > toxic_rate * col("total"), statistic).otherwise(0.0)


def _list_terms(
    decoder: Deobfuscator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        doc_terms = [
            sorted(terms(decoder.restore(text))) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "label": batch["label"],
                "terms": pa.array(doc_terms, pa.list_(pa.string())),
            }
        )


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return predict_toxicity("text")
