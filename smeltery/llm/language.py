"""Language identification with unigram models over a shared public vocabulary, marginalized over segmentations.

Each language assigns its own probability to every subword piece in the vocabulary. The likelihood of a text is
the sum over all its segmentations, which the forward algorithm computes without enumerating them. The
probabilities are learned by expectation maximization as in Kudo, "Subword Regularization" (2018); the
vocabulary itself is fixed. Pieces never cross word boundaries, so a text's likelihood is a product over its
words, and each distinct word in a batch is scored once.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, pmod, xxhash64

from smeltery.llm.batches import (
    TokenizedTexts,
    limit_batch_bytes,
    mark_run_starts,
    split_ranges_by_size,
)
from smeltery.llm.corpus import materialize_for_join
from smeltery.llm.expressions import words
from smeltery.sources.scratch import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
# Longer words are split into chunks of this many bytes, and every chunk is scored.
PART_BYTES = 255
# Approximate number of input bytes per lattice.
LATTICE_BYTES = 2**17
# Smoothing weights for the distribution pooled over all languages and for the uniform distribution.
POOLED_SHARE = 0.01
UNIFORM_SHARE = 0.001


class Vocabulary:
    """Byte-level subword pieces stored as a trie. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        prefixes = dict.fromkeys(
            piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes], start=-1)}
        self.steps = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        """Trie transitions: looks up a node's index by ``256 * parent index + byte``. The root's index is -1."""
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` ranks file. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls([base64.b64decode(line.split()[0]) for line in lines if line])


class Lattice:
    """Segmentation lattice for a batch of lowercased, space-prefixed words, with one edge per piece occurrence.

    Edges are grouped by end offset within the word and by length. No two edges in a group end at the same
    byte, so the forward and backward passes process each group across all words in one vectorized step.
    """

    def __init__(self, vocabulary: Vocabulary, word_array: pa.Array):
        lowercased = pc.utf8_lower(word_array)
        data = np.frombuffer(
            (" " + " ".join(lowercased.to_pylist())).encode(), np.uint8
        )
        sizes = pc.binary_length(lowercased).to_numpy() + 1
        self._words = np.repeat(np.arange(len(sizes)), sizes)
        offsets = (
            np.arange(len(data)) - (np.cumsum(sizes) - sizes)[self._words]
        ) % PART_BYTES
        self._begins_part = np.append(offsets == 0, True)

        edges = []
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        while len(starts):
            nodes = vocabulary.steps.get_indexer(256 * nodes + data[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            pieces = vocabulary.piece_at[nodes]
            edges.append(
                (starts[pieces >= 0], starts[pieces >= 0] + length, pieces[pieces >= 0])
            )
            can_extend = ~self._begins_part[starts + length]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, ends, pieces = map(np.concatenate, zip(*edges, strict=True))
        group_keys = (256 * offsets[ends - 1] + ends - starts).astype(np.uint16)
        order = np.argsort(group_keys, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self.pieces = pieces[order]
        self._groups = [
            slice(*span)
            for span in pairwise(
                [*np.flatnonzero(mark_run_starts(group_keys[order])), len(order)]
            )
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (words, languages) log likelihoods from (pieces, languages) log probabilities."""
        forward = self._forward(
            lambda group: log_probabilities.take(self.pieces[group], axis=0)
        )
        chunk_ends = np.flatnonzero(self._begins_part)[1:]
        return np.add.reduceat(
            forward[chunk_ends].astype(float),
            np.flatnonzero(mark_run_starts(self._words[chunk_ends - 1])),
        )

    def edge_words(self) -> np.ndarray:
        return self._words[self._starts]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability by forward-backward, given the edge log probabilities."""
        forward = self._forward(weights.__getitem__)
        backward = self._sweep(
            self._groups[::-1], self._ends, self._starts, weights.__getitem__
        )
        log_normalizer = forward[
            np.flatnonzero(self._begins_part)[
                np.cumsum(self._begins_part)[self._starts]
            ]
        ]
        return np.exp(
            forward[self._inner(self._starts)]
            + weights
            + backward[self._inner(self._ends)]
            - log_normalizer
        )

    def _forward(self, get_weights: Callable[[slice], np.ndarray]) -> np.ndarray:
        return self._sweep(self._groups, self._starts, self._ends, get_weights)

    def _sweep(
        self,
        groups: list[slice],
        sources: np.ndarray,
        targets: np.ndarray,
        get_weights: Callable,
    ) -> np.ndarray:
        """Return, for each position, the log of the total probability of all paths to it from a chunk boundary."""
        log_sums = np.full(
            (len(self._begins_part) + 1, *get_weights(slice(0)).shape[1:]),
            -np.inf,
            np.float32,
        )
        log_sums[-1] = 0
        sources = self._inner(sources)
        for group in groups:
            incoming = log_sums.take(sources[group], axis=0) + get_weights(group)
            log_sums[targets[group]] = np.logaddexp(
                log_sums.take(targets[group], axis=0), incoming
            )
        return log_sums

    def _inner(self, positions: np.ndarray) -> np.ndarray:
        """Replace positions on a chunk boundary with -1, the sentinel index for the empty path."""
        return np.where(self._begins_part[positions], -1, positions)


class LanguageModel:
    """Unigram model holding piece log probabilities, one column per language, and language log priors."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        languages: list[str],
        log_priors: np.ndarray,
        counts: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self.languages = languages
        self.log_priors = log_priors
        unsmoothed = counts / np.maximum(counts.sum(axis=0), 1e-9)
        pooled = unsmoothed.sum(axis=1, keepdims=True) / max(len(languages), 1)
        smoothed = (
            (1 - POOLED_SHARE - UNIFORM_SHARE) * unsmoothed
            + POOLED_SHARE * pooled
            + UNIFORM_SHARE / len(counts)
        )
        self.log_probabilities = np.log(smoothed).astype(np.float32)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language as ``lang_pred`` and its posterior probability as ``score``."""
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self.log_likelihoods(texts) + self.log_priors
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            best_indices = np.where(has_letter, log_joint.argmax(axis=1), -1)
            scores = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = np.array([*self.languages, UNDETERMINED], object)[best_indices]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with shape (texts, languages)."""
        tokens = TokenizedTexts(texts)
        word_scores = np.empty((len(self.languages), len(tokens.vocabulary)))
        for span, lattice in self._lattices(tokens.vocabulary):
            word_scores[:, span] = lattice.log_likelihoods(self.log_probabilities).T
        return np.column_stack(
            [
                np.bincount(tokens.rows, scores[tokens.codes], len(texts))
                for scores in word_scores
            ]
        )

    def expected_counts(self, word_counts: pa.RecordBatch) -> np.ndarray:
        """Compute expected piece counts per language (the E-step) from ``lang``, ``word`` and ``count`` columns."""
        language_indices = pc.index_in(
            word_counts["lang"], pa.array(self.languages)
        ).to_numpy()
        frequencies = word_counts["count"].to_numpy()
        counts = np.zeros(self.log_probabilities.size)
        for span, lattice in self._lattices(word_counts["word"]):
            rows = span.start + lattice.edge_words()
            flat_indices = lattice.pieces * len(self.languages) + language_indices[rows]
            posteriors = lattice.edge_posteriors(
                self.log_probabilities.ravel()[flat_indices]
            )
            counts += np.bincount(
                flat_indices, frequencies[rows] * posteriors, len(counts)
            )
        return counts

    def _lattices(self, word_array: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for start, end in split_ranges_by_size(
            pc.binary_length(word_array).to_numpy(), LATTICE_BYTES
        ):
            yield slice(start, end), Lattice(self.vocabulary, word_array[start:end])


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    examples_per_language: int = 5_000,
    em_steps: int = 3,
) -> LanguageModel:
    """Train a model on ``docs`` (``doc_id``, ``text``, ``lang``), skipping rows with a null text or language.

    Languages with more than ``examples_per_language`` documents are downsampled by hash to about that many.
    Priors use the counts before sampling. With no documents, the model has no languages and predicts ``und``.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    doc_counts_df = materialize_for_join(
        labelled.groupBy("lang").agg(count("*").alias("documents"))
    )
    doc_counts = dict(sorted(doc_counts_df.collect()))
    is_sampled = pmod(xxhash64("doc_id", "text"), "documents") < examples_per_language
    tokens = (
        labelled.join(doc_counts_df, "lang")
        .where(is_sampled)
        .select("lang", explode(words(col("text"))).alias("word"))
    )
    word_counts = materialize(tokens.groupBy("lang", "word").count())

    build_model = partial(
        LanguageModel, vocabulary, list(doc_counts), np.log(list(doc_counts.values()))
    )
    model = build_model(np.ones((len(vocabulary.pieces), len(doc_counts))))
    for _ in range(em_steps):
        partial_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, model), "cell long, count double"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(model.log_probabilities.shape)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        model = build_model(counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns predicted from ``text``, replacing existing columns with those names.

    Text that is null or has no letters gets ``und`` and a score of 0. Ties go to the first language in code point
    order. Rows are scored independently, so ids are not used.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(batch["text"])
                for batch in limit_batch_bytes([pa.record_batch({"text": texts})])
            ]
        )

    prediction = predict_language("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = sum(
        map(model.expected_counts, batches), np.zeros(model.log_probabilities.size)
    )
    yield pa.record_batch(
        {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
    )
