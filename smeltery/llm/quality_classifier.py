"""A site-aware document quality classifier based on hierarchical empirical Bayes.

A logistic regression scores each text. The other documents on the same host give the host's positive rate,
shrunk towards the global rate, and those under the same path give the path's rate, shrunk towards the host's.
The path rate is the prior, which is updated with the text score. The shrinkage at each level is estimated
from its between-group variance, so a site with few documents stays close to its parent level, and the site
has no effect when it does not predict quality.
"""

import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    regexp_extract,
)

from smeltery.llm.corpus import sample_labelled_docs
from smeltery.llm.expressions import url_host
from smeltery.operators.joins import lookup
from smeltery.sources.scratch import materialize

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".?",
    ",;:",
    "!",
    "|",
    "\n",
    " ",
)
WORD_BUCKETS = 128
L2_PENALTY = 1.0
NEWTON_STEPS = 30
# Log odds are clipped to this magnitude. Null or blank text gets the lower bound.
MAX_LOG_ODDS = 20.0
# Minimum and maximum prior weight per level, as an equivalent number of documents.
PRIOR_WEIGHTS = (2.0, 1e9)


def extract_text_features(text: str) -> tuple[list[float], np.ndarray]:
    """Return text statistics, such as length and repetition ratios, and a hashed term frequency vector."""
    encoded = text.encode()
    words = encoded.lower().split() or [b""]
    lines = encoded.split(b"\n")
    word_counts = Counter(words)
    bigram_counts = Counter(pairwise(words))
    byte_freqs = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256) / max(
        len(encoded), 1
    )
    ratios = [
        *(
            byte_freqs[list(char_class.encode())].sum()
            for char_class in CHARACTER_CLASSES
        ),
        1 - len(word_counts) / len(words),
        1 - (len(bigram_counts) + 1) / len(words),
        1 - len(set(lines)) / len(lines),
        max(word_counts.values()) / len(words),
        sum(count for word, count in word_counts.items() if len(word) <= 3)
        / len(words),
        1 / len(words),
    ]
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % WORD_BUCKETS
    term_freqs = np.bincount(buckets, list(word_counts.values()), WORD_BUCKETS) / len(
        words
    )
    return [
        *np.sqrt(ratios),
        np.log(len(words)),
        np.log1p(len(encoded) / len(words)),
    ], np.sqrt(term_freqs)


class TextClassifier:
    """A logistic regression on :func:`extract_text_features`, with the training set's base rate as log odds."""

    def __init__(self, weights: np.ndarray, intercept: float, base_log_odds: float):
        self.weights = weights
        self.intercept = intercept
        self.base_log_odds = base_log_odds

    def log_odds(self, text: str | None) -> float:
        if not text or text.isspace():
            return -MAX_LOG_ODDS
        return np.clip(
            np.concatenate(extract_text_features(text)) @ self.weights + self.intercept,
            -MAX_LOG_ODDS,
            MAX_LOG_ODDS,
        )


def train_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Fit on at most ``max_examples`` of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``).

    Null labels and texts are skipped. With no training examples, every non-blank text has a probability of 0.5.
    """

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.concatenate(extract_text_features(text.as_py()), dtype=np.float32)
                for text in texts
            ]
        )

    sample = sample_labelled_docs(docs, labels, "quality", max_examples).select(
        "label", featurize("text").alias("features")
    )
    examples = sample.toArrow()
    n_stats = len(extract_text_features("")[0])
    inputs = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .astype(float)
        .reshape(-1, n_stats + WORD_BUCKETS)
    )
    if not len(inputs):
        return TextClassifier(np.zeros(inputs.shape[1]), 0.0, 0.0)

    is_positive = examples["label"].to_numpy()
    means = inputs.mean(axis=0)
    scales = np.append(inputs[:, :n_stats].std(axis=0) + 0.01, np.ones(WORD_BUCKETS))
    *weights, intercept = _fit_logistic(
        np.column_stack([(inputs - means) / scales, np.ones(len(inputs))]), is_positive
    )
    base_log_odds = np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
    return TextClassifier(
        weights / scales,
        float(intercept - means @ (weights / scales)),
        float(base_log_odds),
    )


def score_quality(
    docs: DataFrame, classifier: TextClassifier, labels: DataFrame
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``host``, ``path``); see :func:`url_levels`.

    Returns ``doc_id``, ``host``, ``path``, ``text_score`` (from the text alone), ``host_prior``, ``path_prior``
    and ``score``, the probability that the document is high quality. Each document contributes its label from
    ``labels`` (``doc_id``, ``quality``), or its text score if unlabelled, to the site statistics. Priors are
    leave-one-out: they exclude the document's own contribution.

    Null or empty text scores about 0. A null host or path is treated as an empty string. Every row is scored,
    even if its id is null or duplicated. Extra columns are ignored.
    """

    @arrow_udf("double")
    def predict_log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.log_odds(text.as_py()) for text in texts], pa.float64()
        )

    site_cols = (
        coalesce(col(level).cast("string"), lit("")).alias(level)
        for level in ("host", "path")
    )
    scored = materialize(
        docs.select("doc_id", *site_cols, predict_log_odds("text").alias("log_odds"))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("quality").cast("double")).alias("label")
    )
    observed = lookup(scored, doc_labels, "doc_id").withColumn(
        "own", coalesce("label", _sigmoid(col("log_odds")))
    )

    path_stats = observed.groupBy("host", "path").agg(
        F.count("*").alias("n"),
        F.sum("own").alias("good"),
        expr("sum(own * own) AS squares"),
    )
    path_stats = materialize(path_stats.withColumn("n", col("n").cast("double")))
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    site_stats = lookup(path_stats, host_stats, "host")
    global_rate, host_weight, path_weight = _estimate_hyperparameters(site_stats)

    host_prior = (col("host_good") - col("own") + host_weight * global_rate) / (
        col("host_n") - 1 + host_weight
    )
    path_prior = (col("good") - col("own") + path_weight * host_prior) / (
        col("n") - 1 + path_weight
    )
    prior_log_odds = log((path_prior + 1e-6) / (1 - path_prior + 1e-6))
    return lookup(observed, site_stats, "host", "path").select(
        "doc_id",
        "host",
        "path",
        _sigmoid(col("log_odds")).alias("text_score"),
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        _sigmoid(col("log_odds") - classifier.base_log_odds + prior_log_odds).alias(
            "score"
        ),
    )


def url_levels(url: Column) -> dict[str, Column]:
    """Extract the ``host`` and ``path`` columns from a URL, where ``path`` is its top-level directory."""
    top_dir = regexp_extract(url, r"^(?:[^/?#]*//)?[^/?#]*/([^/?#]*)/", 1)
    return {"host": url_host(url), "path": top_dir}


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global positive rate and the host and path prior weights, as equivalent document counts.

    Each weight is the within-path variance divided by that level's between-group variance. Both are estimated
    by the method of moments, as in a nested ANOVA.
    """
    sums = site_stats.selectExpr(
        "sum(n) AS n",
        "sum(good) AS good",
        "sum(squares) AS squares",
        "count(*) AS paths",
        "sum(n / host_n) AS hosts",
        "sum(good * good / n) AS path_squares",
        "sum(good * host_good / host_n) AS host_squares",
        "sum(n * n / host_n) AS path_sizes",
        "sum(n * host_n) AS host_sizes",
    ).first()
    if not sums.paths:
        return 0.5, *PRIOR_WEIGHTS
    global_rate = (sums.good + 1) / (sums.n + 2)
    within_var = (
        sums.squares - sums.path_squares + global_rate * (1 - global_rate)
    ) / (sums.n - sums.paths + 1)

    def estimate_weight(sum_squares: float, dof: float, scale: float) -> float:
        excess = sum_squares - dof * within_var
        return float(
            np.clip(
                within_var * scale / excess if min(excess, scale) > 1e-6 else np.inf,
                *PRIOR_WEIGHTS,
            )
        )

    return (
        global_rate,
        estimate_weight(
            sums.host_squares - sums.good**2 / sums.n,
            sums.hosts - 1,
            sums.n - sums.host_sizes / sums.n,
        ),
        estimate_weight(
            sums.path_squares - sums.host_squares,
            sums.paths - sums.hosts,
            sums.n - sums.path_sizes,
        ),
    )


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * (predicted * (1 - predicted))
        ) @ inputs + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - predicted) - L2_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
