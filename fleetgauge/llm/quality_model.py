"""A language-agnostic document quality classifier that uses text statistics, not a vocabulary.

The model is a logistic regression on piecewise linear functions of a few features: length,
character class ratios, and word, n-gram and line repetition.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import distinct, window_hashes, word_hashes
from fleetgauge.llm.columns import text_or_empty
from fleetgauge.llm.tasks import map_texts

MAX_TRAINING_ROWS = 50_000

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t",
    "\n",
)
_CLASS_MEMBERS = np.array(
    [[chr(n) in char_class for char_class in _CHARACTER_CLASSES] for n in range(256)]
)
_NGRAM_WORDS = 4
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
_PENALTY, _MOST_STEPS, _TOLERANCE = 1.0, 50, 1e-6


def features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per text, computed over the full text."""
    words, offsets = word_hashes(texts)
    ngrams = window_hashes(words, _NGRAM_WORDS)
    rows = []
    for text, (start, end) in zip(texts, pairwise(offsets.tolist())):
        doc_words = words[start:end]
        doc_ngrams = ngrams[start : max(end - _NGRAM_WORDS + 1, start)]
        word_count = max(len(doc_words), 1)
        lines = [line for line in text.split(b"\n") if line]
        rows.append(
            (
                np.log1p(len(doc_words)),
                np.log1p(len(text) / word_count),
                np.log1p(len(distinct(doc_words))) / np.log1p(word_count),
                np.count_nonzero(doc_words[1:] == doc_words[:-1]) / word_count,
                (len(doc_ngrams) - len(distinct(doc_ngrams))) / word_count,
                (len(lines) - len(set(lines))) / max(len(lines), 1),
            )
        )
    byte_frequencies = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
        for text in texts
    ]
    return np.hstack([rows, np.array(byte_frequencies) @ _CLASS_MEMBERS])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Without ``weights``, it uses only the prior and rates every text good."""

    prior_log_odds: float
    knots: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityModel":
        """Fit the model on at most ``max_rows`` labelled documents, sampled by id hash.

        Labels are 1 for good and 0 for bad. Other labels, null ids and ids with conflicting labels
        are dropped. If fewer than two classes remain, return a prior-only model.
        """
        sample_key = F.xxhash64("doc_id")
        sampled_labels_df = (
            labels.select(
                labels[id_column].alias("doc_id"), labels[label_column].alias("label")
            )
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .filter("label IN (0, 1)")
            .orderBy(sample_key)
            .limit(max_rows)
        )
        texts_df = docs.select(
            docs[id_column].alias("doc_id"), text_or_empty(docs, text_column).alias("t")
        )
        labelled_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        passthrough_cols = [F.col("doc_id"), F.col("label")]
        features_df = map_texts(
            labelled_df,
            passthrough_cols,
            F.col("t"),
            _feature_rows,
            "shape array<double>",
        )
        sample = features_df.orderBy(sample_key, "shape").limit(max_rows).toArrow()

        targets = sample["label"].to_numpy()
        if len(set(targets)) < 2:
            return cls(prior_log_odds=np.log(99))
        feature_matrix = (
            sample["shape"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(targets), -1)
        )
        knots = np.quantile(feature_matrix, _KNOT_QUANTILES, axis=0)
        weights = _fit_logistic_regression(
            _piecewise_linear_basis(feature_matrix, knots), targets
        )
        return cls(float(np.log(targets.mean() / (1 - targets.mean()))), knots, weights)

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the log-likelihood ratio of good versus bad quality for each text."""
        if self.weights is None:
            return np.zeros(len(texts))
        return (
            _piecewise_linear_basis(features(texts), self.knots) @ self.weights
            - self.prior_log_odds
        )


def _feature_rows(texts: list[bytes]) -> Iterator[tuple]:
    return zip(features(texts))


def _piecewise_linear_basis(
    feature_matrix: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    """Return an intercept and each feature's position in each knot interval, clipped to [0, 1]."""
    widths = np.diff(knots, axis=0)
    scaled = (feature_matrix[:, None, :] - knots[:-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return np.hstack(
        [
            np.ones((len(feature_matrix), 1)),
            scaled.clip(0, 1).reshape(len(feature_matrix), -1),
        ]
    )


def _fit_logistic_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + _PENALTY * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MOST_STEPS):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probabilities - targets) + _PENALTY * weights
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
        step = np.linalg.solve(hessian + _PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < _TOLERANCE:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
