"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and an unlabelled corpus.

The model is linear in document-level statistics. It minimises the non-negative PU risk (Kiryo et al., 2017)

    prior * loss(trusted as positive) + max(0, loss(corpus as negative) - prior * loss(trusted as negative))

where the class prior, the fraction of good documents in the corpus, is estimated first. Fitting scans the text once.
Every later pass aggregates the precomputed statistics, and only the totals are collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_and, bool_or, col, length

from clipwise.llm import texts as tx
from clipwise.llm.linear import sigmoid, softplus
from clipwise.sources.scratch import materialize

MIN_SCORE = 0.3

_PROSE_PUNCTUATION = b".,:;?'\"()-"
_SYMBOLS = bytes(
    value for value in string.punctuation.encode() if value not in _PROSE_PUNCTUATION
)
_LETTERS = tx.LOWER_CASE + tx.UPPER_CASE + tx.NON_ASCII
_LINE_BYTES = bytes(value for value in range(0x100) if value != ord("\n"))

_N_STATISTICS = 15
_N_WEIGHTS = 1 + 2 * _N_STATISTICS
_SCORE_BINS = 2000
_PRIOR_ERROR_CHANCE = 0.1

# The statistics are much smaller than the text. Without coalescing, every pass would run one task per input split.
_TASK_BYTES = 16 << 20

# Takes a function that computes a sum over the rows of a feature matrix. Returns (document count, per-document mean)
# for the trusted set, then for the corpus.
MeansFn = Callable[[Callable[[np.ndarray], np.ndarray]], list[tuple[float, np.ndarray]]]


@dataclass(frozen=True)
class QualityClassifier:
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        corpus: DataFrame,
        prior: float | None = None,
        prior_margin: float = 0.02,
        l2_penalty: float = 2e-4,
        max_passes: int = 30,
        tolerance: float = 1e-4,
    ) -> QualityClassifier:
        """Fit the classifier on the ``text`` column of both DataFrames. ``trusted`` may be a subset of ``corpus``.

        The trusted documents should be a representative sample of the good ones. If either input is empty, the model
        scores every text 0.5. Rows are not deduplicated, and null text is treated as empty. Long documents are not
        truncated and have the same weight as any other.

        Args:
            prior: The fraction of good documents in the corpus, if known.
            prior_margin: The minimum relative reduction when an estimated prior is lowered to its confidence bound.
                A slight overestimate forces bad documents to be classified as good, whereas an underestimate only
                makes the scores of good documents less confident.
            l2_penalty: The L2 regularisation strength.
            tolerance: Stop when the predicted decrease in risk falls below this value, or after ``max_passes``.
        """
        blocks = materialize(
            _compute_statistics_blocks(trusted, True).union(
                _compute_statistics_blocks(corpus, False)
            )
        )
        has_both_expr = bool_or("is_trusted") & ~bool_and("is_trusted")
        has_both, n_bytes = blocks.agg(has_both_expr, F.sum(length("matrix"))).first()
        if not has_both:
            return cls(np.zeros(_N_WEIGHTS), 0.5)
        means_fn = partial(
            _compute_means,
            materialize(blocks.coalesce(math.ceil(n_bytes / _TASK_BYTES))),
        )
        prior = estimate_prior(means_fn, prior_margin) if prior is None else prior
        return cls(
            minimise_risk(means_fn, prior, l2_penalty, max_passes, tolerance), prior
        )

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is good quality. Null text is scored as empty."""
        weights = self.weights

        @arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            batches = (
                _features(compute_text_statistics(tx.TextBuffer.of(column[rows])))
                for rows in tx.group_slices(column)
            )
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [
                            [],
                            *((features * weights).sum(axis=1) for features in batches),
                        ]
                    )
                )
            )

        return quality(text.cast("string"))

    def keep(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, keeping all columns. Each ``text`` is scored independently."""
        return docs.filter(self.score(col("text")) >= min_score)


def compute_text_statistics(texts: tx.TextBuffer) -> np.ndarray:
    """Return one row of ratios in [0, 1] per text: byte classes, word classes, repetition and inverse word count."""
    words = texts.words(tx.NON_WHITESPACE)
    lines = texts.words(_LINE_BYTES)
    hashes = words.hashes()
    doc_idx = words.owners()
    word_lengths = words.stops - words.starts
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(parts.offsets), 1) for parts in (texts, words, lines)
    )

    def count_duplicates(values: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        index_bits = len(texts).bit_length()
        keys = np.sort(
            text_idx.astype(np.uint64) << (64 - index_bits) | values >> index_bits
        )
        return np.bincount(text_idx[1:][keys[1:] == keys[:-1]], minlength=len(texts))

    byte_classes = (tx.UPPER_CASE, tx.DIGITS, _SYMBOLS, _PROSE_PUNCTUATION, b"\n")
    word_masks = (
        ~texts.is_in(_LETTERS)[words.starts],
        texts.is_in(_SYMBOLS)[words.stops - 1],
        texts.is_in(_LETTERS)[words.starts] & (word_lengths <= 3),
        word_lengths >= 20,
        (hashes == np.roll(hashes, 1)) & (np.diff(doc_idx, prepend=-1) == 0),
    )
    ratios = [
        *(
            tx.segment_sums(texts.is_in(byte_class), texts.offsets) / n_bytes
            for byte_class in byte_classes
        ),
        *(tx.segment_sums(mask, words.offsets) / n_words for mask in word_masks),
        *(
            count_duplicates(*tx.rolling_hashes(hashes, doc_idx, k)) / n_words
            for k in (1, 2, 5)
        ),
        count_duplicates(lines.hashes(), lines.owners()) / n_lines,
        1 / n_words,
    ]
    return np.column_stack(ratios).astype(np.float32)


def estimate_prior(means_fn: MeansFn, min_margin: float) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    Documents are scored with a linear discriminant. The estimate is the fraction of the corpus above a score threshold
    divided by the fraction of the trusted set above it, at the threshold that minimises this ratio's upper confidence
    bound. Returns the ratio's lower confidence bound, or the ratio reduced by the fraction ``min_margin`` if lower.
    """
    (_, trusted), (_, corpus) = means_fn(lambda features: features.T @ features)
    trusted, corpus = (
        moments.reshape(_N_WEIGHTS, _N_WEIGHTS) for moments in (trusted, corpus)
    )
    direction = np.linalg.solve(
        trusted + corpus + 1e-3 * np.eye(_N_WEIGHTS), trusted[0]
    )

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        return np.histogram((features @ direction).clip(0, 1), _SCORE_BINS, (0, 1))[0]

    sizes, histograms = zip(*means_fn(compute_histogram), strict=True)
    trusted_tail, corpus_tail = (np.cumsum(histogram[::-1]) for histogram in histograms)
    margin = sum(
        math.sqrt(math.log(4 / _PRIOR_ERROR_CHANCE) / (2 * size)) for size in sizes
    )
    best_bin = np.argmax(trusted_tail / (corpus_tail + margin))
    tail_probs = np.maximum(
        [trusted_tail[best_bin], corpus_tail[best_bin]], np.reciprocal(sizes)
    )
    log_std_error = math.sqrt(((1 - tail_probs).clip(min=0) / tail_probs / sizes).sum())
    shrinkage = math.exp(NormalDist().inv_cdf(_PRIOR_ERROR_CHANCE / 2) * log_std_error)
    return min(float(corpus_tail[best_bin] / trusted_tail[best_bin]), 1.0) * min(
        shrinkage, 1 - min_margin
    )


def minimise_risk(
    means_fn: MeansFn,
    prior: float,
    l2_penalty: float,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    """Return the weights that minimise the risk, using Newton's method.

    With logistic loss, the risk is the maximum of two convex functions, so it has a single minimum.
    """
    weights = np.zeros(_N_WEIGHTS)
    step = np.zeros(_N_WEIGHTS)
    best_risk = math.inf
    for _ in range(max_passes):
        branches = _compute_risk_branches(means_fn, weights + step, prior, l2_penalty)
        if (risk := branches[:, 0].max()) >= best_risk:
            step /= 2
            continue
        weights, best_risk = weights + step, risk
        # To minimise the max of two quadratics, take the Newton step of the convex combination with the highest minimum
        candidates = (
            _newton_step((1 - alpha) * branches[0] + alpha * branches[1])
            for alpha in np.linspace(0, 1, 1001)
        )
        predicted_risk, step = max(candidates, key=lambda candidate: candidate[0])
        if risk - predicted_risk < tolerance:
            break
    return weights


def _compute_risk_branches(
    means_fn: MeansFn, weights: np.ndarray, prior: float, l2_penalty: float
) -> np.ndarray:
    """Return the concatenated value, gradient and Hessian of the risk, first without and then with its second term."""

    def sum_negative_loss(features: np.ndarray) -> np.ndarray:
        logits = features @ weights
        probs = sigmoid(logits)
        hessian = (features.T * (probs * (1 - probs))) @ features
        return np.concatenate(
            [
                features.sum(axis=0),
                [softplus(logits).sum()],
                probs @ features,
                hessian.ravel(),
            ]
        )

    (_, trusted), (_, corpus) = means_fn(sum_negative_loss)
    centroid = trusted[:_N_WEIGHTS]
    trusted_neg_loss = trusted[_N_WEIGHTS:]
    corpus_neg_loss = corpus[_N_WEIGHTS:]
    trusted_pos_loss = trusted_neg_loss - np.concatenate(
        [[centroid @ weights], centroid, np.zeros(_N_WEIGHTS**2)]
    )
    penalty = l2_penalty * np.concatenate(
        [[weights @ weights / 2], weights, np.eye(_N_WEIGHTS).ravel()]
    )
    positive_risk = prior * trusted_pos_loss + penalty
    return np.stack(
        [positive_risk, positive_risk + corpus_neg_loss - prior * trusted_neg_loss]
    )


def _newton_step(terms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the minimum value of a quadratic and the Newton step that reaches it."""
    (value,), gradient, hessian = np.split(terms, [1, 1 + _N_WEIGHTS])
    step = -np.linalg.solve(hessian.reshape(_N_WEIGHTS, _N_WEIGHTS), gradient)
    return value + gradient @ step / 2, step


def _features(statistics: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(statistics)), statistics, np.sqrt(statistics)])


def _compute_statistics_blocks(docs: DataFrame, is_trusted: bool) -> DataFrame:
    """Compute text statistics, returning one serialised matrix per batch of documents."""

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in tx.iter_text_groups(batches):
            yield pa.record_batch(
                {
                    "is_trusted": [is_trusted],
                    "matrix": [compute_text_statistics(texts).tobytes()],
                }
            )

    return docs.select(col("text").cast("string")).mapInArrow(
        compute_blocks, "is_trusted boolean, matrix binary"
    )


def _compute_means(
    blocks: DataFrame, summed: Callable[[np.ndarray], np.ndarray]
) -> list[tuple[float, np.ndarray]]:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = 0.0
            for block in batch.to_pylist():
                features = _features(
                    np.frombuffer(block["matrix"], np.float32).reshape(
                        -1, _N_STATISTICS
                    )
                )
                one_hot = [block["is_trusted"], not block["is_trusted"]]
                sums = sums + np.outer(
                    one_hot, np.append(len(features), summed(features))
                )
            yield pa.record_batch({"sums": [sums.ravel()]})

    total = (
        blocks.mapInArrow(sum_batches, "sums array<double>")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .first()[0]
    )
    return [(sums[0], sums[1:] / sums[0]) for sums in total.toArray().reshape(2, -1)]
