"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression over the text's terms and the predicted probabilities of earlier categories.
Training uses out-of-fold probabilities to avoid target leakage. Otherwise later stages would rely on an accuracy
that earlier stages only reach on their own training rows.

When only a binary toxicity label is available, categories can be learned by clustering the toxic texts on the terms
that contribute to their score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from clipwise.llm import texts as tx
from clipwise.llm.linear import SparseMatrix, fit_logistic, sigmoid
from clipwise.operators.joins import with_join_hint

# Word prefixes of these byte lengths are also terms. They approximate stems, whose length varies by word and language.
STEM_BYTES = (4, 5, 6, 7)

_ROW_BYTES = 64
_BINS_PER_HALVING = 64
_LENGTH_RIDGE = 1e-2

# Minimum cosine similarity between a toxic text's term contributions and a subgroup's centroid for it to be a member.
_GROUP_COSINE = 0.2


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Attributes:
        max_fit_bytes: Maximum bytes of labelled text to train on, in a single process. Larger inputs are sampled by
            hash, with half the budget for rows with a positive label and half for the rest, and weighted to represent
            the full dataset. Texts larger than an eighth of the budget are excluded.
        n_folds: Number of folds for the out-of-fold probabilities that later stages train on.
        max_terms: Maximum number of terms per model.
        min_examples: Minimum number of a category's positive rows that must contain a term.
        min_lift: Minimum ratio of a term's frequency in positive rows to its frequency in negative rows.
        ridge: L2 regularization strength.
    """

    max_fit_bytes: int = 24 << 20
    n_folds: int = 4
    max_terms: int = 4096
    min_examples: int = 2
    min_lift: float = 6.0
    ridge: float = 0.05


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: sorted term hashes, and each category's coefficients for the terms and the dense features."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[tuple[np.ndarray, np.ndarray], ...]
    without_examples: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        settings: ChainSettings = ChainSettings(),
        learned: Sequence[str] = (),
    ) -> ToxicityChain:
        """Train on ``text`` and one binary label column per category, given in chain order.

        Rows with a null label are excluded from that category's model. Rows are deduplicated, and identical texts
        share a fold. A category with no positive examples gets a null probability for every text.

        Args:
            learned: Names for the subgroups discovered among the last category's positive texts. They come first in
                the chain. If fewer subgroups are found, the remaining names have no positive examples.
        """
        sample = _sample_within_budget(examples, categories, settings.max_fit_bytes)
        labels = (
            pc.list_flatten(sample["labels"])
            .to_numpy()
            .reshape(len(sample), len(categories))
        )
        texts = sample["text"].combine_chunks()
        terms = _find_frequent_terms(
            texts.filter((labels == 1).any(axis=1)), settings.min_examples
        )
        matrix, dense_features = _build_term_matrix(texts, terms)
        folds = sample["draw"].to_numpy() % settings.n_folds
        sample_weights = sample["weight"].to_numpy()
        names = (*learned, *categories)
        if learned:
            labels = np.hstack(
                [
                    learn_subgroups(
                        matrix,
                        dense_features,
                        labels[:, -1],
                        sample_weights,
                        len(learned),
                        settings,
                    ),
                    labels,
                ]
            )
        stages = fit_chain(
            matrix, dense_features, labels, sample_weights, folds, settings
        )
        is_used = np.any([term_coefs != 0 for term_coefs, _ in stages], axis=0)
        empty_categories = tuple(
            name for name, label in zip(names, labels.T, strict=True) if 1 not in label
        )
        return cls(
            names,
            terms[is_used],
            tuple(
                (term_coefs[is_used], dense_coefs) for term_coefs, dense_coefs in stages
            ),
            empty_categories,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score each row's full ``text`` and return ``doc_id`` with one probability column per category.

        Null text is treated as empty. Duplicate rows and rows with a null id are scored normally, other columns are
        ignored, and empty input returns no rows. Does not shuffle.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix, dense_features = _build_term_matrix(batch["text"], self.terms)
                for stage in self.links:
                    dense_features = np.column_stack(
                        [
                            dense_features,
                            _predict_probabilities(matrix, dense_features, stage),
                        ]
                    )
                columns = [batch["doc_id"], *dense_features.T[-len(self.links) :]]
                yield pa.record_batch(columns, names=["doc_id", *self.categories])

        schema = ", ".join(
            ["doc_id long", *(f"`{category}` double" for category in self.categories)]
        )
        null_columns = dict.fromkeys(self.without_examples, lit(None).cast("double"))
        return (
            tx.select_id_and_text(docs)
            .mapInArrow(score_batches, schema)
            .withColumns(null_columns)
        )


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Join ``text`` to its labels for each ``doc_id`` with a non-null label in at least one of ``categories``.

    Labels are deduplicated first, so an id duplicated in both tables doesn't fan out in the join.
    """
    valid_labels = labels.select(
        "doc_id", *(col(name).cast("int") for name in categories)
    )
    valid_labels = valid_labels.dropna("all", subset=list(categories)).distinct()
    return (
        tx.select_id_and_text(docs)
        .join(with_join_hint(valid_labels), "doc_id")
        .drop("doc_id")
    )


def learn_subgroups(
    matrix: SparseMatrix,
    dense_features: np.ndarray,
    label: np.ndarray,
    sample_weights: np.ndarray,
    n_groups: int,
    settings: ChainSettings,
) -> np.ndarray:
    """Cluster the positive rows and return one label column per subgroup. Unassigned positive rows get NaN.

    Each row is represented by its terms' contributions to a model of ``label``. A subgroup's centroid is the mean of
    the unassigned rows that contain the term with the largest total contribution among unassigned rows.
    """
    is_toxic = label == 1
    is_labelled = ~np.isnan(label)
    term_coefs, _ = _fit_chain_stage(
        matrix, dense_features, is_toxic, sample_weights * is_labelled, settings
    )
    entry_mask = is_toxic[matrix.rows] & (term_coefs[matrix.columns] > 0)
    rows = matrix.rows[entry_mask]
    terms = matrix.columns[entry_mask]
    values = matrix.values[entry_mask] * term_coefs[terms]
    contributions = SparseMatrix(
        matrix.shape, rows, terms, values / np.sqrt(np.bincount(rows, values**2))[rows]
    )

    groups = np.zeros((len(label), n_groups))
    for group in groups.T if len(rows) else ():
        is_unassigned = is_toxic & ~groups.any(axis=1)
        top_term = contributions.transposed().times(is_unassigned).argmax()
        is_seed = is_unassigned & np.isin(
            np.arange(len(label)), rows[terms == top_term]
        )
        if is_seed.sum() < settings.min_examples:
            break
        centroid = contributions.transposed().times(is_seed)
        group[:] = is_seed | (
            contributions.times(centroid) >= _GROUP_COSINE * np.linalg.norm(centroid)
        )
    groups[~is_labelled | is_toxic & ~groups.any(axis=1)] = np.nan
    return groups


def fit_chain(
    matrix: SparseMatrix,
    dense_features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    folds: np.ndarray,
    settings: ChainSettings,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit one model per column of ``labels``, adding its out-of-fold probabilities to the next model's features."""
    stages = []
    for label in labels.T:
        stage_weights = np.where(np.isnan(label), 0.0, sample_weights)
        label = label == 1
        stages.append(
            _fit_chain_stage(matrix, dense_features, label, stage_weights, settings)
        )
        if len(stages) < labels.shape[1]:
            dense_features = np.column_stack(
                [
                    dense_features,
                    predict_out_of_fold(
                        matrix, dense_features, label, stage_weights, folds, settings
                    ),
                ]
            )
    return stages


def predict_out_of_fold(
    matrix: SparseMatrix,
    dense_features: np.ndarray,
    label: np.ndarray,
    sample_weights: np.ndarray,
    folds: np.ndarray,
    settings: ChainSettings,
) -> np.ndarray:
    """Predict each row's probability with a model whose term selection and coefficients use only the other folds."""
    probabilities = np.zeros(len(label))
    for fold in range(settings.n_folds):
        stage = _fit_chain_stage(
            matrix, dense_features, label, sample_weights * (folds != fold), settings
        )
        probabilities[folds == fold] = _predict_probabilities(
            matrix, dense_features, stage
        )[folds == fold]
    return probabilities


def _fit_chain_stage(
    matrix: SparseMatrix,
    dense_features: np.ndarray,
    label: np.ndarray,
    sample_weights: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, np.ndarray]:
    term_coefs = np.zeros(matrix.shape[1])
    dense_coefs = np.zeros(dense_features.shape[1])
    if not sample_weights[label].any():
        dense_coefs[0] = -np.log(2 + sample_weights.sum())
        return term_coefs, dense_coefs
    is_selected = _select_discriminative_terms(
        matrix, label & (sample_weights > 0), ~label & (sample_weights > 0), settings
    )
    l2_penalties = np.full(is_selected.sum() + dense_features.shape[1], settings.ridge)
    l2_penalties[is_selected.sum() :][:2] = _LENGTH_RIDGE
    term_coefs[is_selected], dense_coefs = fit_logistic(
        matrix.with_columns(is_selected),
        dense_features,
        label,
        sample_weights,
        l2_penalties,
    )
    return term_coefs, dense_coefs


def _select_discriminative_terms(
    matrix: SparseMatrix,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
    settings: ChainSettings,
) -> np.ndarray:
    """Return a mask of the terms that are much more frequent in positive rows than in negative rows."""
    terms_by_class = (
        matrix.columns[row_mask[matrix.rows]] for row_mask in (is_positive, is_negative)
    )
    positive_counts, negative_counts = (
        np.bincount(terms, minlength=matrix.shape[1]) for terms in terms_by_class
    )
    expected_counts = (
        (negative_counts + 1) * is_positive.sum() / max(is_negative.sum(), 1)
    )
    lift = np.maximum(positive_counts, 1) / expected_counts
    scores = np.where(
        (positive_counts >= settings.min_examples) & (lift >= settings.min_lift),
        positive_counts * np.log(lift),
        0.0,
    )
    scores[np.argsort(-scores, kind="stable")[settings.max_terms :]] = 0.0
    return scores > 0


def _predict_probabilities(
    matrix: SparseMatrix,
    dense_features: np.ndarray,
    stage: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    term_coefs, dense_coefs = stage
    return sigmoid(
        matrix.times(term_coefs) + (dense_features * dense_coefs).sum(axis=1)
    )


def _iter_term_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield parallel arrays of 32-bit word or stem hashes, row indices and term counts for each batch of rows."""
    for batch_slice in tx.group_slices(texts):
        words = tx.TextBuffer.of(pc.utf8_lower(texts[batch_slice])).words(
            tx.ALPHANUMERIC
        )
        row_indices, lengths = (words.owners() + batch_slice.start).astype(
            np.uint64
        ), words.stops - words.starts
        stem_keys = (
            (~words.hashes(size) << 32 | row_indices)[lengths > size]
            for size in STEM_BYTES
        )
        packed_keys, counts = np.unique(
            np.concatenate([words.hashes() << 32 | row_indices, *stem_keys]),
            return_counts=True,
        )
        yield (packed_keys >> 32).astype(np.uint32), packed_keys.astype(
            np.int32
        ), counts


def _find_frequent_terms(texts: pa.Array, min_doc_freq: int) -> np.ndarray:
    all_hashes = np.concatenate(
        [np.empty(0, np.uint32), *(hashes for hashes, _, _ in _iter_term_counts(texts))]
    )
    terms, doc_freqs = np.unique(all_hashes, return_counts=True)
    return terms[doc_freqs >= min_doc_freq]


def _build_term_matrix(
    texts: pa.Array, terms: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return each text's log-scaled counts of ``terms`` and the two base dense features: intercept and log length."""
    entries = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
    n_terms = np.zeros(len(texts))
    for hashes, rows, counts in _iter_term_counts(texts):
        n_terms += np.bincount(rows, counts, len(texts))
        term_indices = np.searchsorted(terms, hashes).astype(np.int32)
        in_vocabulary = np.append(terms.astype(np.int64), -1)[term_indices] == hashes
        entries.append(
            (
                rows[in_vocabulary],
                term_indices[in_vocabulary],
                np.log2(1 + counts[in_vocabulary], dtype=np.float32),
            )
        )
    matrix = SparseMatrix(
        (len(texts), len(terms)), *map(np.concatenate, zip(*entries, strict=True))
    )
    return matrix, np.column_stack([np.ones(len(texts)), np.log1p(n_terms / 1000)])


def _sample_within_budget(
    examples: DataFrame, categories: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect a deduplicated, stratified sample (``text``, ``labels``, ``draw``, ``weight``) within ``max_bytes``."""
    labels = array(*(col(f"`{category}`").cast("double") for category in categories))
    df = examples.select(
        coalesce(tx.as_text(col("text")), lit("")).alias("text"), labels.alias("labels")
    )
    df = df.filter(octet_length("text") <= max_bytes // 8)
    df = df.withColumns(
        {
            "draw": shiftrightunsigned(xxhash64("text"), 1),
            "key": xxhash64("text", "labels"),
        }
    )
    # Log-scale bins of the hash keep the bin count low, while the lowest bins stay small at any table size.
    df = df.withColumn("bin", floor(_BINS_PER_HALVING * log2(col("draw") + 1.0)))
    df = df.withColumn("has_category", array_contains("labels", 1.0).eqNullSafe(True))

    row_sizes = df.select(
        "key", "has_category", "bin", (octet_length("text") + _ROW_BYTES).alias("bytes")
    ).distinct()
    bin_stats = row_sizes.groupBy("has_category", "bin").agg(
        count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    within_budget = (
        F.sum("bytes").over(Window.partitionBy("has_category").orderBy("bin"))
        <= max_bytes // 2
    )
    strata = bin_stats.withColumn("fits", within_budget).groupBy("has_category")
    cutoffs = strata.agg(
        expr("max(IF(fits, bin, -1))"),
        expr("try_divide(sum(rows), sum(IF(fits, rows, 0)))"),
    )

    weight = lit(None).cast("double")
    for has_category, max_bin, stratum_weight in cutoffs.collect():
        is_sampled = (col("has_category") == has_category) & (col("bin") <= max_bin)
        weight = when(is_sampled, stratum_weight).otherwise(weight)
    sampled_df = (
        df.withColumn("weight", weight)
        .filter("weight IS NOT NULL")
        .dropDuplicates(["key"])
    )
    return (
        sampled_df.select("key", "text", "labels", "draw", "weight")
        .toArrow()
        .sort_by("key")
    )
