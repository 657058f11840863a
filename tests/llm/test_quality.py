import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clipwise.llm import quality_classifier, quality_rules
from clipwise.llm.linear import sigmoid, softplus
from clipwise.llm.quality_classifier import QualityClassifier
from clipwise.llm.quality_rules import QualityRules
from clipwise.llm.saved_models import load_model, save_model
from clipwise.llm.texts import TextBuffer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
    words,
)

N_GOOD, N_JUNK = 900, 300
CONFLICTING_COLUMNS = ("score", "kept", "words", "n_words", "matrix")


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = words(prose(seed))
    return [
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(tokens[:3] * 40),
    ][seed % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return the trusted subset (every third good document) and the full corpus (good documents, then junk)."""
    docs = documents(
        spark,
        [(n, prose(n) if n < N_GOOD else junk(n)) for n in range(N_GOOD + N_JUNK)],
        CONFLICTING_COLUMNS,
    )
    return docs.filter(f"doc_id < {N_GOOD} AND doc_id % 3 = 0"), docs


@pytest.fixture(scope="module")
def classifier(corpus):
    return QualityClassifier.fit(*corpus)


@pytest.fixture(scope="module")
def rules(corpus):
    return QualityRules.fit(*corpus)


def test_classifier_estimates_prior_and_filters_junk_without_negative_labels(
    classifier, corpus
):
    assert classifier.prior == pytest.approx(N_GOOD / (N_GOOD + N_JUNK), abs=0.04)
    filtered_df = classifier.keep(corpus[1])
    assert filtered_df.columns == corpus[1].columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(N_GOOD))


@pytest.mark.parametrize("prior", [0.4, 0.95])
def test_fitted_weights_are_local_minimum_of_non_negative_risk(prior):
    rng, ridge = np.random.default_rng(0), 1e-2
    trusted = rng.normal(0.3, 1, (80, 31))
    unlabelled = np.concatenate(
        [rng.normal(0.3, 1, (300, 31)), rng.normal(-0.3, 1, (200, 31))]
    )

    def compute_risk(weights):
        negative_risk = (
            softplus(unlabelled @ weights).mean()
            - prior * softplus(trusted @ weights).mean()
        )
        return (
            prior * softplus(-trusted @ weights).mean()
            + max(negative_risk, 0)
            + ridge * weights @ weights / 2
        )

    def compute_means(sum_fn):
        return [(len(rows), sum_fn(rows) / len(rows)) for rows in (trusted, unlabelled)]

    weights = quality_classifier.minimise_risk(
        compute_means, prior, ridge, max_passes=30, tolerance=1e-6
    )
    assert (
        compute_risk(weights)
        < min(compute_risk(weights + step) for step in rng.normal(0, 0.02, (300, 31)))
        + 1e-4
    )


def plain_statistics(text):
    data = (text or "").encode()
    tokens = data.split()
    lines = list(filter(None, data.split(b"\n")))
    punctuation = b".,:;?'\"()-"
    symbols = bytes(set(string.punctuation.encode()) - set(punctuation))
    n_words = max(len(tokens), 1)
    alpha_words = [word for word in tokens if word[:1].isalpha() or word[0] >= 0x80]
    char_classes = (
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        symbols,
        punctuation,
        b"\n",
    )
    counts = [
        len(tokens) - len(alpha_words),
        sum(word[-1] in symbols for word in tokens),
        sum(len(word) <= 3 for word in alpha_words),
        sum(len(word) >= 20 for word in tokens),
        sum(word == previous for previous, word in pairwise(tokens)),
    ]
    for size in (1, 2, 5):
        ngrams = [
            tuple(tokens[start : start + size])
            for start in range(len(tokens) - size + 1)
        ]
        counts.append(len(ngrams) - len(set(ngrams)))
    byte_ratios = [
        sum(map(data.count, char_class)) / max(len(data), 1)
        for char_class in char_classes
    ]
    return [
        *byte_ratios,
        *(n / n_words for n in counts),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        1 / n_words,
    ]


def reference_fit(trusted, corpus):
    """Fit on one in-memory feature matrix per input and return the prior and each corpus text's score."""
    statistics = [
        np.array(list(map(plain_statistics, texts))) for texts in (trusted, corpus)
    ]
    features = [
        np.column_stack([np.ones(len(rows)), rows, np.sqrt(rows)])
        for rows in statistics
    ]

    def compute_means(sum_fn):
        return [
            (float(len(rows)), sum_fn(rows).ravel() / len(rows)) for rows in features
        ]

    prior = quality_classifier.estimate_prior(compute_means, 0.02)
    return prior, sigmoid(
        features[1]
        @ quality_classifier.minimise_risk(compute_means, prior, 2e-4, 30, 1e-4)
    )


def test_classifier_matches_reference_fit_that_counts_duplicate_rows(spark):
    trusted = [*map(prose, range(60)), prose(0)]
    texts = [
        *map(prose, range(150)),
        *map(junk, range(20)),
        *[junk(0)] * 30,
        *(text for _, text in make_edge_case_documents()),
    ]
    prior, scores = reference_fit(trusted, texts)
    docs = documents(spark, enumerate(texts))
    model = QualityClassifier.fit(documents(spark, enumerate(trusted)), docs)
    assert model.prior == pytest.approx(prior)
    actual = dict(docs.select("doc_id", model.score(col("text"))).collect())
    assert actual == pytest.approx(dict(enumerate(scores)), abs=1e-3)


@pytest.mark.parametrize("n_junk", [30, 150, 600, 1400])
def test_estimated_prior_filters_junk_at_any_junk_ratio(n_junk):
    good_texts = [prose(seed) for seed in range(600)]
    prior, scores = reference_fit(
        good_texts[::3], [*good_texts, *map(junk, range(n_junk))]
    )
    assert prior <= 600 / (600 + n_junk)
    assert (scores[:600] >= 0.3).mean() >= 0.99 and (scores[600:] >= 0.3).mean() <= 0.02


def test_text_statistics_are_independent_of_other_rows_in_batch():
    def compute_statistics(texts):
        return quality_classifier.compute_text_statistics(
            TextBuffer.of(pa.array(texts, pa.string()))
        )

    texts = [*EDGE_CASE_TEXTS, "one", "one", junk(2)]
    batch_stats = compute_statistics(texts)
    assert batch_stats.tolist() == [
        compute_statistics([text])[0].tolist() for text in texts
    ]
    assert batch_stats.min() == 0 and batch_stats.max() == 1


def test_classifier_scores_edge_case_rows(spark, classifier):
    rows = (
        documents(spark, make_edge_case_documents())
        .select("text", classifier.score(col("text")))
        .collect()
    )
    scores = dict(rows)
    assert len(rows) == len(make_edge_case_documents()) and len(set(rows)) == len(
        scores
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_models_reject_nothing_when_trusted_set_is_empty(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, junk(0)), (2, prose(0))])
    assert (
        docs.select(QualityClassifier.fit(empty_df, docs).score(col("text"))).collect()
        == [(0.5,)] * 2
    )
    assert (
        QualityRules.fit(empty_df, docs).judge(docs).select("score", "kept").collect()
        == [(0.0, True)] * 2
    )


def test_saved_models_round_trip_and_are_not_overwritten(
    spark, classifier, rules, tmp_path
):
    docs = documents(spark, [(1, prose(0)), (2, junk(0)), (3, None)])
    for path, model in {
        f"{tmp_path}/classifier.json": classifier,
        f"{tmp_path}/rules.json": rules,
    }.items():
        save_model(spark, model, path)
        before, after = (
            collect_row_counts(docs.select(scorer.score(col("text"))))
            for scorer in (model, load_model(spark, path))
        )
        assert after == before and len(before) == 3
        with pytest.raises(FileExistsError):
            save_model(spark, model, path)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_rule_counts_match_reference(spark, rules):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(distinct_words[:size] + distinct_words[:5]) for size in (4, 5, 44, 45)
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        "a b " * 9,
        "ab c d e f x a bc d e f",
        prose(0, 9000) + "\n" + prose(0, 500),
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    docs = documents(spark, rows, CONFLICTING_COLUMNS)
    results = rules.judge(docs).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.score >= rules.min_score)
        for row in results
    )
    assert collect_row_counts(rules.keep(docs).select("doc_id")) == Counter(
        (row.doc_id,) for row in results if row.kept
    )


def test_score_is_mean_ngram_log_ratio(spark):
    def count_ngrams(*texts):
        tokenized = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
        return Counter(
            ngram
            for tokens in tokenized
            for ngram in [*tokens, *zip(tokens, [*tokens[1:], None], strict=True)]
        )

    good_text = "the cat, the dog."
    bad_text = "buy $$$ the cat$$$"
    trusted_counts = count_ngrams(good_text)
    raw_counts = count_ngrams(good_text, bad_text)
    scale = trusted_counts.total() / raw_counts.total()
    docs = documents(spark, [(1, good_text), (2, bad_text)])
    model = QualityRules.fit(docs.filter("doc_id = 1"), docs, smoothing=0.5)
    for text, score in docs.select("text", model.score(col("text"))).collect():
        log_ratios = [
            math.log((trusted_counts[ngram] + 0.5) / (raw_counts[ngram] * scale + 0.5))
            for ngram in count_ngrams(text).elements()
        ]
        assert score == pytest.approx(np.mean(log_ratios), abs=1e-3)


def test_rules_filter_junk_in_single_pass_without_python_udfs(rules, corpus):
    filtered_df = rules.keep(corpus[1])
    assert filtered_df.columns == corpus[1].columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(N_GOOD))
    plan = rules.judge(corpus[1])._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Python|Arrow|Join|Aggregate", plan)
    assert plan.count(quality_rules.SEPARATOR_PATTERN) == 1
