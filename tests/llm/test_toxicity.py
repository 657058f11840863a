"""Tests for the toxicity classifier chain. The synthetic texts intentionally contain abusive words for it to detect."""

import random

import numpy as np
import pytest

from clipwise.llm import toxicity
from clipwise.llm.linear import SparseMatrix, fit_logistic, sigmoid
from clipwise.llm.saved_models import load_model, save_model
from clipwise.llm.toxicity import ChainSettings, ToxicityChain
from clipwise.session import create_local_df
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
)

CATEGORIES = ["insult", "contempt", "toxic"]
TOXIC_WORDS = {
    0: ["Idiot", "MORON", "loser"],
    1: ["trash", "scum"],
    2: ["grrzt", "blörk"],
}


def make_document_text(doc_id):
    """Generate a document's text. In every ten ids, one has insults, one contempt, and one an unlabelled type of abuse."""
    rng = random.Random(doc_id)
    words = prose(doc_id, 60).split()
    for word in rng.choices(TOXIC_WORDS.get(doc_id % 10, ["kindly"]), k=3):
        words.insert(rng.randrange(60), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark,
        [*((n, make_document_text(n)) for n in range(1000)), (-1, None), (-2, "idiot")],
        ("toxic", "insult"),
    )
    labels = [
        (n, int(n % 10 == 0), int(n % 10 == 1), int(n % 10 < 3)) for n in range(1000)
    ]
    labels += [(-1, 0, 0, 1), (-2, None, None, None), (None, 1, 1, 1), labels[0]]
    labels = create_local_df(
        spark, labels, "doc_id long, insult int, contempt int, toxic int"
    )
    return toxicity.build_labelled_examples(docs, labels, CATEGORIES)


@pytest.mark.parametrize("max_fit_bytes", [150_000, 1 << 30])
def test_predicts_categories_for_unseen_documents(spark, examples, max_fit_bytes):
    chain = ToxicityChain.fit(
        examples, CATEGORIES, ChainSettings(max_fit_bytes=max_fit_bytes)
    )
    for row in chain.predict(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1300)])
    ).collect():
        expected = {0: ["insult", "toxic"], 1: ["contempt", "toxic"], 2: ["toxic"]}.get(
            row.doc_id % 10, []
        )
        assert [category for category in CATEGORIES if row[category] >= 0.5] == expected


def test_learns_subtypes_from_binary_label_and_leaves_unused_subtype_null(
    spark, examples
):
    chain = ToxicityChain.fit(examples, ["toxic"], learned=list("abcd"))
    assignments = set()
    for row in chain.predict(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1300)])
    ).collect():
        assert row.d is None and (row.toxic >= 0.5) == (row.doc_id % 10 < 3)
        assignments.add(
            (
                min(row.doc_id % 10, 3),
                "".join(subtype for subtype in "abc" if row[subtype] >= 0.5),
            )
        )
    assert (
        sorted(subtype for _, subtype in assignments) == ["", "a", "b", "c"]
        and (3, "") in assignments
    )


def test_long_examples_do_not_dominate_training_sample(spark, examples):
    long_examples = create_local_df(
        spark,
        [(f"idiot {n} " * 9000, 1, 0, 1) for n in range(99)],
        examples.schema.toDDL(),
    )
    chain = ToxicityChain.fit(
        examples.union(long_examples), CATEGORIES, ChainSettings(max_fit_bytes=150_000)
    )
    assert (
        chain.predict(documents(spark, [(1001, make_document_text(1001))]))
        .first()
        .contempt
        >= 0.5
    )


def test_chain_probabilities_match_dense_reference():
    rng = np.random.default_rng(0)
    folds = np.arange(400) % 4
    settings = ChainSettings(min_lift=1.0, ridge=1.0)
    term_matrix = 1.0 * (rng.random((400, 4)) < 0.3)
    inputs = np.column_stack([np.ones(400), rng.random(400)])
    labels = 1.0 * (
        rng.random((400, 3)) < sigmoid(term_matrix @ rng.uniform(2, 3, (4, 3)) - 3)
    )
    nonzero = np.nonzero(term_matrix)
    models = toxicity.fit_chain(
        SparseMatrix(term_matrix.shape, *nonzero, term_matrix[nonzero]),
        inputs,
        labels,
        np.ones(400),
        folds,
        settings,
    )

    def fit_newton(x, y):
        weights = np.zeros(x.shape[1])
        penalties = np.array([1, 1, 1, 1, 0.01, 0.01, 1, 1])[: x.shape[1]]
        for _ in range(20):
            probs = sigmoid(x @ weights)
            hessian = x.T * (probs * (1 - probs)) @ x + np.diag(penalties)
            weights -= np.linalg.solve(hessian, (probs - y) @ x + penalties * weights)
        return weights

    train_features = expected = actual = np.hstack([term_matrix, inputs])
    for label, model in zip(labels.T, models, strict=True):
        actual = np.column_stack([actual, sigmoid(actual @ np.concatenate(model))])
        expected = np.column_stack(
            [expected, sigmoid(expected @ fit_newton(train_features, label))]
        )
        fold_weights = np.array(
            [
                fit_newton(train_features[folds != fold], label[folds != fold])
                for fold in range(4)
            ]
        )
        train_features = np.column_stack(
            [
                train_features,
                sigmoid((train_features * fold_weights[folds]).sum(axis=1)),
            ]
        )
    assert actual == pytest.approx(expected, abs=0.01)


def test_scores_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark, examples):
    rows = [
        *make_edge_case_documents(),
        (500, prose(0, 30_000) + " idiot moron loser" * 20),
    ]
    scored = (
        ToxicityChain.fit(examples, CATEGORIES)
        .predict(documents(spark, rows, CATEGORIES))
        .collect()
    )
    assert len(scored) == len(rows) and all(
        0 <= prob <= 1 for row in scored for prob in row[1:]
    )
    assert [row.doc_id for row in scored if row.insult >= 0.5] == [500]


def test_save_and_load_preserves_predictions(spark, examples, tmp_path):
    chain = ToxicityChain.fit(examples, CATEGORIES)
    docs = documents(spark, [(n, make_document_text(n)) for n in range(10)])
    save_model(spark, chain, f"{tmp_path}/chain.json")
    assert collect_row_counts(
        load_model(spark, f"{tmp_path}/chain.json").predict(docs)
    ) == collect_row_counts(chain.predict(docs))


def test_duplicate_join_keys_in_both_tables_do_not_fan_out(spark):
    labels = create_local_df(spark, [(1, 1)] * 50, "doc_id long, toxic int")
    assert (
        toxicity.build_labelled_examples(
            documents(spark, [(1, "idiot")] * 50), labels, ["toxic"]
        ).count()
        == 50
    )


def test_detects_short_stem_with_unseen_suffixes(spark):
    def make_text(doc_id):
        return prose(doc_id, 60) + "".join(
            f" grrz{doc_id}x{i}" for i in range(3) if doc_id % 10 == 0
        )

    labels = create_local_df(
        spark, [(n, int(n % 10 == 0)) for n in range(500)], "doc_id long, toxic int"
    )
    docs = documents(spark, [(n, make_text(n)) for n in range(600)])
    chain = ToxicityChain.fit(
        toxicity.build_labelled_examples(docs, labels, ["toxic"]),
        ["toxic"],
        learned=["first", "second"],
    )
    scored = chain.predict(docs.filter("doc_id >= 500"))
    assert sorted(
        row.doc_id for row in scored.filter("toxic >= 0.5").collect()
    ) == list(range(500, 600, 10))


def test_out_of_fold_probabilities_do_not_leak_labels():
    rows = np.arange(400)
    unique_terms = SparseMatrix((400, 400), rows, rows, np.ones(400))
    label = np.random.default_rng(0).random(400) < 0.3
    inputs = np.column_stack([np.ones(400), np.zeros(400)])
    settings = ChainSettings(min_examples=1, min_lift=1.5)
    probs = toxicity.predict_out_of_fold(
        unique_terms, inputs, label, np.ones(400), rows % 4, settings
    )
    assert np.ptp(probs) < 0.05
    ((term_weights, _),) = toxicity.fit_chain(
        unique_terms, inputs, label[:, None] * 1.0, np.ones(400), rows % 4, settings
    )
    assert (term_weights[label] > 1).all()


def test_later_category_uses_earlier_prediction_as_feature():
    rows = np.arange(600)
    first_label = (rows % 3 == 0) * 1.0
    single_term = SparseMatrix((600, 1), rows[::3], np.zeros(200, int), np.ones(200))
    # The second category has too few labelled rows to select any term features itself.
    labels = np.column_stack([first_label, np.where(rows < 60, first_label, np.nan)])
    inputs = np.column_stack([np.ones(600), np.zeros(600)])
    settings = ChainSettings(min_examples=50)
    _, (term_weights, input_weights) = toxicity.fit_chain(
        single_term, inputs, labels, np.ones(600), rows % 4, settings
    )
    assert (
        not term_weights.any()
        and sigmoid(input_weights[0]) < 0.1
        and sigmoid(input_weights[0] + input_weights[2]) > 0.9
    )


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = rng.random(300) < sigmoid(matrix.sum(axis=1))
    row_weights = rng.uniform(0, 3, 300)
    nonzero = np.nonzero(matrix[:, :6])
    sparse = SparseMatrix((300, 6), *nonzero, matrix[nonzero])
    weights = np.concatenate(
        fit_logistic(sparse, matrix[:, 6:], labels, row_weights, np.ones(8))
    )
    assert (
        np.abs(
            (row_weights * (sigmoid(matrix @ weights) - labels)) @ matrix + weights
        ).max()
        < 0.1
    )
