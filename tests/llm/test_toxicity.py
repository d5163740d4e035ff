from random import Random

import numpy as np
import pytest

from smeltery.llm import toxicity
from smeltery.llm.logistic import fit_logistic, sigmoid
from smeltery.llm.toxicity import get_labelled_texts, score_toxicity, train_toxicity
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.samples import frame, collect_sorted_tuples

# Synthetic toxic terms. Each use gets a random suffix, so only character features can detect them.
TOXIC_STEMS = "zorvx", "quibch", "wexhy"


def example(rng, label):
    tokens = words(rng, rng.randint(5, 200))
    for suffix in words(rng, 3 * label):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(TOXIC_STEMS) + suffix)
    return " ".join(tokens), label


def labelled(spark, rows):
    return frame(spark, "text string, toxic int", rows)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [example(rng, int(i % 5 == 0)) for i in range(400)]
    return labelled(
        spark, [*rows, *rows[:5], (None, 0), ("", 0), (TOXIC_STEMS[0], None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(with_conflicting_columns(training), max_fit_rows=300)


def test_model_generalises_to_unseen_spellings(spark, model):
    rng = Random(2)
    holdout_df = labelled(spark, [example(rng, i % 2) for i in range(200)])
    assert score_toxicity(holdout_df, model).where("predicted = toxic").count() >= 196


def test_model_is_independent_of_partitioning(training, model):
    retrained = train_toxicity(training.repartition(7), max_fit_rows=300)
    assert (retrained.buckets == model.buckets).all() and (
        retrained.weights == model.weights
    ).all()


def test_learns_rare_toxic_term_among_thousands_of_frequent_features(spark):
    rng = Random(4)
    # Synthetic toxic terms, built from letters that appear in no other word.
    common_terms = ["".join(rng.choices("chjqvwxyz", k=12)) for _ in range(200)]
    rows = [
        (f"{generate_text(rng, 40)} {' '.join(rng.sample(common_terms, 20))}", 1)
        for _ in range(400)
    ]
    rows += [(f"{generate_text(rng, 40)} æøåæø", 1) for _ in range(20)]
    rows += [(generate_text(rng, 100), 0) for _ in range(1200)]
    large_model = train_toxicity(labelled(spark, rows))
    holdout_df = documents(
        spark, [(1, f"{generate_text(rng, 40)} æøåæø"), (2, generate_text(rng, 40))]
    )
    assert len(large_model.buckets) > 5000
    assert collect_sorted_tuples(
        score_toxicity(holdout_df, large_model), "doc_id", "predicted"
    ) == [(1, 1), (2, 0)]


def test_training_data_is_downsampled_to_max_fit_values(training, monkeypatch):
    feature_counts = []

    def fit_spy(features, *args):
        feature_counts.append(len(features))
        return fit_logistic(features, *args)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    train_toxicity(training, max_fit_values=1000)
    assert 500 < feature_counts[0] < 1500


def test_labels_are_sampled_only_above_max_labels(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (None, *range(1000))])
    label_rows = [(doc_id, 0) for doc_id in range(2000)]
    labels_df = frame(
        spark,
        "doc_id bigint, toxic int",
        [*label_rows, *label_rows, (None, 1), (1, None)],
    )
    assert get_labelled_texts(docs_df, labels_df).count() == 1000
    assert 70 < get_labelled_texts(docs_df, labels_df, max_labels=200).count() < 130


def test_edge_case_texts_are_scored_without_truncation(spark, model):
    long_text = generate_text(Random(3), 200_000)
    expected = {
        None: 0,
        "": 0,
        "?": 0,
        long_text: 0,
        f"{long_text} ZORVXBA, quibchmi wexhy!": 1,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    scored_rows = score_toxicity(
        docs_df.withColumn("score", docs_df.text), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [*expected.values()] * 2
    assert (
        scored_rows[0].score
        == scored_rows[1].score
        == pytest.approx(sigmoid(model.bias))
    )
    assert_conflicting_columns_preserved(scored_rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.5), ([(a, 0) for a in "abcc"], 0.2), ([("", 0), (None, 1)], 0.5)],
)
def test_degenerate_training_data_falls_back_to_base_rate(spark, rows, score):
    scored_df = score_toxicity(
        documents(spark, [(1, "any")]), train_toxicity(labelled(spark, rows))
    )
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [
        (pytest.approx(score), 0)
    ]


def test_logistic_regression_matches_newtons_method():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((1200, 6)) < 0.3
    scales = rng.normal(size=6)
    features = np.column_stack([feature_mask * scales, np.ones(1200)])
    labels = rng.random(1200) < sigmoid(features @ rng.normal(size=7))
    coefs = np.zeros(7)
    penalty = np.diag([2.0] * 6 + [0])
    for _ in range(20):
        p = sigmoid(features @ coefs)
        hessian = features.T * (p * (1 - p)) @ features + penalty
        coefs -= np.linalg.solve(hessian, features.T @ (p - labels) + penalty @ coefs)
    weights, bias = fit_logistic(
        feature_mask.nonzero()[1], feature_mask.sum(axis=1), scales, labels, 2.0
    )
    assert [*weights, bias] == pytest.approx(coefs, abs=0.05)
