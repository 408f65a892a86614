"""Tests that the quality classifier follows the FTRL update rule and is accurate on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from ordermill.literals import create_literal_df
from ordermill.llm.quality import (
    Ftrl,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from ordermill.llm.queries import document_quality
from ordermill.sources.warehouse import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    make_low_quality_text,
    prose,
    with_conflicting_columns,
)


def train(spark, partitions):
    rows = [
        (n, prose(n) if n % 3 else make_low_quality_text(n)) for n in range(100, 400)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(100, 400)] + [
        (None, 0),
        (1, 1),
        (1, 1),
        (2, None),
        (7, 9),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "quality"
    ).repartition(partitions)
    return train_quality_model(
        docs,
        with_conflicting_columns(create_literal_df(spark, LABELS, labels)),
        max_examples=200,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, partitions=1)


def test_unregularized_ftrl_matches_gradient_descent_with_per_feature_learning_rates():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 3))
    weights = np.zeros(3)
    squared_gradient_sum = np.zeros(3)
    for step, features in enumerate(np.random.default_rng(0).normal(size=(20, 3))):
        ftrl.learn(state, np.arange(3), features, step % 2)
        gradient = (1 / (1 + np.exp(-weights @ features)) - step % 2) * features
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    np.testing.assert_allclose(ftrl.weights(state), weights)
    assert not Ftrl(l1=100).weights(state).any()


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    scored_df = document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
    assert max(row.score for row in rows if not row.quality) < min(
        row.score for row in rows if row.quality
    )


def test_training_is_independent_of_partitioning(spark, model):
    assert np.array_equal(train(spark, partitions=3).weights, model.weights)


def test_edge_case_rows(spark, model):
    rows = score_quality(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "score", "predicted"
        ),
        model,
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert_extra_columns_kept(rows)


def test_drops_low_quality_text_even_with_clean_prefix(spark, model):
    rows = [
        (1, prose(1)),
        (2, make_low_quality_text(2)),
        (3, make_low_quality_text(3)),
        (4, prose(4, 2000) + make_low_quality_text(5, 100_000)),
    ]
    assert_rows_equal(filter_by_quality(documents(spark, rows), model), rows[:1])


def test_empty_labels_and_empty_input(spark, model):
    docs = documents(spark, [(1, "a")])
    assert_rows_equal(
        score_quality(
            docs, train_quality_model(docs, create_literal_df(spark, LABELS))
        ),
        [(1, "a", 0.5, 1)],
    )
    assert score_quality(documents(spark), model).isEmpty()
