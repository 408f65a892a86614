"""Tests that k-NN search is exact with a relaxation factor of 1 and has high recall with the default factor."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.llm.neighbours import RELAXATION, build_index, nearest_neighbours
from ordermill.llm.queries import nearest_embeddings
from ordermill.llm.queries_sql import EXACT_NEAREST_EMBEDDINGS
from ordermill.llm.vantage_tree import KnnSearch, VantageTree
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import with_conflicting_columns
from tests.settings import settings

VECTORS = schemas.table(vec_id=schemas.BIGINT, embedding=ArrayType(FloatType()))


def measure_recall_and_comparison_ratio(vectors, relaxation):
    ids = np.arange(len(vectors))
    search = KnnSearch(
        VantageTree.build(ids, vectors, 128), ids[:100], vectors[:100], 20, relaxation
    )
    dot_products = vectors[:100] @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    hits = [
        np.isin(expected, actual)
        for expected, actual in zip(
            np.argsort(-dot_products)[:, :20], search.neighbours
        )
    ]
    return np.mean(hits), search.compared / dot_products.size


@pytest.mark.parametrize("dimension", [4, 16, 64])
@pytest.mark.parametrize("spread_of_lengths", [0, 0.2, 1.5])
def test_relaxation_trades_recall_for_fewer_comparisons(dimension, spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8000, dimension))
    vectors *= rng.lognormal(0, spread_of_lengths, (8000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    (exact_recall, exact_cost), (recall, cost), (_, min_cost) = (
        measure_recall_and_comparison_ratio(vectors, f) for f in (1, RELAXATION, 30)
    )
    assert exact_recall == 1 and recall >= 0.9
    assert min_cost < cost <= exact_cost
    assert dimension > 4 or spread_of_lengths or exact_cost < 0.3


def test_relaxed_search_breaks_duplicate_vector_ties_by_smallest_id():
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    ids = np.arange(3000)
    vectors[::3] = vectors[0]
    search = KnnSearch(
        VantageTree.build(ids, vectors, 64), ids[:1], vectors[:1], 20, RELAXATION
    )
    assert list(search.neighbours[0]) == list(range(3, 63, 3))


def test_recall_on_sample_embeddings(spark, sample_dir):
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_embeddings(spark, sample_dir).collect()
    }
    exact_rows = collect_sorted_rows(run_sql(sample_dir, EXACT_NEAREST_EMBEDDINGS))
    exact = {(query_id, vec_id): score for query_id, _, vec_id, score in exact_rows}
    assert len(actual) == len(exact) and len(
        actual.keys() & exact.keys()
    ) >= 0.95 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12)
        for pair in actual.keys() & exact.keys()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ranks_are_exact_across_shards_and_blocks_with_skewed_vectors(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    vectors[::3] = vectors[0]
    df = create_literal_df(spark, VECTORS, list(enumerate(vectors.tolist())))
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    index = build_index(df, shard_values=1000, leaf_size=8)
    neighbours_df = nearest_neighbours(
        index, df.filter("vec_id % 20 = 0"), 20, relaxation=1, block_values=100
    )
    simulate_executor_loss(spark)
    assert_matches_sql(neighbours_df, tmp_path, EXACT_NEAREST_EMBEDDINGS)


def test_small_query_set_is_broadcast_once_and_large_set_uses_sort_merge_join(
    spark, capsys
):
    large_df = create_literal_df(
        spark,
        VECTORS,
        list(enumerate(np.random.default_rng(3).normal(size=(2000, 16)).tolist())),
    )
    small_df = large_df.filter("vec_id < 3")

    def explain_search(vectors, queries):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
            nearest_neighbours(
                build_index(vectors, shard_values=1000), queries, 2, block_values=1000
            ).explain()
        return capsys.readouterr().out.partition("MapInArrow")[2]

    broadcast_plan = explain_search(large_df, small_df)
    tiled_plan = explain_search(small_df, large_df)
    assert (
        "BroadcastExchange" in broadcast_plan
        and "Generate" not in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert "SortMergeJoin" in tiled_plan


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [-2, 0]), (3, [-2, 5]), (4, [1, 1, 1])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [float("nan"), 1],
        [1, -float("inf")],
    ]
    df = with_conflicting_columns(
        create_literal_df(
            spark,
            VECTORS,
            [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 5)],
        )
    )
    assert_rows_equal(
        nearest_neighbours(build_index(df), df, 5),
        [
            (1, 1, 2, -2.0),
            (1, 2, 3, -2.0),
            (2, 1, 3, 4.0),
            (2, 2, 1, -2.0),
            (3, 1, 2, 4.0),
            (3, 2, 1, -2.0),
        ],
    )


def test_empty_input(spark):
    empty_df = create_literal_df(spark, VECTORS)
    assert nearest_neighbours(build_index(empty_df), empty_df, 5).isEmpty()
