"""Tests that the Jaccard join finds the same connected components as a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.llm import jaccard_join, queries_sql
from ordermill.llm.components import connected_components
from ordermill.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from ordermill.llm.jaccard_tiles import overlap_bounds, bitmap_signature
from ordermill.llm.queries import near_copies
from ordermill.llm.shingles import Similarity, shingle_profiles, shingle_sets
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    prose,
    with_conflicting_columns,
)


def get_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_jaccard_join(rows, similarity):
    sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity.threshold * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, sets, member_ids)
    ]


def make_near_duplicates(count):
    """Generate documents by making small edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [
        prose(seed, num_words).split()
        for seed, num_words in enumerate((15, 33, 33, 64))
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices("abc", k=rng.randrange(3))
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@given(
    st.lists(st.text("aAbé \x00 \n\x1c", max_size=40), max_size=4), st.integers(1, 4)
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, shingle_size):
    hashed = [
        set(hashes)
        for hashes in shingle_sets(
            pa.array([text.encode() for text in texts], pa.binary()), shingle_size
        )
    ]
    unhashed = [get_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_bitmap_bound_never_underestimates_overlap_and_prunes_disjoint_sets():
    hashes = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    signatures = np.array(
        [bitmap_signature(hashes[shift : shift + 200], band=8) for shift in range(201)]
    )
    bounds = overlap_bounds(signatures[0], 200, signatures, np.full(201, 200))
    assert (bounds >= 200 - np.arange(201)).all() and bounds[-1] < 120


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        near_copies(spark, sample_dir), sample_dir, queries_sql.NEAR_COPIES
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_across_blocks_bands_and_slices(spark):
    boundary_rows = [
        (-1, "a b c d e f g h i"),
        (-2, "a b c d e f g h i j k"),
        (-3, "b c d e f g h"),
    ]
    rows = EDGE_CASE_ROWS[:-3] + boundary_rows + make_near_duplicates(400)
    similarity = Similarity(2, Fraction("0.8"))
    with patch.object(
        jaccard_join, "_stray_seats", wraps=jaccard_join._stray_seats
    ) as second_tiling_spy:
        groups_df = near_duplicate_groups(
            documents(spark, rows), similarity, block_bytes=20_000, slice_shingles=1200
        )
    assert second_tiling_spy.called
    simulate_executor_loss(spark)
    assert_rows_equal(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        brute_force_jaccard_join(rows, similarity),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "is_first")
    ).collect()
    dropped = {
        (2, prose(1)),
        (None, prose(1)),
        (8, "one\n"),
        (2**63 - 1, LONG_TEXT + " more"),
    }
    assert Counter(row[:2] for row in rows) == Counter(set(EDGE_CASE_ROWS) - dropped)
    assert_extra_columns_kept(rows)


def test_reuses_shuffle_exchange_when_all_texts_are_blank(spark, capsys):
    profiles_df = shingle_profiles(
        documents(spark, [(1, None), (2, " ")]), Similarity()
    )
    assert [row.n_shingles for row in profiles_df.collect()] == [0, 0]
    profiles_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark)), [])


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)]
    roots_df = connected_components(
        create_literal_df(
            spark, schemas.table(low=schemas.BIGINT, high=schemas.BIGINT), edges
        )
    )
    assert_rows_equal(roots_df, [*((node, 0) for node in range(1, 60)), (81, 80)])
