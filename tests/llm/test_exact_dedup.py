"""Tests that exact deduplication merges texts if and only if they are byte-identical."""

from collections import Counter
from operator import length_hint
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from ordermill.llm import exact_dedup, queries_sql
from ordermill.llm.exact_dedup import (
    SpillingTrie,
    find_duplicate_groups,
    deduplicate_texts,
)
from ordermill.llm.patricia import PatriciaTrie
from ordermill.llm.queries import exact_copies
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    prose,
    with_conflicting_columns,
)


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_counts_match_counter_when_keys_are_prefixes_of_each_other(keys):
    trie = PatriciaTrie()
    for index, key in reversed(list(enumerate(keys))):
        trie.insert(key, index, f"row {index}")
    actual = sorted((key, node.copies, node.row) for key, node in trie.terminals())
    assert actual == sorted(
        (key, count, f"row {keys.index(key)}") for key, count in Counter(keys).items()
    )


def test_combiner_emits_hot_key_once_despite_spills():
    entries = [
        (n, b"%d" % n, n, {}, 1) if n % 3 else (0, b"hot", n, {}, 1)
        for n in range(3000)
    ]
    combined = list(
        exact_dedup._combine_entries(entries, SpillingTrie("smallest", 20_000))
    )
    assert [entry for entry in combined if entry[1] == b"hot"] == [
        (0, b"hot", 0, {}, 1000)
    ]
    assert len(combined) == 2001


def test_reducer_spills_oversized_subtree_without_splitting_duplicate_groups():
    crc_collisions = [b"plumless", b"buckeroo"]
    texts = [*crc_collisions, *(b"%d" % n for n in range(1000))]
    entries = [
        (0, text, n, {}, 1) for n, text in enumerate(sorted(3 * texts, key=crc32))
    ]
    for capacity in (0, 20_000):
        entry_iter = iter(entries)
        reduced = exact_dedup._reduce_entries(
            entry_iter, SpillingTrie("smallest", capacity)
        )
        first = next(reduced)
        assert length_hint(entry_iter) > 0.9 * len(entries)
        assert sorted((entry[1], entry[4]) for entry in (first, *reduced)) == [
            (text, 3) for text in sorted(texts)
        ]


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        exact_copies(spark, sample_dir), sample_dir, queries_sql.EXACT_COPIES
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("trie_bytes", [0, exact_dedup.TRIE_BYTES])
def test_handles_edge_cases_and_skew_with_and_without_spilling(
    spark, tmp_path, trie_bytes
):
    docs_df = documents(
        spark,
        EDGE_CASE_ROWS + [(n, prose(n % 3 and n % 700, 2)) for n in range(100, 3000)],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    groups_df = find_duplicate_groups(
        with_conflicting_columns(docs_df, "kept", "group_size"), "largest", trie_bytes
    )
    simulate_executor_loss(spark)
    assert_matches_sql(groups_df, tmp_path, queries_sql.EXACT_COPIES)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "tags", create_map(lit("a"), lit([1]))
    )
    deduped_df = deduplicate_texts(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == docs_df.dtypes and rows[0].tags == {"a": [1]}
    dropped = {(2, prose(1)), (None, prose(1)), (None, None), (4, "")}
    assert Counter(row[:2] for row in rows) == Counter(set(EDGE_CASE_ROWS) - dropped)
    assert_extra_columns_kept(rows)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_duplicate_groups(documents(spark)), [])
