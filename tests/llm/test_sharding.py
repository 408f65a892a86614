"""Tests that shards are balanced by byte size and have contiguous slots, regardless of the input distribution."""

import zlib
from collections import Counter, defaultdict

import pytest

from ordermill.llm import sharding
from ordermill.llm.queries import balanced_shards
from ordermill.llm.sharding import assign_shards
from tests.compare import run_sql
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.settings import settings


def get_size_bytes(text):
    return len((text or "").encode()) + 8


def assert_balanced_and_contiguous(rows, sizes, num_shards):
    slots_by_shard = defaultdict(list)
    bytes_by_shard = Counter()
    for row, size in zip(rows, sizes, strict=True):
        slots_by_shard[row.shard].append(row.slot)
        bytes_by_shard[row.shard] += size
    assert all(
        0 <= shard < num_shards and sorted(slots) == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )
    mean = sum(sizes) / num_shards
    assert all(
        abs(bytes_by_shard[shard] - mean) <= max(0.002 * mean, *sizes) + 1
        for shard in range(num_shards)
    )


def test_sample_documents_are_preserved_and_balanced(spark, sample_dir):
    rows = balanced_shards(spark, sample_dir).collect()
    source_rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pylist()
    expected = [
        (row["doc_id"], get_size_bytes(row["text"]), zlib.crc32(row["text"].encode()))
        for row in source_rows
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous(rows, [row.size for row in rows], 24)


def test_skewed_text_spans_shards_and_duplicate_pairs_stay_colocated(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 256)
    docs = documents(
        spark,
        [(n, prose(n // 3 + 1, 3) if n % 3 else prose(0, 9)) for n in range(3000)],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        rows = assign_shards(docs, 7).collect()
    assert_balanced_and_contiguous(rows, [get_size_bytes(row.text) for row in rows], 7)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        prose(0, 9)
    ]


def test_duplicate_rows_are_balanced_across_shards(spark):
    docs = documents(
        spark,
        [(None, None)] * 300
        + [(7, "again")] * 300
        + [(n, prose(n, 2)) for n in range(300)],
    )
    rows = assign_shards(with_conflicting_columns(docs), 24).collect()
    assert len(rows) == 900
    assert_balanced_and_contiguous(rows, [get_size_bytes(row.text) for row in rows], 24)


def test_edge_case_sharding_is_stable_after_executor_loss_with_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "shard", "Slot"), 3
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = sharded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(rows, [get_size_bytes(row.text) for row in rows], 3)
    assert_extra_columns_kept(rows)
    simulate_executor_loss(spark)
    assert Counter(sharded_df.collect()) == Counter(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_documents_than_shards(spark, rows):
    assert [row.slot for row in assign_shards(documents(spark, rows), 5).collect()] == [
        0
    ] * len(rows)
