"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from ordermill.llm import packing, words
from ordermill.llm.byte_bpe import TextEncoder, tokenizer_path
from ordermill.llm.packing import pack_documents, pack_sum_of_squares
from ordermill.llm.queries import PACKING_TOKENIZER, packed_sequences
from tests.compare import run_sql
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "the",
    "a",
    "'s",
    "é",
    "日",
    "1",
    "!",
    ".",
    ",",
    "<|endoftext|>",
]


@cache
def encoders(name):
    return TextEncoder(Path(tokenizer_path(name)).read_text()), Tokenizer.from_file(
        tokenizer_path(name)
    )


def compute_expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = encoders(PACKING_TOKENIZER)[1].encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_idx, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, piece_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    encoded = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert [list(ids) for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 20)
    encoder, tokenizer = encoders(PACKING_TOKENIZER)
    for text in map(prose, range(5)):
        (ids,) = encoder.encode(pa.array([text.encode()]))
        assert list(ids) == tokenizer.encode(text).ids


@given(st.lists(st.integers(1, 12), max_size=30))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    bins = pack_sum_of_squares(lengths, 12)
    gaps = [12] * (len(bins) + 1)
    for item, length in enumerate(lengths):
        candidates = {
            i: [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        }
        (assigned_bin,) = [i for i, members in enumerate(bins) if item in members]
        gaps = candidates[assigned_bin]
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates.values()))


def test_sample_documents_are_packed_near_optimally(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    rows = [
        tuple(row.values())
        for row in run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pylist()
    ]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_pieces(rows, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert count_sequences(pieces, 2048) <= ceil(
        sum(piece.length for piece in pieces) / 2048 * 1.005
    )


def test_edge_case_packing_across_tasks_and_windows_is_stable_after_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 50_000)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "ids", "offset")
    packed_df = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), capacity=100, task_bytes=300_000
    )
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        compute_expected_pieces(EDGE_CASE_ROWS, 100)
    )
    count_sequences(pieces, 100)
    simulate_executor_loss(spark)
    assert Counter(packed_df.collect()) == Counter(pieces)


def test_large_corpus_uses_more_tasks_than_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_TASK_BYTES", 10_000)
    docs = documents(spark, [(n, "x" * 1000) for n in range(100)])
    assert (
        pack_documents(
            docs, tokenizer_path(PACKING_TOKENIZER), task_bytes=1000
        ).rdd.getNumPartitions()
        == 11
    )


def test_invalid_utf8_and_empty_input(spark):
    # Deliberately corrupted text.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff")).cast("string").alias("text")
    )
    (piece,) = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).collect()
    assert [piece[:5]] == list(compute_expected_pieces([(0, "a�")], 2048))
    assert pack_documents(documents(spark), tokenizer_path(PACKING_TOKENIZER)).isEmpty()
