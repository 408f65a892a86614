"""Tests that streaming Viterbi segmentation is optimal, token ids match SentencePiece and text round-trips."""

from collections import Counter
from functools import cache
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.llm.byte_bpe import tokenizer_path
from ordermill.llm.queries import PIECE_MODEL, sentence_piece_ids
from ordermill.llm.sentence_pieces import PieceEncoder, decode_ids, encode_texts
from ordermill.llm.viterbi import MergeViterbi, UnigramViterbi
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    " " * 17,
    "\n",
    "▁",
    "the",
    "in",
    "g",
    "é",
    "日",
    "\U0001fae8",
    "1",
    "--",
    "-" * 9,
    "<s>",
    "\x00",
]
VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
).map(lambda scores: {"a": -5, "b": -5, **scores})


@cache
def encoders():
    model = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    return PieceEncoder(model), SentencePieceProcessor(model_proto=model)


@given(VOCABULARIES, st.text("ab", max_size=40))
def test_unigram_viterbi_maximizes_score(scores, text):
    @cache
    def best_score(suffix):
        return max(
            (
                score + best_score(suffix[len(piece) :])
                for piece, score in scores.items()
                if suffix.startswith(piece)
            ),
            default=0,
        )

    pieces = list(UnigramViterbi(scores).segment(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_score(text)


@given(VOCABULARIES, st.text("aabbc", max_size=40))
def test_merge_viterbi_matches_greedy_bpe(scores, text):
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert list(MergeViterbi(scores).segment(text)) == symbols


@pytest.mark.parametrize("viterbi", [UnigramViterbi, MergeViterbi])
def test_emits_pieces_incrementally_from_unbounded_stream(viterbi):
    pieces = viterbi({"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2}).segment(
        cycle("abc")
    )
    assert list(islice(pieces, 1000)) == ["ab", "c"] * 500


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_edge_case_text_encoding_matches_sentencepiece(texts):
    encoder, processor = encoders()
    (ids,) = encoder.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]


def test_sample_documents_match_sentencepiece_and_round_trip(spark, sample_dir):
    texts = collect_sorted_rows(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    encoded = [(doc_id, encoders()[1].encode(text)) for doc_id, text in texts]
    assert_rows_equal(
        sentence_piece_ids(spark, sample_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_round_trip(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    model_file = tokenizer_path(PIECE_MODEL)
    decoded_rows = decode_ids(encode_texts(docs, model_file), model_file).collect()
    assert Counter((row.doc_id, row.decoded) for row in decoded_rows) == Counter(rows)
    assert all(
        row.ids == (None if row.text is None else encoders()[1].encode(row.text))
        for row in decoded_rows
    )
    assert_extra_columns_kept(decoded_rows)


def test_decodes_control_tokens_invalid_ids_and_partial_utf8(spark):
    word_id, lead_byte_id = map(encoders()[1].piece_to_id, ("▁the", "<0xC3>"))
    rows = [([1, word_id, 2],), ([word_id, -1, None, 10**6],), ([lead_byte_id],)]
    encoded_df = create_literal_df(
        spark, schemas.table(ids=ArrayType(schemas.INT)), rows
    )
    decoded_df = decode_ids(encoded_df, tokenizer_path(PIECE_MODEL))
    assert_rows_equal(
        decoded_df.select("decoded"), [("the",), ("the" + "�" * 3,), ("�",)]
    )
