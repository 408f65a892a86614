"""Encode and decode text with SentencePiece models, using streaming Viterbi for segmentation.

The ``sentencepiece`` package is used only to load the model and normalize the text. Token ids match its output for
unigram and BPE models, except that user-defined symbols are treated like any other piece.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    get,
    lit,
    make_valid_utf8,
    split,
    substr,
    transform,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor

from ordermill.llm.arrays import slice_by_bytes
from ordermill.llm.columns import unique_column_name, valid_text_bytes
from ordermill.llm.viterbi import MergeViterbi, UnigramViterbi
from ordermill.llm.words import WordCache

SPACE_MARK = "▁"

_NORMALIZE_BATCH_BYTES = 2 << 20


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text: null for null text and empty for empty text.

    Invalid UTF-8 is read as U+FFFD. Only ``text`` is used, so null or duplicate ids and rows need no special handling.
    """
    model = Path(model_file).read_bytes()

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in batches:
            yield from encoder.encode(texts)

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each reference to the column.
    return docs.withColumn(
        "ids",
        when(col("text").isNotNull(), encode.asNondeterministic()(valid_text_bytes())),
    )


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, preserving nulls. Uses no Python UDFs.

    The result is the original text after model normalization; even without normalization, U+2581 becomes a space.
    Control ids produce no text. Null or out-of-vocabulary ids and invalid UTF-8 decode to U+FFFD.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    vocab_hex = ",".join(
        _decode_piece(processor, piece_id).hex() for piece_id in range(len(processor))
    )
    vocab = split(lit(vocab_hex), ",")
    hex_text = array_join(
        transform("ids", lambda piece_id: get(vocab, piece_id)), "", "�".encode().hex()
    )
    raw_text_col = unique_column_name(df, "joined")
    text = col(raw_text_col)
    if processor.normalize("a").startswith(SPACE_MARK):
        text = when(text.startswith(" "), substr(text, lit(2))).otherwise(text)
    with_raw_text = df.withColumn(
        raw_text_col, make_valid_utf8(unhex(hex_text).cast("string"))
    )
    return with_raw_text.withColumn("decoded", text).drop(raw_text_col)


class PieceEncoder:
    """Encoder with a per-word cache. All Viterbi paths converge at word boundaries unless a piece spans one."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._unknown = processor.unk_id()
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # BPE model scores are negative ranks, while unigram model scores are log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._viterbi = MergeViterbi(scores) if is_bpe else UnigramViterbi(scores)
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores)
        self._cache = WordCache(
            (lambda data: np.empty(0, bool)) if spans_words else _word_starts,
            self._encode_words,
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for chunk in slice_by_bytes(texts, _NORMALIZE_BATCH_BYTES):
            normalized = [self._processor.normalize(text) for text in chunk.to_pylist()]
            yield from self._cache.encode(pa.array(normalized, pa.large_binary()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets, vocab = [], [0], self._ids
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            for piece in self._viterbi.segment(word):
                if piece in vocab:
                    ids.append(vocab[piece])
                elif self._byte_ids[0] != self._unknown:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
                elif len(ids) == offsets[-1] or ids[-1] != self._unknown:
                    ids.append(self._unknown)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask, starting at the second byte, that is true where a run of ``SPACE_MARK`` characters begins."""
    first, second, third = SPACE_MARK.encode()
    mask = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask[1:]


def _decode_piece(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE_MARK, " ").encode()
