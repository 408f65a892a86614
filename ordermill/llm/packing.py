"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g tokens of remaining capacity. Each piece is placed to minimize the sum
of N(g) squared (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). This maintains a wide range of
gap sizes, so later pieces are likely to find an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.arrays import to_record_batch, chunk_by_weight
from ordermill.llm.byte_bpe import TextEncoder
from ordermill.llm.columns import text_bytes, valid_text_bytes
from ordermill.session import get_shuffle_partitions

# Target text size per task and maximum tokens per packing window. Each window leaves about one partial sequence.
TASK_BYTES = 32 << 20
WINDOW_TOKENS = 20 << 20
# Limits how much text one task has to sort, and re-encode if it is retried.
MAX_TASK_BYTES = 1 << 30

PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)

# Approximate memory overhead per piece, excluding its ids, measured in tokens.
_PIECE_OVERHEAD = 64
_BATCH_TOKENS = 1 << 20


class Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes

    def footprint(self) -> int:
        return self.length + _PIECE_OVERHEAD


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split: the first piece holds the remainder and the rest are full length.
    The result has one row per piece, with ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` within the
    document, ``ids`` as little-endian uint32 values, ``sequence_id`` and a contiguous ``offset``. The rows of each
    sequence are adjacent and in order.

    Documents are repartitioned round-robin into one task per ``task_bytes``, and each task packs independently. If the
    task count would exceed the number of shuffle partitions, tasks grow instead, up to ``MAX_TASK_BYTES``.

    Null or empty text is encoded as just ``end_id``, and invalid UTF-8 is read as U+FFFD. All rows are packed,
    including those with null or duplicate ids. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    size = docs.agg(F.sum(F.length(text_bytes()) + _PIECE_OVERHEAD)).first()[0] or 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        pieces = (
            piece
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            )
            for piece in _split_document(
                doc_id, np.append(ids, end_id).astype("<u4"), capacity
            )
        )
        rows = _assign_positions(
            _pack_sequences(pieces, capacity),
            first_id=TaskContext.get().partitionId() << 32,
        )
        for chunk in chunk_by_weight(
            rows, lambda row: row[0].footprint(), _BATCH_TOKENS
        ):
            yield to_record_batch(
                [(*piece, *position) for piece, *position in chunk], PIECES
            )

    n_tasks = min(
        ceil(size / task_bytes),
        max(get_shuffle_partitions(docs.sparkSession), ceil(size / MAX_TASK_BYTES)),
    )
    repartitioned = docs.select("doc_id", valid_text_bytes().alias("text")).repartition(
        n_tasks
    )
    # Sort deterministically so a retried task builds the same sequences.
    return repartitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(PIECES)
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int, *, open_freely: bool = True
) -> list[list[int]]:
    """Pack items in input order and return bins of indices into ``lengths``. Ties are broken by best fit.

    If ``open_freely`` is false, a new bin is opened only when the item doesn't fit in any open bin.
    """
    bins: list[list[int]] = []
    open_bins_by_gap: dict[int, list[list[int]]] = defaultdict(list)
    gap_counts = np.zeros(capacity + 1, np.int64)
    for index, length in enumerate(lengths):
        # Using a bin with gap g decreases the sum by 2 N(g) - 1; leaving a gap r increases it by 2 N(r) + 1. New
        # bins, whose gap equals the capacity, and full bins are excluded from the counts.
        candidate_gaps = gap_counts[length:capacity].nonzero()[0]
        if open_freely or not len(candidate_gaps):
            candidate_gaps = np.append(candidate_gaps, capacity - length)
        cost_increase = 2 * gap_counts[candidate_gaps] + (candidate_gaps > 0)
        cost_decrease = np.maximum(2 * gap_counts[candidate_gaps + length] - 1, 0)
        new_gap = int(candidate_gaps[(cost_increase - cost_decrease).argmin()])
        if new_gap + length == capacity:
            bins.append(target_bin := [])
        else:
            target_bin = open_bins_by_gap[new_gap + length].pop()
            gap_counts[new_gap + length] -= 1
        target_bin.append(index)
        if new_gap:
            open_bins_by_gap[new_gap].append(target_bin)
            gap_counts[new_gap] += 1
    return bins


def _split_document(
    doc_id: int | None, ids: np.ndarray, capacity: int
) -> Iterator[Piece]:
    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    for index, (start, end) in enumerate(pairwise(bounds)):
        yield Piece(doc_id, index, start, end - start, ids[start:end].tobytes())


def _pack_sequences(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces into sequences, one window at a time.

    The algorithm opens some sequences only to provide gaps for future pieces. No more pieces arrive once a window
    ends, so partially filled sequences are repacked with ``open_freely=False``.
    """
    for window in chunk_by_weight(pieces, Piece.footprint, WINDOW_TOKENS):
        underfilled = []
        for sequence in _pack_longest_first(window, capacity, open_freely=True):
            if sum(piece.length for piece in sequence) == capacity:
                yield sequence
            else:
                underfilled.append(sequence)
        yield from min(
            underfilled,
            _pack_longest_first(chain(*underfilled), capacity, open_freely=False),
            key=len,
        )


def _pack_longest_first(
    pieces: Iterable[Piece], capacity: int, *, open_freely: bool
) -> list[list[Piece]]:
    pieces = sorted(pieces, key=lambda piece: -piece.length)
    bins = pack_sum_of_squares(
        [piece.length for piece in pieces], capacity, open_freely=open_freely
    )
    return [[pieces[index] for index in indices] for indices in bins]


def _assign_positions(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple[Piece, int, int]]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            yield piece, sequence_id, offset
            offset += piece.length
