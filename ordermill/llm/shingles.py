"""Build compact shingle profiles of a corpus for a Jaccard similarity join.

Most shingles occur in only one document and can't contribute to any intersection, so document frequencies are computed
first. Texts are hash-partitioned into blocks. Each block sends its partial counts, packed into arrays, to the buckets
that own them, and receives the totals greater than one. Each shingle therefore costs at most one count per block,
regardless of how many documents contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.arrays import (
    to_record_batch,
    to_binary_array,
    get_binary_buffers,
    run_starts,
    sorted_distinct,
)
from ordermill.llm.columns import text_bytes, text_hash
from ordermill.llm.words import WHITE_SPACE, hash_ngrams, hash_words
from ordermill.session import get_shuffle_partitions

BLOCK_BYTES = 16 << 20

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "typicality": pa.float64(),
    }
)

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "counters": pa.binary(),
        "counts": pa.binary(),
    }
)
# Approximate memory overhead per row in a block, excluding the text.
_ROW_BYTES = 128
# A small corpus is split into blocks as small as this to keep all tasks busy.
_MIN_BLOCK_BYTES = 256 << 10
# Blocks share a partition only above this many blocks per task, where one extra block causes little skew.
_BLOCKS_TO_AVERAGE = 4
_IS_WORD = (~np.isin(np.arange(256), WHITE_SPACE)).astype(np.uint8)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction("0.8")

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    def links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def largest_partner(self, size: Column, num_shared: Column) -> Column:
        """Return the maximum size of a set that can match one with ``size`` shingles, ``num_shared`` of them shared."""
        return (
            floor(
                num_shared
                * sum(self.threshold.as_integer_ratio())
                / self.threshold.numerator
            )
            - size
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_words`` words has a single shingle, or none if it has no words.
    """
    data, offsets = get_binary_buffers(texts)
    lowercased = to_binary_array(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets
    )
    for word_hashes in hash_words(lowercased, _IS_WORD):
        yield sorted_distinct(
            hash_ngrams(word_hashes, max(min(shingle_words, len(word_hashes)), 1))
        )


def shingle_profiles(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one ``PROFILE_SCHEMA`` row per input row.

    ``fingerprint`` identifies the shingle set, and ``shared`` holds the shingles that may also occur in other
    documents. ``prefix`` holds the rarest of those for prefix filtering: any two matching sets have overlapping
    prefixes. ``typicality`` is high for a set with only frequent shingles, such as the original among its
    near-duplicates. These four columns are null if the document shares too few shingles to match any other.
    """
    total_bytes = docs.agg(F.sum(length(text_bytes()) + _ROW_BYTES)).first()[0] or 1
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    num_blocks = max(
        ceil(total_bytes / block_bytes), min(num_tasks, total_bytes // _MIN_BLOCK_BYTES)
    )
    num_partitions = (
        num_blocks if num_blocks <= _BLOCKS_TO_AVERAGE * num_tasks else num_tasks
    )
    # A counter id is a bucket id plus 32 low bits. Collisions only inflate frequencies, equally for all documents.
    num_counters = np.uint64(num_blocks << 32)

    def iter_shingle_sets(block: pa.Table) -> Iterator[np.ndarray]:
        for texts in block["text"].chunks:
            yield from shingle_sets(texts, similarity.shingle_words)

    def count_shingles(block: pa.Table) -> pa.Table:
        return _pack_counts(
            block["block"][0],
            np.concatenate(list(iter_shingle_sets(block))) % num_counters,
        )

    def build_block_profiles(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        counter_ids, totals = _unpack_counts(block_counts)
        rows = []
        for *key, shingles in zip(
            block["doc_id"].to_pylist(),
            block["text_hash"].to_pylist(),
            iter_shingle_sets(block),
        ):
            lookup_ids = shingles % num_counters
            indices = np.searchsorted(counter_ids, lookup_ids)
            is_shared = counter_ids[indices] == lookup_ids
            rows.append(
                (
                    *key,
                    len(shingles),
                    *_build_profile(
                        shingles, is_shared, totals[indices[is_shared]], similarity
                    ),
                )
            )
        return pa.table(to_record_batch(rows, PROFILE_SCHEMA))

    # The input partition id spreads fully duplicate rows across blocks and is stable across task retries.
    block_id = pmod(
        xxhash64("doc_id", "text_hash", spark_partition_id()), lit(num_blocks)
    ).cast("int")
    texts = docs.select(
        col("doc_id").cast("long"), text_hash(), text_bytes().alias("text")
    )
    texts_by_block = (
        texts.withColumn("block", block_id)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    partial_counts = texts_by_block.applyInArrow(
        count_shingles, from_arrow_schema(_COUNTS_SCHEMA)
    ).repartitionById(num_partitions, "bucket")
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    counts_by_block = shared_counts.repartitionById(num_partitions, "block").groupBy(
        "block"
    )
    return texts_by_block.cogroup(counts_by_block).applyInArrow(
        build_block_profiles, from_arrow_schema(PROFILE_SCHEMA)
    )


def _pack_counts(block_id: pa.Scalar, counter_ids: np.ndarray) -> pa.Table:
    counter_ids.sort()
    starts = run_starts(counter_ids)
    counts, counter_ids = (
        np.diff(starts, append=len(counter_ids)).astype(np.uint32),
        counter_ids[starts],
    )
    buckets = (counter_ids >> 32).astype(np.int32)
    offsets = np.append(run_starts(buckets), len(buckets))
    packed = [
        to_binary_array(values, offsets)
        for values in (counter_ids.astype(np.uint32), counts)
    ]
    return pa.table(
        [pa.repeat(block_id, len(offsets) - 1), buckets[offsets[:-1]], *packed],
        schema=_COUNTS_SCHEMA,
    )


def _sum_shared_counts(bucket: pa.Table) -> pa.Table:
    counter_ids, offsets = _unpack_uint32(bucket["counters"])
    _, inverse = np.unique(counter_ids, return_inverse=True)
    totals = (
        np.bincount(inverse, _unpack_uint32(bucket["counts"])[0])
        .clip(max=0xFFFFFFFF)
        .astype(np.uint32)[inverse]
    )
    shared_indices = (totals > 1).nonzero()[0]
    packed = [
        to_binary_array(
            values[shared_indices], np.searchsorted(shared_indices, offsets)
        )
        for values in (counter_ids, totals)
    ]
    return pa.table([bucket["block"], bucket["bucket"], *packed], schema=_COUNTS_SCHEMA)


def _unpack_counts(block_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted counter ids, ending with a sentinel that matches no shingle, and their totals."""
    block_counts = block_counts.sort_by("bucket")
    counter_ids, offsets = _unpack_uint32(block_counts["counters"])
    buckets = np.repeat(
        block_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    return (
        np.append(buckets << 32 | counter_ids, np.uint64(2**64 - 1)),
        _unpack_uint32(block_counts["counts"])[0],
    )


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(column.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _build_profile(
    shingles: np.ndarray,
    is_shared: np.ndarray,
    doc_freqs: np.ndarray,
    similarity: Similarity,
) -> tuple:
    overlap_slack = len(doc_freqs) - max(ceil(similarity.threshold * len(shingles)), 1)
    if overlap_slack < 0:
        return None, None, None, None
    shared = shingles[is_shared]
    prefix = shared[np.argsort(doc_freqs, kind="stable")[: overlap_slack + 1]].view(
        np.int64
    )
    return (
        xxhash.xxh3_128_digest(shingles.tobytes()),
        shared.tobytes(),
        prefix,
        np.log(doc_freqs).sum() / len(shingles),
    )
