"""Exact deduplication using per-partition Patricia tries.

Texts are partitioned by length and content hash. Each reducer inserts the full bytes into a compressed radix trie, so
two texts are merged only if they are byte-identical. Map tasks pre-aggregate with the same kind of trie, so a reducer
receives each text about once per map task, however often it occurs.

A second hash splits each task's trie into ``NUM_SUBTREES`` subtrees, which are the unit of spilling. When memory is
full, a map task spills all but its hottest subtrees to the shuffle. A reducer reads its rows in subtree order from
Spark's external sort and spills the completed subtrees. All state can be recomputed by Spark.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Literal
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnull,
    length,
    lit,
    sha2,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.llm.arrays import to_record_batch, chunk_by_weight, iter_rows
from ordermill.llm.columns import quoted_col, text_bytes
from ordermill.llm.patricia import PatriciaTrie
from ordermill.operators.joins import lookup
from ordermill.scratch import materialize

NUM_SUBTREES = 1024
TRIE_BYTES = 32 << 20

# Approximate Python memory overhead of a terminal node and its row, excluding the text.
_TERMINAL_BYTES = 1024
_BATCH_BYTES = 4 << 20

KeepPolicy = Literal["smallest", "largest"]
# (subtree, text, id of the best row so far, that row's other columns, row count)
Entry = tuple[int, bytes, int | None, dict, int]


def deduplicate_texts(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    trie_bytes: int = TRIE_BYTES,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the smallest or largest ``doc_id`` for each distinct text, optionally adding the group size.

    A null text is treated as empty, but stays null if its row is kept. Null ids rank last. Ties on both id and text
    are broken deterministically, keeping exactly one row. Texts are compared in full regardless of length, and empty
    input gives empty output. ``trie_bytes`` is the per-task spill threshold; it doesn't affect the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    docs = docs.drop(count_as) if count_as else docs
    # Alias the passthrough columns by position to avoid name collisions.
    aliases = {
        name: f"c{i}" for i, name in enumerate(docs.columns) if name.lower() != "text"
    }
    row = struct(
        isnull("text").alias("is_null"),
        *(quoted_col(name).alias(field) for name, field in aliases.items()),
    )
    entries = docs.select(
        (F.crc32(text_bytes()) % NUM_SUBTREES).alias("subtree"),
        text_bytes().alias("content"),
        col("doc_id"),
        row.alias("row"),
        lit(1).cast("long").alias("copies"),
    )
    combined = _merge_with_tries(entries, _combine_entries, keep, trie_bytes)
    partitioned = combined.repartition(length("content"), xxhash64("content"))
    sorted_entries = partitioned.sortWithinPartitions(
        shiftleft("subtree", 32) + F.crc32("content")
    )
    text = when(~col("row.is_null"), col("content").cast("string"))
    return _merge_with_tries(sorted_entries, _reduce_entries, keep, trie_bytes).select(
        *(
            (col("row")[aliases[name]] if name in aliases else text).alias(name)
            for name in docs.columns
        ),
        *([col("copies").alias(count_as)] if count_as else []),
    )


def find_duplicate_groups(
    docs: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Report the outcome of ``deduplicate_texts`` for each input row.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. ``kept`` means the row has the same
    id as the retained row, so it is also true for duplicates of that row.
    """
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    deduplicated = deduplicate_texts(
        docs.select("doc_id", "text"), keep, trie_bytes, count_as="group_size"
    )
    groups = materialize(
        deduplicated.select(digest, col("doc_id").alias("keep_id"), "group_size")
    )
    members = lookup(materialize(docs.select("doc_id", digest)), groups, "text_sha256")
    is_kept = equal_null("doc_id", "keep_id").alias("kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


class SpillingTrie:
    """A per-task trie that tracks the memory usage and deduplicated bytes of each spillable subtree."""

    def __init__(self, keep: KeepPolicy, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._sign = 1 if keep == "smallest" else -1
        self._subtrees: dict[int, PatriciaTrie] = defaultdict(PatriciaTrie)
        self._sizes: Counter[int] = Counter()
        self._merged: Counter[int] = Counter()

    def __contains__(self, subtree: int) -> bool:
        return subtree in self._subtrees

    def insert(self, entry: Entry) -> None:
        subtree, content, doc_id, row, copies = entry
        rank = (doc_id is None, self._sign * (doc_id or 0), repr(row))
        size = len(content) + 2 * len(rank[-1]) + _TERMINAL_BYTES
        if self._subtrees[subtree].insert(content, rank, (doc_id, row), copies):
            self._sizes[subtree] += size
            self.size += size
        else:
            self._merged[subtree] += size

    def spill(self, down_to: int = 0) -> Iterator[Entry]:
        """Evict whole subtrees, fewest deduplicated bytes first, until at most ``down_to`` bytes are in use."""
        for subtree in sorted(self._subtrees, key=self._merged.__getitem__):
            if self.size <= down_to:
                return
            self.size -= self._sizes.pop(subtree)
            for content, node in self._subtrees.pop(subtree).terminals():
                yield subtree, content, *node.row, node.copies


def _combine_entries(entries: Iterable[Entry], trie: SpillingTrie) -> Iterator[Entry]:
    for entry in entries:
        trie.insert(entry)
        if trie.size > trie.capacity:
            yield from trie.spill(down_to=trie.capacity // 2)
    yield from trie.spill()


def _reduce_entries(entries: Iterable[Entry], trie: SpillingTrie) -> Iterator[Entry]:
    """Merge entries sorted by subtree and checksum. All buffered groups are complete when the checksum changes.

    Spills happen at subtree boundaries, unless finishing a subtree would take more than twice the trie's capacity.
    """
    last_checksum = None
    for entry in entries:
        subtree, checksum = entry[0], crc32(entry[1])
        if checksum != last_checksum and trie.size > trie.capacity * (
            2 if subtree in trie else 1
        ):
            yield from trie.spill()
        trie.insert(entry)
        last_checksum = checksum
    yield from trie.spill()


def _merge_with_tries(
    entries: DataFrame, merge_fn: Callable, keep: KeepPolicy, trie_bytes: int
) -> DataFrame:
    schema = to_arrow_schema(entries.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = merge_fn(iter_rows(batches), SpillingTrie(keep, trie_bytes))
        for chunk in chunk_by_weight(
            rows, lambda entry: len(entry[1]) + _TERMINAL_BYTES, _BATCH_BYTES
        ):
            yield to_record_batch(chunk, schema)

    return entries.mapInArrow(merge_partition, entries.schema)
