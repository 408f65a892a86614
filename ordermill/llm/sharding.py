"""Assign documents to size-balanced shards with a histogram sort, using only DataFrame operations.

Each document gets a sort key. A few passes over the keys and sizes compute the exact byte count below each candidate
boundary, refining the histogram wherever a splitter is too far from its target. The documents are then shuffled once.
"""

from bisect import bisect_right
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ordermill.llm.columns import long_array, text_bytes, unique_column_name
from ordermill.scratch import materialize, short_lived_intermediates
from ordermill.session import get_shuffle_partitions

ROW_OVERHEAD = 8
# Approximate maximum size of a key range. Shards are split into ranges so that no task has to sort a whole shard.
RANGE_BYTES = 256 << 20
PROBES_PER_PASS = 1 << 14
MIN_PROBES_PER_CELL = 8

_TEXT_BITS, _ID_BITS = 40, 22
_KEY_END = 1 << (_TEXT_BITS + _ID_BITS)


class Cell(NamedTuple):
    """A histogram bin with statistics for the documents between two adjacent probe keys."""

    first_key: int
    last_key: int
    rows: int
    size: int
    largest: int

    @property
    def is_one_text(self) -> bool:
        return self.first_key >> _ID_BITS == self.last_key >> _ID_BITS

    def probes(self, count: int) -> range:
        """Return keys that split the cell into about ``count`` parts.

        Duplicate texts are separated only if the cell contains no other text.
        """
        granularity = 1 if self.is_one_text else 1 << _ID_BITS
        aligned_start = self.first_key - self.first_key % granularity
        step = granularity * max(
            1, (self.last_key - aligned_start) // granularity // count
        )
        return range(aligned_start + step, self.last_key + 1, step)


class Splitter(NamedTuple):
    key: int
    rows_below: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus ``ROW_OVERHEAD``."""
    return length(text_bytes()).cast("long") + ROW_OVERHEAD


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add each document's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Each boundary deviates from its ideal position by at most ``tolerance`` times the mean shard size, or by half the
    largest document. The order is pseudo-random but deterministic. Duplicate texts stay in the same shard unless that
    would violate the bound, so even a text that makes up most of the corpus is distributed evenly.

    Null texts are treated as empty, and null ids as ordinary ids. Duplicate rows get distinct slots and are distributed
    like other duplicate texts. If there are fewer documents than shards, some shards are empty. Empty input returns
    no rows.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed = docs.withColumn(key_col, _sort_key(col("doc_id")))
    splitters, skewed_cells = _choose_splitters(keyed, key_col, shards, tolerance)
    if skewed_cells:
        # Only generated ids can distinguish fully duplicate rows. They are nondeterministic until materialized.
        is_skewed = shiftright(key_col, _ID_BITS).isin(
            [cell.first_key >> _ID_BITS for cell in skewed_cells]
        )
        salted = materialize(
            keyed.filter(is_skewed).withColumn(
                key_col, _sort_key(monotonically_increasing_id())
            )
        )
        keyed = keyed.filter(~is_skewed).union(salted)
        splitters, _ = _choose_splitters(keyed, key_col, shards, tolerance)

    ranges_per_shard = len(splitters) // shards
    slot_offsets = long_array(
        splitter.rows_below - splitters[i - i % ranges_per_shard].rows_below
        for i, splitter in enumerate(splitters)
    )
    bucketed = keyed.withColumn(
        range_col, _bucket_index(col(key_col), [splitter.key for splitter in splitters])
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    return (
        bucketed.repartitionById(len(splitters), range_col)
        .withColumn("shard", floor(col(range_col) / ranges_per_shard).cast("int"))
        .withColumn("slot", get(slot_offsets, range_col) + index_in_range)
        .drop(key_col, range_col)
    )


def _sort_key(tiebreaker: Column) -> Column:
    """Build a sort key with the text hash in the high bits and the ``tiebreaker`` hash in the low bits."""
    text_hash = shiftrightunsigned(xxhash64(text_bytes()), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64(tiebreaker), 64 - _ID_BITS
    )


@short_lived_intermediates()
def _choose_splitters(
    keyed: DataFrame, key: str, shards: int, tolerance: float
) -> tuple[list[Splitter], set[Cell]]:
    """Return the range splitters (the same number per shard) and any single-key cells too large for the tolerance."""
    sizes = materialize(
        keyed.select(col(key).alias("key"), document_size().alias("size"))
    )
    cells = _compute_histogram(
        sizes, list(range(0, _KEY_END, _KEY_END // PROBES_PER_PASS))
    )
    if not cells:
        return [Splitter(0, 0)] * shards, set()
    total_bytes = sum(cell.size for cell in cells)
    ranges_per_shard = ceil(
        max(get_shuffle_partitions(keyed.sparkSession), total_bytes / RANGE_BYTES)
        / shards
    )
    return _refine_splitters(
        sizes,
        cells,
        shards * ranges_per_shard,
        min(tolerance, 0.25 / ranges_per_shard) * total_bytes / shards,
    )


def _refine_splitters(
    sizes: DataFrame, cells: list[Cell], num_ranges: int, max_error: float
) -> tuple[list[Splitter], set[Cell]]:
    """Subdivide cells where a splitter is off by more than ``max_error`` bytes, until none can be split further."""
    max_duplicate_error = max(max_error, max(cell.largest for cell in cells) / 2)
    while True:
        cumulative_bytes = [0, *accumulate(cell.size for cell in cells)]
        cumulative_rows = [0, *accumulate(cell.rows for cell in cells)]
        boundaries = [0, *(cell.last_key + 1 for cell in cells)]
        splitters, probes, cells_to_split = [], set(), set()
        for range_index in range(num_ranges):
            target = cumulative_bytes[-1] * range_index // num_ranges
            cell_index = bisect_right(cumulative_bytes, target) - 1
            error, nearest = min(
                (abs(cumulative_bytes[edge] - target), edge)
                for edge in (cell_index, cell_index + 1)
            )
            splitters.append(Splitter(boundaries[nearest], cumulative_rows[nearest]))
            probes.update(boundaries[cell_index : cell_index + 2])
            if error > (
                max_duplicate_error if cells[cell_index].is_one_text else max_error
            ):
                cells_to_split.add(cells[cell_index])
        if all(cell.first_key == cell.last_key for cell in cells_to_split):
            return splitters, cells_to_split
        for cell in cells_to_split:
            probes.update(
                cell.probes(
                    max(MIN_PROBES_PER_CELL, PROBES_PER_PASS // len(cells_to_split))
                )
            )
        cells = _compute_histogram(sizes, sorted(probes))


def _compute_histogram(sizes: DataFrame, probes: list[int]) -> list[Cell]:
    """Return the non-empty cells in key order. Collects at most one row per probe to the driver."""
    cells = sizes.groupBy(_bucket_index(col("key"), probes).alias("probe")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    )
    return sorted(Cell(*row) for row in cells.drop("probe").collect())


def _bucket_index(key: Column, boundaries: list[int]) -> Column:
    """Binary search for the index of the last boundary <= ``key``. ``boundaries`` must be ascending and start at 0."""
    boundary_array = long_array(boundaries)
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step) <= key, acc + step
        ).otherwise(acc),
    )
