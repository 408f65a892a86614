"""Shingle set comparison within a tile: prune pairs by bitmap signature, then verify by exact intersection."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.arrays import to_record_batch, chunk_by_weight, iter_rows
from ordermill.llm.shingles import Similarity

TILE_KEY = ("hub", "band", "row", "column")

_EDGE_SCHEMA = pa.schema({"low": pa.int64(), "high": pa.int64()})
_EDGES_PER_BATCH = 10_000


class TileMember(NamedTuple):
    """A shingle set assigned to a tile. Probes are compared with every tile member that has a different ``label``."""

    hub: int
    band: int
    row: int
    column: int
    is_probe: bool
    label: int
    n_shingles: int
    shared: bytes


def link_tiles(tile_members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (``low``, ``high``) connecting the labels of matching sets within each tile.

    The edges yield the same components as all matching pairs would, but there are fewer edges than tile members.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            (TileMember(*row) for row in iter_rows(batches)), attrgetter(*TILE_KEY)
        )
        edges = (
            edge for _, tile in tiles for edge in _link_tile(list(tile), similarity)
        )
        for chunk in chunk_by_weight(edges, lambda _: 1, _EDGES_PER_BATCH):
            yield to_record_batch(chunk, _EDGE_SCHEMA)

    # Probe the most typical set first: it matches most of the others, which can then skip their pairwise intersections.
    ordered = tile_members.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, desc("is_probe"), desc("typicality")
    )
    return ordered.select(*TileMember._fields).mapInArrow(
        link_partition, from_arrow_schema(_EDGE_SCHEMA)
    )


def bitmap_signature(shingles: np.ndarray, band: int) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit, with at least two bits per shingle of any set in the band."""
    index_bits = max(band + 1, 6)
    flip_counts = np.bincount(
        (shingles >> (64 - index_bits)).astype(np.intp), minlength=1 << index_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


def overlap_bounds(
    bitmap: np.ndarray, size: int, bitmaps: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on one set's overlap with other sets. Each differing bit implies an unshared shingle."""
    hamming_distances = np.bitwise_count(bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    return np.minimum((size + sizes - hamming_distances) // 2, np.minimum(size, sizes))


def _link_tile(
    members: list[TileMember], similarity: Similarity
) -> set[tuple[int, int]]:
    labels = np.array([member.label for member in members])
    full_sizes = np.array([member.n_shingles for member in members])
    sets = [np.frombuffer(member.shared, np.uint64) for member in members]
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = np.array(
        [bitmap_signature(shingles, members[0].band) for shingles in sets]
    )
    for probe in range(sum(member.is_probe for member in members)):
        candidates = probe + (labels[probe:] != labels[probe]).nonzero()[0]
        if not len(candidates):
            break
        bounds = overlap_bounds(
            bitmaps[probe], sizes[probe], bitmaps[candidates], sizes[candidates]
        )
        for candidate in candidates[
            similarity.links(bounds, full_sizes[probe] + full_sizes[candidates])
        ].tolist():
            low, high = sorted((labels[probe], labels[candidate]))
            if low < high and similarity.links(
                _intersection_size(sets[probe], sets[candidate]),
                full_sizes[[probe, candidate]].sum(),
            ):
                labels[labels == high] = low
    return {
        (label, member.label)
        for label, member in zip(labels.tolist(), members)
        if label != member.label
    }


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
