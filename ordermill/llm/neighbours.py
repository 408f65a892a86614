"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Input rows have a long ``vec_id`` and an array ``embedding``; other columns are ignored. A row is skipped if its id or
vector is null, or the vector is zero or has a null or non-finite component. Rows are deduplicated, and vectors are
compared only with others of the same dimension.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from ordermill.llm.vantage_tree import KnnSearch, VantageTree
from ordermill.operators.joins import fits_broadcast, lookup
from ordermill.scratch import materialize

# Target number of vector components per index shard or query block.
GROUP_VALUES = 1 << 20
LEAF_SIZE = 128
RELAXATION = 1.2

_SEARCHED_VALUES = 1 << 15
_TREE_SCHEMA = "dimension int, shard long, ids binary, vectors binary, vantages binary, radii binary, gaps binary"
_MATCH_SCHEMA = "query_id long, query_hash long, vec_id long, score double"


def build_index(
    vectors: DataFrame, shard_values: int = GROUP_VALUES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Build an index with one serialized tree per shard, which can be persisted and reused across searches.

    Vectors are sharded by a hash of both the id and the vector, so duplicate vectors don't cause skew.
    """
    if leaf_size < 2:
        raise ValueError("leaf_size must be at least 2")

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        dimension, shard_id = key
        matrix = (
            shard["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        tree = VantageTree.build(shard["vec_id"].to_numpy(), matrix, leaf_size)
        serialized = {
            name: [values.tobytes()] for name, values in tree._asdict().items()
        }
        return pa.table({"dimension": [dimension], "shard": [shard_id], **serialized})

    shards = _assign_groups(vectors, "shard", shard_values).groupBy(
        "dimension", "shard"
    )
    return materialize(shards.applyInArrow(build_tree, _TREE_SCHEMA))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_values: int = GROUP_VALUES,
) -> DataFrame:
    """Return the top ``k`` matches per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact, in double precision, and ties are broken by the smaller id. Vectors with the query's own id are
    excluded, and if fewer than ``k`` remain, all are returned. Different queries with the same id are ranked
    separately. ``relaxation`` trades recall for pruning (see ``KnnSearch``); 1 gives an exact search.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            dimension = row["dimension"].as_py()
            block = row["queries"].values
            ids, vectors, vantages, *node_bounds = (
                np.frombuffer(row[name].as_py()) for name in VantageTree._fields
            )
            shape = (-1, dimension)
            tree = VantageTree(
                ids.view(np.int64),
                vectors.reshape(shape),
                vantages.reshape(shape),
                *node_bounds
            )
            chunk_size = max(_SEARCHED_VALUES // dimension, 1)
            for start in range(0, len(block), chunk_size):
                yield _found(tree, block[start : start + chunk_size], k, relaxation)

    query = struct("vec_id", xxhash64("vector").alias("hash"), "vector")
    query_blocks = _assign_groups(queries, "block", block_values).groupBy(
        "dimension", "block"
    )
    pairs = _pair_shards_with_blocks(
        index, materialize(query_blocks.agg(collect_list(query).alias("queries")))
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = pairs.mapInArrow(search_partition, _MATCH_SCHEMA).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _assign_groups(vectors: DataFrame, group_col: str, group_values: int) -> DataFrame:
    """Hash the valid vectors of each ``dimension`` into groups of about ``group_values`` components."""
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    df = df.withColumn("dimension", size("vector"))
    group_counts = df.groupBy("dimension").agg(
        ceil(F.sum("dimension") / group_values).alias("groups")
    )
    valid_vectors = df.filter(
        col("vec_id").isNotNull() & _is_valid_vector(col("vector"))
    ).distinct()
    group_id = pmod(xxhash64("vec_id", "vector"), col("groups"))
    return (
        lookup(valid_vectors, materialize(group_counts), "dimension")
        .withColumn(group_col, group_id)
        .drop("groups")
    )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _pair_shards_with_blocks(index: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join shards to query blocks on dimension. Small query sets are broadcast to avoid shuffling the index."""
    if fits_broadcast(blocks):
        return index.join(broadcast(blocks), "dimension")
    # Spark's size estimate ignores the replicated rows, so without the hint it might broadcast all of them.
    shards = _replicate_per_group(index, blocks, "block").hint("merge")
    return shards.join(
        _replicate_per_group(blocks, index, "shard"), ["dimension", "shard", "block"]
    )


def _replicate_per_group(
    df: DataFrame, other_df: DataFrame, group_col: str
) -> DataFrame:
    """Replicate each row once per group of the same dimension in ``other_df``."""
    max_ids = materialize(
        other_df.groupBy("dimension").agg(F.max(group_col).alias(group_col))
    )
    return lookup(df, max_ids, "dimension", "inner").withColumn(
        group_col, explode(sequence(lit(0), group_col))
    )


def _found(
    tree: VantageTree, queries: pa.StructArray, k: int, relaxation: float
) -> pa.RecordBatch:
    ids, hashes, vectors = queries.flatten()
    search = KnnSearch(
        tree,
        ids.to_numpy(),
        vectors.flatten().to_numpy().reshape(len(ids), -1),
        k,
        relaxation,
    )
    rows, ranks = (search.scores > -np.inf).nonzero()
    columns = [
        ids.take(rows),
        hashes.take(rows),
        search.neighbours[rows, ranks],
        search.scores[rows, ranks],
    ]
    return pa.record_batch(columns, ["query_id", "query_hash", "vec_id", "score"])
