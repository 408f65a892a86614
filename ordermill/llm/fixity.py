"""Fixity checks that compare two replicas of a WARC archive using Merkle trees.

Each file has one tree, with its records as leaves. A parent node hashes, in order, the records that start in one offset
range; higher levels cover wider ranges, and the root also includes the stored file size. Each site can build the trees
for its own replica. The audit compares the roots and descends only into nodes that differ.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    equal_null,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from ordermill.llm.warc import list_records
from ordermill.operators.joins import lookup
from ordermill.scratch import materialize

# Right shift from offset to node id at each level: records, 256 kB ranges, 128 MB ranges and the whole file.
LEVEL_BITS = (0, 18, 27, 63)
ROOT_LEVEL = len(LEVEL_BITS) - 1

_NODE_KEY = ["file", "node"]


def build_merkle_trees(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a Merkle tree per archive file, as rows of ``file``, ``level``, ``node``, ``digest`` and total ``length``.

    Leaves also have ``record_id`` and ``target_uri``. The result can be saved to audit the same archive later.
    """
    levels = [
        list_records(spark, archive_dir)
        .withColumnRenamed("offset", "node")
        .withColumn("level", lit(0))
    ]
    for level in range(1, ROOT_LEVEL + 1):
        children = sort_array(collect_list(struct("node", "digest")))
        child_digests = transform(
            children, lambda child: concat_ws(":", child.node, F.hex(child.digest))
        )
        file_size = col("stored_bytes") if level == ROOT_LEVEL else lit(None)
        by_parent = levels[-1].groupBy(
            "file", "stored_bytes", _parent_node_id(level - 1).alias("parent")
        )
        parents = by_parent.agg(
            unhex(
                sha2(concat_ws(" ", lit(level), file_size, child_digests), 256)
            ).alias("digest"),
            F.sum("length").alias("length"),
        )
        levels.append(
            parents.withColumnRenamed("parent", "node").withColumn("level", lit(level))
        )
    nodes = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels
    )
    return materialize(nodes.drop("stored_bytes"))


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two outputs of ``build_merkle_trees``, returning one row per file and one per mismatched record.

    The columns are ``file``, ``offset`` (null for file-level rows), ``length``, ``record_id``, ``target_uri`` and
    ``status``. Values come from the primary whenever it has the file or record. A file is ``intact``, ``damaged``,
    ``missing`` from the replica or ``unexpected`` in it. Only damaged files have record-level rows:

    - ``altered``: the replica has different bytes for the same record id or, failing that, at the same offset.
    - ``moved``: the replica has the same bytes at another offset in the file, e.g. after lost or inserted bytes.
    - ``missing`` and ``unexpected``: the record has no match on the other side.

    Files with no readable bytes are treated as absent, and two empty archives give an empty result.
    """
    roots = materialize(
        _join_replicas(
            *(tree.filter(col("level") == ROOT_LEVEL) for tree in (primary, replica))
        )
    )
    mismatched = roots.filter(col("ours.digest") != col("theirs.digest"))
    for level in reversed(range(ROOT_LEVEL)):
        children = _join_replicas(
            *(_select_children(tree, level, mismatched) for tree in (primary, replica))
        )
        mismatched = materialize(
            children.filter(~equal_null("ours.digest", "theirs.digest"))
        )

    status = (
        when(col("theirs").isNull(), "missing")
        .when(col("ours").isNull(), "unexpected")
        .when(col("ours.digest") == col("theirs.digest"), "intact")
        .otherwise("damaged")
    )
    files = roots.select(
        "file",
        coalesce("ours.length", "theirs.length").alias("length"),
        status.alias("status"),
    )
    return _findings(mismatched).unionByName(files, allowMissingColumns=True)


def _parent_node_id(level: int) -> Column:
    return shiftright("node", LEVEL_BITS[level + 1] - LEVEL_BITS[level])


def _select_children(tree: DataFrame, level: int, parents: DataFrame) -> DataFrame:
    """Select the children of ``parents``. Bounded fan-out prevents join skew; Spark broadcasts ``parents`` if small."""
    nodes = tree.filter(col("level") == level).withColumn(
        "parent", _parent_node_id(level)
    )
    return nodes.join(
        parents.select("file", col("node").alias("parent")),
        ["file", "parent"],
        "left_semi",
    )


def _join_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    payload = struct("digest", "length", "record_id", "target_uri")
    primary = primary.select(*_NODE_KEY, payload.alias("ours"))
    replica = replica.select(*_NODE_KEY, payload.alias("theirs"))
    return primary.join(replica, _NODE_KEY, "full")


def _findings(leaves: DataFrame) -> DataFrame:
    """Classify each mismatched record by looking it up on the other side by digest, record id and offset."""
    primary_records, replica_records = (
        leaves.filter(col(side).isNotNull()).select(
            "file", col("node").alias("offset"), f"{side}.*", is_primary
        )
        for side, is_primary in (
            ("ours", lit(True).alias("is_ours")),
            ("theirs", lit(False).alias("is_ours")),
        )
    )
    records = materialize(
        _with_match_flag(primary_records.unionByName(replica_records), "digest")
    )
    moved = records.filter(col("is_ours") & col("same_digest")).withColumn(
        "status", lit("moved")
    )
    changed = _with_match_flag(
        _with_match_flag(records.filter(~col("same_digest")), "record_id"), "offset"
    )
    has_match = col("same_record_id") | col("same_offset")
    status = (
        when(has_match, "altered")
        .when(col("is_ours"), "missing")
        .otherwise("unexpected")
    )
    changed = changed.filter(col("is_ours") | ~has_match).withColumn("status", status)
    columns = ["file", "offset", "length", "record_id", "target_uri", "status"]
    return changed.select(columns).unionByName(moved.select(columns))


def _with_match_flag(records: DataFrame, column: str) -> DataFrame:
    """Add ``same_<column>``: whether the record's value occurs in that file in both replicas. False for nulls."""
    flag_name = f"same_{column}"
    match_flags = records.groupBy("file", column).agg(
        (F.min("is_ours") != F.max("is_ours")).alias(flag_name)
    )
    return lookup(records, match_flags, ["file", column]).fillna({flag_name: False})
