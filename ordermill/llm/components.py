"""Distributed connected components for graphs whose edges don't fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from ordermill.operators.joins import lookup
from ordermill.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges of longs ``low`` and ``high``.

    Nodes that are their own root are omitted. Each iteration attaches every node to its smallest neighbour and
    contracts the resulting trees. Two iterations at least halve a component, so even long chains converge quickly.
    """
    edges = materialize(_normalize_edges(edges))
    roots = _compute_contraction(edges)
    contraction = roots
    while True:
        remaining_edges = materialize(
            _normalize_edges(
                replace_with_roots(
                    replace_with_roots(edges, contraction, "low"), contraction, "high"
                )
            )
        )
        discard(edges)
        if remaining_edges.isEmpty():
            return roots
        edges = remaining_edges
        contraction = _compute_contraction(remaining_edges)
        previous_roots = roots
        roots = materialize(
            contraction.unionByName(replace_with_roots(roots, contraction, "root"))
        )
        discard(previous_roots)


def replace_with_roots(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = lookup(df, root_lookup, column, spread_by=df.columns)
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _compute_contraction(edges: DataFrame) -> DataFrame:
    """Map each node to the root reached by following smallest neighbours, using pointer doubling."""
    roots = materialize(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    )
    while True:
        next_roots = materialize(
            replace_with_roots(
                roots.select("node", "root", col("root").alias("before")), roots, "root"
            )
        )
        discard(roots)
        roots = next_roots
        if roots.filter(col("root") != col("before")).isEmpty():
            return roots.select("node", "root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    )
    return ordered.filter(col("low") < col("high")).distinct()
