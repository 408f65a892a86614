"""Build a generalized suffix array of integer sequences by prefix doubling, using only DataFrame operations.

After the iteration for depth h, suffixes with the same first h symbols form a longest-common-prefix (LCP) interval, and
``rank`` is the start of that interval. Sorting an interval by the rank h positions ahead splits it into the intervals
of depth 2h. Each iteration pre-aggregates suffix counts per new interval before sorting or shuffling, so even an
interval with a third of all suffixes causes no skew. A sequence drops out once all its suffixes have their final rank.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, least, lit, when

from ordermill.operators.joins import lookup
from ordermill.operators.ordering import sum_preceding, with_running_aggregates
from ordermill.scratch import materialize


def suffix_array(symbols: DataFrame, exact_depth: int = 1) -> DataFrame:
    """Return the ``rank`` of the suffix starting at each ``place`` and its ``match`` length with an earlier ``source``.

    ``symbols`` has the long columns ``place``, ``symbol`` and ``end``. Positions (``place``) within a sequence are
    consecutive, and ``end`` is exclusive. ``rank`` is the number of smaller suffixes, so equal suffixes share a rank.

    ``match`` is the common prefix length of the deepest interval that also contains an earlier suffix, or 0 if there
    is none. ``source`` is the earliest position in that interval. ``exact_depth`` is always one of the depths, so
    ``match >= exact_depth`` if and only if the suffix shares a prefix of that length with an earlier suffix.
    """
    active = symbols.select(
        "place",
        "end",
        lit(0).cast("long").alias("rank"),
        lit(symbols.count()).cast("long").alias("peers"),
        lit(0).cast("long").alias("match"),
        lit(None).cast("long").alias("source"),
        col("symbol").alias("following"),
    )
    resolved_dfs, depth = [], 1
    while True:
        next_depth = min(2 * depth, exact_depth) if depth < exact_depth else 2 * depth
        suffixes = materialize(
            _with_next_rank(_split_intervals(active, depth), depth, next_depth)
        )
        resolved_dfs.append(
            suffixes.filter(~col("is_active")).select(
                "place", "rank", "match", "source"
            )
        )
        active = suffixes.filter("is_active").drop("is_active")
        depth = next_depth
        if active.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)


def _split_intervals(suffixes: DataFrame, depth: int) -> DataFrame:
    """Split each interval by ``following``. Ranks are assigned from its upper end, as exhausted suffixes sort first."""
    has_following = col("following").isNotNull()
    subintervals = suffixes.filter(has_following).groupBy("rank", "following")
    subintervals = subintervals.agg(
        count("*").alias("members"), F.min("place").alias("earliest")
    )
    subintervals = with_running_aggregates(
        subintervals,
        ["rank", desc("following")],
        above=sum_preceding(col("members"), within=["rank"]),
    )
    has_earlier_match = col("earliest") < col("place")
    refined = lookup(
        suffixes.filter(has_following), subintervals, ["rank", "following"]
    ).select(
        "place",
        "end",
        (col("rank") + col("peers") - col("above") - col("members")).alias("rank"),
        col("members").alias("peers"),
        when(has_earlier_match, least(lit(depth), col("end") - col("place")))
        .otherwise(col("match"))
        .alias("match"),
        when(has_earlier_match, col("earliest"))
        .otherwise(col("source"))
        .alias("source"),
    )
    return refined.unionByName(suffixes.filter(~has_following).drop("following"))


def _with_next_rank(suffixes: DataFrame, depth: int, next_depth: int) -> DataFrame:
    """Add the next sort key to suffixes that are still tied and not exhausted, and flag their sequences as active."""
    sequence_window = Window.partitionBy("end").orderBy("place")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unresolved = (col("peers") > 1) & (col("end") - col("place") > depth)
    with_following = suffixes.withColumn(
        "following",
        when(is_unresolved, lead("rank", next_depth - depth).over(sequence_window)),
    )
    return with_following.withColumn(
        "is_active", F.max(is_unresolved).over(unbounded_window)
    )
