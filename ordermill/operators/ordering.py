"""Distributed running totals, row numbers and ranks for data too large for a single task.

A window over a whole table, or over one very large group, runs in a single task. These helpers range-partition the
rows into slices of roughly equal size, process each slice independently, and carry only one subtotal per slice
forward to later slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from ordermill.scratch import checkpoint

_SLICE = "_slice"
_GROUP = "_group"
_CARRY_IN = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row, partitioned by the ``within`` columns."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    within: Sequence[str]


def sum_preceding(value: Column, within: Sequence[str] = ()) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)), within
    )


def rows_before(within: Sequence[str] = ()) -> RunningAggregate:
    return sum_preceding(lit(1), within)


def max_preceding(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest, ())


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[Column | str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. ``order_by`` must be unique and begin with any ``within`` columns."""
    sliced_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id())
    )
    num_slices = sliced_df.rdd.getNumPartitions()
    # AQE coalesces small inputs into a single slice, which needs no subtotals.
    result = (
        sliced_df.repartitionById(num_slices, _SLICE) if num_slices > 1 else sliced_df
    )
    for name, spec in aggregates.items():
        slice_window = Window.partitionBy(_SLICE, *spec.within).orderBy(*order_by)
        local_agg = spec.aggregate(spec.value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        result = (
            _with_carry_in(result, sliced_df, spec)
            if num_slices > 1
            else result.withColumn(_CARRY_IN, lit(None))
        )
        result = result.withColumn(name, spec.combine(local_agg, col(_CARRY_IN))).drop(
            _CARRY_IN
        )
    return result.drop(_SLICE)


def with_rank(
    df: DataFrame, rank_col: str, score: Column, keys: Sequence[str]
) -> DataFrame:
    """Add a rank by descending ``score``, nulls last. Ties share a rank and leave gaps, as in SQL ``RANK``.

    ``keys`` must uniquely identify a row, so that a large group of tied scores can be split across slices.
    """
    counted_df = with_running_aggregates(
        df.withColumn("_score", score),
        [desc_nulls_last("_score"), *keys],
        _ahead=rows_before(),
        _tied=rows_before(within=["_score"]),
    )
    return counted_df.withColumn(rank_col, col("_ahead") - col("_tied") + 1).drop(
        "_score", "_ahead", "_tied"
    )


def _with_carry_in(
    df: DataFrame, sliced_df: DataFrame, spec: RunningAggregate
) -> DataFrame:
    """Add the aggregate of all preceding slices.

    Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
    """
    group_key = struct(lit(0), *spec.within).alias(_GROUP)
    subtotals = sliced_df.groupBy(_SLICE, group_key).agg(
        spec.aggregate(spec.value).alias(_CARRY_IN)
    )
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = subtotals.withColumn(
        _CARRY_IN, spec.aggregate(_CARRY_IN).over(preceding_window)
    )
    carry_in_df = carry_in_df.filter(col(_CARRY_IN).isNotNull())
    return (
        df.select("*", group_key)
        .join(broadcast(carry_in_df), [_SLICE, _GROUP], "left")
        .drop(_GROUP)
    )
