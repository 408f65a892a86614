"""Join helpers with size-aware broadcasting and salting for skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ordermill.scratch import discard, materialize
from ordermill.session import get_shuffle_partitions

HOT_KEY_SAMPLE = 0.01
# Target size of each salt bucket of a hot key, as a fraction of a partition.
HOT_PIECE = 0.1
# Fraction of the broadcast threshold to fill with hot-key rows. Leaves headroom, as they may be larger than average.
FREQUENT_FILL = 0.5

_PLACE = "_place"
_USES = "_uses"
_LISTED = "_listed"

JoinKeys = str | Sequence[str]


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(table) <= _broadcast_threshold(table)


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize ``table`` to get accurate size statistics, unless its estimate already allows a broadcast.

    Intended for tables that are usually far smaller than their input, such as one row per file or per day.
    """
    return table if fits_broadcast(table) else materialize(table.hint("rebalance"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_by: JoinKeys = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a lookup ``table`` with few rows per key.

    A small table is broadcast. Otherwise both sides are shuffled, and hot keys, including null, are salted across
    multiple partitions. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    The salt is derived from the input partition ID. ``spread_by`` names additional columns used to salt rows within
    an input partition. Their values must be deterministic across task retries.

    ``counted`` provides a precomputed ``row_count`` per key, with one row per key and covering at least the duplicated
    keys. Passing it avoids recomputing ``rows`` to detect hot keys.
    """
    keys = _normalize_keys(on)
    if fits_broadcast(table):
        return _join(rows, broadcast(table), keys, how, nulls_match)
    partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*_cast_keys_like(rows, keys))
    salt_counts = compute_hot_key_salts(rows, key_hash, partitions, counted)
    if not salt_counts:
        return _join(rows, table, keys, how, nulls_match)
    salted_sides = _salt_join_sides(
        rows, table, key_hash, salt_counts, partitions, _normalize_keys(spread_by)
    )
    # Hash partitioning would put some salt buckets in the same partition. Semi and anti joins accept those collisions,
    # because Spark pushes them below a repartition and would shuffle twice.
    if how in ("left", "inner"):
        salted_sides = [
            side.repartitionById(partitions, _PLACE) for side in salted_sides
        ]
    return _join(*salted_sides, [*keys, _PLACE], how, nulls_match).drop(_PLACE)


def split_lookup(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Run a left ``lookup`` for wide ``rows`` that are deterministic and cheap to rescan, such as a stored table.

    If ``table`` is too large to broadcast, its rows for the most frequent keys are broadcast and only the remaining
    keys are shuffled. A single key count identifies both the keys to broadcast and the hot keys among the rest. The
    counts affect only the join strategy, never the result.
    """
    if fits_broadcast(table) or _broadcast_threshold(table) <= 0:
        return lookup(rows, table, on)
    keys = _normalize_keys(on)
    key_counts = rows.groupBy(keys).agg(count("*").alias(_USES))
    key_usage_df = materialize(
        key_counts.join(table.withColumn(_LISTED, lit(True)), keys, "left")
    )
    hot_df, remaining_df = _split_hot_keys(
        key_usage_df,
        FREQUENT_FILL * _broadcast_threshold(table) / _estimated_bytes(table),
    )
    remaining_counts = remaining_df.groupBy(keys).agg(F.max(_USES).alias("row_count"))
    shuffled_df = lookup(
        rows if hot_df is None else anti_join(rows, hot_df, on),
        table,
        on,
        counted=remaining_counts,
    )
    discard(key_usage_df)
    return (
        shuffled_df
        if hot_df is None
        else lookup(rows, hot_df, on, "inner").unionByName(shuffled_df)
    )


def semi_join(
    rows: DataFrame, other_df: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the ``rows`` whose join key exists in ``other_df``. Either side may be skewed."""
    return lookup(
        rows, select_join_keys(other_df, on), on, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    on: JoinKeys,
    *,
    nulls_match: bool = False,
    mostly_unique: bool = False,
) -> DataFrame:
    """Return the ``rows`` with no match in ``other_df``. ``mostly_unique`` is passed to ``select_join_keys``."""
    return lookup(
        rows,
        select_join_keys(other_df, on, mostly_unique=mostly_unique),
        on,
        "left_anti",
        nulls_match=nulls_match,
    )


def select_join_keys(
    table: DataFrame, on: JoinKeys, *, mostly_unique: bool = False
) -> DataFrame:
    """Select the join keys for a semi or anti ``lookup``, deduplicating them if they are too large to broadcast.

    Deduplication barely shrinks ``mostly_unique`` keys, so they aren't materialized for a new size estimate. The join
    can then reuse the deduplication shuffle.
    """
    keys_df = table.select(on)
    if fits_broadcast(keys_df):
        return keys_df
    return (
        keys_df.distinct()
        if mostly_unique
        else materialize_if_large(keys_df.distinct())
    )


def prefilter_by_keys(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``filter_df`` ahead of a shuffle on ``key``.

    This lets historical data be scanned instead of shuffled. Returns ``rows`` unchanged if the keys can't be broadcast.
    """
    keys_df = filter_df.select(key)
    return (
        rows.join(broadcast(keys_df), key, "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def compute_hot_key_salts(
    rows: DataFrame, key_hash: Column, partitions: int, counted: DataFrame | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, most frequent key first.

    A key is hot if it would fill at least half a partition, so at most two keys per partition are collected to the
    driver. Sampling affects only row distribution, never the join result, and is skipped if ``counted`` is given.
    """
    if counted is None:
        counts = (
            rows.select(key_hash.alias("key"))
            .sample(HOT_KEY_SAMPLE, seed=0)
            .groupBy("key")
            .count()
        )
    else:
        counts = counted.select(key_hash.alias("key"), col("row_count").alias("count"))
    partition_load = col("count") * partitions / counts.agg(F.sum("count")).scalar()
    hot_keys = sorted(
        counts.filter(partition_load >= 0.5).select(partition_load, "key").collect(),
        reverse=True,
    )
    return {key: min(ceil(load / HOT_PIECE), partitions) for load, key in hot_keys}


def salt_count(key_hash: Column, pieces: dict[int, int]) -> Column:
    """Return the key's number of salt buckets from the ``compute_hot_key_salts`` mapping, defaulting to 1."""
    if not pieces:
        return lit(1)
    salt_count_by_hash = map_from_arrays(
        lit(list(pieces)).cast("array<bigint>"), lit(list(pieces.values()))
    )
    return when(key_hash.isin(list(pieces)), salt_count_by_hash[key_hash]).otherwise(1)


def _normalize_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _cast_keys_like(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Cast the key columns to their types in ``rows``, since equal numbers of different types hash differently."""
    return [col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]


def _split_hot_keys(
    key_usage_df: DataFrame, share: float
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``key_usage_df`` into the hot keys' lookup rows, up to about ``share`` of the table, and the remainder.

    Returns ``(None, key_usage_df)`` if no key exceeds the frequency cutoff or the hot rows can't be broadcast.
    """
    is_matched = isnotnull(_LISTED)
    cutoff, max_count = (
        key_usage_df.filter(is_matched)
        .agg(percentile_approx(_USES, 1 - share), F.max(_USES))
        .first()
    )
    if cutoff == max_count:
        return None, key_usage_df
    is_hot = is_matched & (col(_USES) > cutoff)
    hot_df = materialize(key_usage_df.filter(is_hot).drop(_USES, _LISTED))
    return (
        (hot_df, key_usage_df.filter(~is_hot))
        if fits_broadcast(hot_df)
        else (None, key_usage_df)
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores reductions from filters or grouping."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return rows.join(table, keys, how)
    aliases = {key: f"_same_{key}" for key in keys}
    conditions = [
        col(key) == col(alias) if key == _PLACE else equal_null(key, alias)
        for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salt_join_sides(
    rows: DataFrame,
    table: DataFrame,
    key_hash: Column,
    pieces: dict[int, int],
    partitions: int,
    spread_by: list[str],
) -> list[DataFrame]:
    """Add a target partition ID to both sides. A hot key gets consecutive IDs, each with a copy of its lookup rows."""
    num_salts = salt_count(key_hash, pieces)
    # Salt by input partition ID: unlike a row hash it separates exact duplicates, and unlike a random number it is
    # deterministic across task retries.
    salt_offset = xxhash64(*spread_by) % num_salts if spread_by else lit(0)
    salted_df = rows.withColumn(
        "_salt", pmod(spark_partition_id() + salt_offset, num_salts)
    )
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    partition_id = pmod(key_hash % partitions + col("_salt"), lit(partitions)).cast(
        "int"
    )
    return [
        side.withColumn(_PLACE, partition_id).drop("_salt")
        for side in (salted_df, replicated_df)
    ]
