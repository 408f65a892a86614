"""Near-duplicate detection using an exact Jaccard self-join of word shingles over size-banded tiles.

1. Identical sets are deduplicated, and sets with too little overlap with the rest of the corpus are pruned (see
   ``shingles``).
2. Sets are banded by the bit length of their size. Each set goes to its own band and to any higher band that could
   contain a match. Within a band, sets that share a prefix shingle are assigned to the cell of their hub, the one with
   the highest typicality. Every matching pair thus shares a cell, but only a few, however many shingles it shares.
3. Each cell is split into slices of bounded size. A slice plus the hub forms a tile (see ``jaccard_tiles``).
4. In cells with multiple slices, a second pass tiles the sets outside the main component against all sets small enough
   to match them. A very large group of near duplicates therefore costs about one comparison per member, without
   missing any match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from ordermill.llm.columns import document_key, quoted_col, unique_column_name
from ordermill.llm.components import connected_components, replace_with_roots
from ordermill.llm.jaccard_tiles import TILE_KEY, link_tiles
from ordermill.llm.shingles import BLOCK_BYTES, Similarity, shingle_profiles
from ordermill.llm.steps import written_steps
from ordermill.operators.joins import lookup
from ordermill.scratch import checkpoint, materialize

SLICE_SHINGLES = 1 << 17

# Fixed weight added to each set's shingle count, which limits the number of tiny sets per slice.
_SET_OVERHEAD = 256
_CELL = ["hub", "band"]
_MEMBER = ["set_id", "n_shingles", "largest_partner"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = BLOCK_BYTES,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first`` flag.

    Text is split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the row's connected component of near duplicates, including its own.
    ``is_first`` marks the component's representative.

    Null or blank texts have no shingles and match nothing. Texts are never truncated. Matching depends only on the
    text: a shared id doesn't connect rows, duplicate rows are preserved, and a null id is a component's smallest only
    if it has no other id. Other columns are ignored, and empty input gives empty output. ``block_bytes`` and
    ``slice_shingles`` bound per-task memory and don't affect the result.
    """
    with written_steps(docs.sparkSession):
        profiles = materialize(shingle_profiles(docs, similarity, block_bytes))
        sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
        is_candidate = col("fingerprint").isNotNull()
        set_aggs = [
            any_value(name).alias(name)
            for name in ("n_shingles", "shared", "prefix", "typicality")
        ]
        sets = (
            profiles.filter(is_candidate)
            .groupBy("fingerprint")
            .agg(F.min(sort_key).alias("first"), *set_aggs)
        )
        max_match_size = similarity.largest_partner(
            col("n_shingles"), floor(length("shared") / 8)
        )
        sets = materialize(
            sets.withColumns(
                {
                    "set_id": monotonically_increasing_id(),
                    "largest_partner": max_match_size,
                }
            )
        )

        labelled = sets.select("fingerprint", "first", col("set_id").alias("label"))
        for roots in _compute_root_mappings(sets, similarity, slice_shingles):
            labelled = materialize(replace_with_roots(labelled, roots, "label"))
        first_by_label = labelled.groupBy("label").agg(F.min("first").alias("first"))
        representatives = lookup(
            labelled.drop("first"), first_by_label, "label", spread_by="fingerprint"
        ).drop("label")
        clustered = lookup(
            profiles.filter(is_candidate),
            representatives,
            "fingerprint",
            spread_by="doc_id",
        )
        return checkpoint(
            clustered.unionByName(
                profiles.filter(~is_candidate).withColumn("first", sort_key)
            ).select(
                "doc_id",
                "text_hash",
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                (col("first") == sort_key).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the ``near_duplicate_groups``: the one with the smallest id."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "number")
    representatives = near_duplicate_groups(docs, similarity).filter("is_first")
    non_text_cols = [
        quoted_col(name) for name in docs.columns if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        isnull("text"), to_json(struct(*non_text_cols))
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(
            representatives.select(
                struct("doc_id", "text_hash").alias(key_col)
            ).distinct(),
            key_col,
        )
        .drop(key_col, row_number_col)
    )


def _compute_root_mappings(
    sets: DataFrame, similarity: Similarity, slice_shingles: int
) -> list[DataFrame]:
    """Return root mappings that, applied in order, map every ``set_id`` to its component label."""

    def compute_roots(tile_members: DataFrame) -> DataFrame:
        with_shingles = lookup(
            tile_members,
            sets.select("set_id", "shared", "typicality"),
            "set_id",
            spread_by=TILE_KEY,
        )
        return connected_components(link_tiles(with_shingles, similarity))

    members = _assign_slices(_cell_members(sets), "column", slice_shingles).withColumn(
        "label", col("set_id")
    )
    tile_columns = when(
        col("set_id") == col("hub"), _slice_indices("columns")
    ).otherwise(array("column"))
    with_hubs = members.withColumn("column", explode(tile_columns))
    roots = compute_roots(with_hubs.withColumns({"row": lit(0), "is_probe": lit(True)}))

    multi_slice_members = members.filter(col("columns") > 1)
    if multi_slice_members.isEmpty():
        return [roots]
    multi_slice_members = materialize(
        replace_with_roots(
            multi_slice_members.drop("column", "columns"), roots, "label"
        )
    )
    disconnected = _exclude_main_component(multi_slice_members)
    return (
        [roots]
        if disconnected.isEmpty()
        else [
            roots,
            compute_roots(
                _stray_seats(disconnected, multi_slice_members, slice_shingles)
            ),
        ]
    )


def _cell_members(sets: DataFrame) -> DataFrame:
    size = col("n_shingles")
    bands = sequence(
        length(F.bin(size)), length(F.bin(greatest(size, "largest_partner")))
    )
    banded = sets.select(*_MEMBER, "typicality", "prefix", explode(bands).alias("band"))
    postings = banded.withColumn("shingle", explode("prefix")).drop("prefix")
    shingle_stats = postings.groupBy("shingle", "band").agg(
        count("*").alias("sets"),
        F.min(size).alias("smallest"),
        F.max(struct("typicality", "set_id"))["set_id"].alias("hub"),
    )
    members = lookup(
        postings,
        shingle_stats.filter(col("sets") > 1),
        ["shingle", "band"],
        "inner",
        spread_by="set_id",
    )
    return materialize(
        members.filter("largest_partner >= smallest")
        .select(*_CELL, *_MEMBER)
        .distinct()
    )


def _stray_seats(
    strays: DataFrame, members: DataFrame, slice_shingles: int
) -> DataFrame:
    """Build a grid of tiles per cell for ``strays``, the sets outside the cell's main component.

    Each grid row holds a slice of those sets, and each grid column a slice of their candidate matches.
    """
    strays = _assign_slices(strays, "row", slice_shingles)
    size_limits = strays.groupBy(*_CELL, "rows").agg(
        F.max("largest_partner").alias("largest_wanted")
    )
    candidates = (
        _join_cells(members, size_limits)
        .filter("n_shingles <= largest_wanted")
        .drop("largest_wanted")
    )
    candidates = _assign_slices(candidates, "column", slice_shingles)
    strays = _join_cells(strays, candidates.select(*_CELL, "columns").distinct())
    probes = strays.withColumn("column", explode(_slice_indices("columns"))).withColumn(
        "is_probe", lit(True)
    )
    return probes.unionByName(
        candidates.withColumn("row", explode(_slice_indices("rows"))).withColumn(
            "is_probe", lit(False)
        )
    )


def _assign_slices(members: DataFrame, axis: str, slice_shingles: int) -> DataFrame:
    """Add each member's slice index as column ``<axis>`` and its cell's slice count as ``<axis>s``."""
    slice_counts = members.groupBy(_CELL).agg(
        least(ceil(_total_weight() / slice_shingles), count("*"))
    )
    with_counts = _join_cells(members, slice_counts.toDF(*_CELL, f"{axis}s"))
    return materialize(
        with_counts.withColumn(axis, pmod(xxhash64("set_id"), col(f"{axis}s")))
    )


def _exclude_main_component(members: DataFrame) -> DataFrame:
    weights = members.groupBy(*_CELL, "label").agg(_total_weight().alias("weight"))
    main_labels = weights.groupBy(_CELL).agg(
        F.max(struct("weight", "label"))["label"].alias("main")
    )
    return materialize(
        _join_cells(members, main_labels)
        .filter(col("label") != col("main"))
        .drop("main")
    )


def _join_cells(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join ``members`` to ``cells`` on the cell key."""
    return lookup(members, cells, _CELL, "inner", spread_by="set_id")


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + _SET_OVERHEAD)


def _slice_indices(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)
