"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence. Uses no Python UDFs.

A unique line can't be part of a duplicate run, so it ends a sequence and is excluded from the suffix array. Texts are
scanned twice and shuffled at most once; all other steps shuffle only a few numbers per line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from ordermill.llm.columns import document_key, unique_column_name
from ordermill.llm.steps import written_steps
from ordermill.llm.suffix_array import suffix_array
from ordermill.operators.joins import lookup
from ordermill.scratch import checkpoint, materialize

_BLANKS = " \t\r\f\v"


def drop_duplicate_runs(
    docs: DataFrame, min_lines: int = 1, long_line_chars: int = 100
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add ``removed_lines`` and ``removed_runs`` to each row.

    By default, any line that occurs earlier in the corpus is removed, regardless of length. Lines are ordered by
    document id and then line number, and the first occurrence is always kept. Comparison ignores leading and trailing
    whitespace. Blank lines are neither compared nor counted, and are removed only when they fall inside a run.

    Set ``min_lines`` above 1 to keep short duplicates: a line is then removed only if it is in a run of that many lines
    that occurs earlier, or if it occurs earlier itself and has at least ``long_line_chars`` characters.

    ``removed_runs`` lists the maximal runs with their zero-based ``first_line`` and ``last_line``, and the
    ``source_doc_id`` of the first document containing the run's longest match.

    Null text stays null, and text with all lines removed becomes empty. Null ids sort first, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    key_col, runs_col, lines_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "runs", "lines")
    )
    with written_steps(docs.sparkSession):
        duplicate_lines = materialize(
            _find_duplicate_lines(materialize(_numbered_lines(docs)))
        )
        matches = suffix_array(
            duplicate_lines.select("place", "symbol", "end"), exact_depth=min_lines
        )
        duplicate_runs = _merge_matches_into_runs(
            duplicate_lines.join(matches, "place"), min_lines, long_line_chars
        )
        sources = duplicate_lines.select(
            col("place").alias("source"), col("key.doc_id").alias("source_doc_id")
        )
        run_struct = struct("first_line", "last_line", "lines", "source_doc_id")
        grouped_runs = lookup(materialize(duplicate_runs), sources, "source").groupBy(
            col("key").alias(key_col)
        )
        runs_by_doc = checkpoint(
            grouped_runs.agg(sort_array(collect_list(run_struct)).alias(runs_col))
        )

    has_runs = col(runs_col).isNotNull()
    removed_runs = coalesce(runs_col, array())
    # Only duplicate rows share this join key. AQE handles that skew, which avoids an extra scan for sampling.
    return (
        docs.withColumn(key_col, document_key())
        .join(runs_by_doc, key_col, "left")
        .withColumn(lines_col, when(has_runs, split("text", "\n")))
        .withColumn(
            "text",
            when(has_runs, _remove_runs(col(lines_col), col(runs_col))).otherwise(
                col("text")
            ),
        )
        .withColumn(
            "removed_lines",
            aggregate(
                removed_runs, lit(0).cast("long"), lambda acc, run: acc + run.lines
            ),
        )
        .withColumn("removed_runs", removed_runs)
        .drop(key_col, runs_col, lines_col)
    )


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines with a position (``place``), increasing globally and consecutive within a document."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"),
            length(line).alias("chars"),
            unhex(md5(line)).alias("digest"),
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_BLANKS)))
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line.chars > 0)
    unique_docs = docs.select(
        document_key().alias("key"), lines.alias("lines")
    ).dropDuplicates(["key"])
    sorted_lines = (
        unique_docs.repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key", posexplode("lines"))
    )
    indexed_lines = sorted_lines.withColumn("place", monotonically_increasing_id())
    return indexed_lines.select(
        "key", "col.*", "place", (col("place") - col("pos")).alias("document")
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return non-unique lines with their first position as ``symbol`` and the exclusive ``end`` of their sequence."""
    line_stats = lines.groupBy("digest").agg(
        F.min("place").alias("symbol"), count("*").alias("copies")
    )
    duplicate_lines = lookup(
        lines, line_stats.filter(col("copies") > 1), "digest", "inner"
    )
    gaps_before = col("place") - row_number().over(
        Window.partitionBy("document").orderBy("place")
    )
    end = F.max("place").over(Window.partitionBy("document", "gaps_before")) + 1
    return duplicate_lines.withColumn("gaps_before", gaps_before).select(
        "key", "line", "chars", "place", "symbol", end.alias("end")
    )


def _merge_matches_into_runs(
    lines: DataFrame, min_lines: int, long_line_chars: int
) -> DataFrame:
    """Merge overlapping or adjacent matches that meet either length threshold into runs."""
    window = Window.partitionBy("end").orderBy("place")
    match_len = col("match")
    span = when(match_len >= min_lines, match_len).when(
        (match_len > 0) & (col("chars") >= long_line_chars), 1
    )
    matched_lines = lines.withColumn(
        "reach", F.max(col("place") + span).over(window)
    ).filter("reach > place")
    with_run_ids = matched_lines.withColumn(
        "run", col("place") - row_number().over(window)
    )
    return with_run_ids.groupBy("end", "run", "key").agg(
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        count("*").alias("lines"),
        F.min(struct(-match_len, "source"))["source"].alias("source"),
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
    ends = array_append(runs.first_line, size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
