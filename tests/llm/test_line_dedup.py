"""Tests that the suffix array matches a direct sort and line deduplication matches a brute-force reference."""

import random
from collections import Counter

import pytest

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.llm.line_dedup import drop_duplicate_runs
from ordermill.llm.queries import deduplicated_lines
from ordermill.llm.suffix_array import suffix_array
from tests.compare import assert_rows_equal, run_sql
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_kept,
    documents,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_lines, long_line_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        numbered_lines = [
            (line_no, line.strip(" \t\r\f\v"))
            for line_no, line in enumerate(text.split("\n"))
        ]
        line_nos, lines = zip(
            *[(line_no, line) for line_no, line in numbered_lines if line], (None, None)
        )
        duplicates = set()
        for i, line in enumerate(lines[:-1]):
            for length in {min_lines, 1 if len(line) >= long_line_chars else min_lines}:
                if (run := lines[i : i + length]) in seen and None not in run:
                    duplicates.update(range(i, i + length))
                seen.add(run)
        removed = {
            n
            for i in duplicates
            for n in range(line_nos[i], line_nos[i + (i + 1 in duplicates)] + 1)
        }
        yield doc_id, "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        ), len(duplicates)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_suffix_array_ranks_and_matches_agree_with_brute_force(spark):
    rng = random.Random(3)
    sequences = [
        rng.choices([7, 7, -1, 40], k=rng.randint(1, 12)) for _ in range(40)
    ] + [[7] * 12] * 2
    suffixes = {
        20 * n + i: seq[i:] for n, seq in enumerate(sequences) for i in range(len(seq))
    }
    schema = schemas.table(**dict.fromkeys(("place", "symbol", "end"), schemas.BIGINT))
    symbols_df = create_literal_df(
        spark,
        schema,
        [(pos, suffix[0], pos + len(suffix)) for pos, suffix in suffixes.items()],
    )
    rows = suffix_array(symbols_df, exact_depth=3).collect()
    assert sorted(row.place for row in rows) == list(suffixes)
    for position, rank, match_len, source in rows:
        suffix, earlier_positions = suffixes[position], [
            pos for pos in suffixes if pos < position
        ]
        assert rank == sum(other < suffix for other in suffixes.values())
        assert (match_len > 0) == any(
            suffixes[pos][0] == suffix[0] for pos in earlier_positions
        )
        assert not match_len or (
            source < position and suffixes[source][:match_len] == suffix[:match_len]
        )
        assert (match_len >= 3) == (
            len(suffix) >= 3
            and any(suffixes[pos][:3] == suffix[:3] for pos in earlier_positions)
        )


def test_sample_documents_match_brute_force_without_python_udfs(
    spark, sample_dir, capsys
):
    deduped_df = deduplicated_lines(spark, sample_dir)
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows = [
        tuple(row.values())
        for row in run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pylist()
    ]
    assert_rows_equal(
        deduped_df.drop("removed_runs"), brute_force_line_dedup(rows, 1, 100)
    )


def test_keeps_only_first_occurrence_of_short_line(spark, tmp_path):
    # The pages and their footer are synthetic test data.
    pages = [(n, f"page {n}\nAll rights reserved.") for n in range(30)]
    documents(spark, [*pages, (30, "page 7")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = deduplicated_lines(spark, str(tmp_path)).collect()
    actual = sorted(
        (row.doc_id, row.text, row.removed_lines, *map(tuple, row.removed_runs))
        for row in rows
    )
    later_pages = [(n, f"page {n}", 1, (1, 1, 1, 0)) for n in range(1, 30)]
    assert actual == [(*pages[0], 0), *later_pages, (30, "", 1, (0, 0, 1, 7))]


def test_overlapping_runs_of_low_cardinality_lines_match_brute_force(spark):
    rng = random.Random(4)
    lines = ["a", "a", " a\r", "b", "c", "", " ", "a longer line"]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 7))))
        for n in range(200)
    ]
    deduped_df = drop_duplicate_runs(
        documents(spark, rows), min_lines=3, long_line_chars=10
    )
    simulate_executor_loss(spark)
    assert_rows_equal(
        deduped_df.drop("removed_runs"), brute_force_line_dedup(rows, 3, 10)
    )


@pytest.mark.parametrize(
    ("options", "swapped"),
    [({}, ("", [(0, 1, 2, None)])), ({"min_lines": 2}, ("b\na\n", []))],
)
def test_edge_case_rows(spark, options, swapped):
    cases = [
        ((None, "a\nb"), "a\nb", []),
        ((1, "x\na\n\nb\nc"), "x\nc", [(1, 3, 2, None)]),
        ((1, "x\na\n\nb\nc"), "x\nc", [(1, 3, 2, None)]),
        ((2, "x\na\nb\nc"), "", [(0, 3, 4, 1)]),
        ((3, "b\na\n"), *swapped),
        ((4, None), None, []),
        ((None, None), None, []),
        ((5, ""), "", []),
        ((6, f"{LONG_TEXT}\n{LONG_TEXT}\nend"), f"{LONG_TEXT}\nend", [(1, 1, 1, 6)]),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row for row, _, _ in cases]), "removed_lines", "lines"
    )
    rows = drop_duplicate_runs(docs, **options).collect()
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.removed_runs)) for row in rows
    )
    assert actual == Counter((row[0], text, *runs) for row, text, runs in cases)
    assert_extra_columns_kept(rows)


def test_empty_input(spark):
    assert drop_duplicate_runs(documents(spark)).isEmpty()
