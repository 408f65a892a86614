"""Tests that each corpus pipeline stage is applied, preserves clean documents and handles edge-case rows."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.literals import create_literal_df
from ordermill.llm.byte_bpe import tokenizer_path
from ordermill.llm.queries import PACKING_TOKENIZER
from ordermill.scratch import materialize
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    make_low_quality_text,
    prose,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumn(
        "lang", when(col("doc_id") % 7 != 0, "north")
    )
    with_conflicting_columns(docs, "score", "group_size").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(spark, LABELS, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [(n, prose(n, 200)) for n in range(100, 160)]
    low_quality = [(n, make_low_quality_text(n)) for n in range(200, 230)]
    duplicates = [
        (300, prose(100, 200)),
        (301, prose(101, 195)),
        (302, "Ja " + prose(101, 200)),
    ]
    rows = EDGE_CASE_ROWS + clean + low_quality + duplicates
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n < 200)) for n, _ in clean[10:] + low_quality[10:]],
    )
    dropped_ids_by_stage = {
        "language_id": [None, 3, 4, 5, 6],
        "quality_classifier": range(200, 230),
        "exact_dedup": [1, 1, None, 100],
        "jaccard_join": [8, 2**63 - 1, 301, 302],
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids = Counter(doc_id for doc_id, _ in rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        output_rows = docs.collect()
        expected_ids -= Counter(dropped_ids_by_stage[name])
        assert (
            docs.dtypes == expected_dtypes
            and Counter(row.doc_id for row in output_rows) == expected_ids
        ), name
        assert_extra_columns_kept(output_rows)

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("piece").collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for row in output_rows:
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == row.doc_id), "<u4"
        )
        assert (
            tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False) == row.text
        )


def test_cli_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--data",
            write_corpus(spark, tmp_path, [], []),
            "--output",
            f"{tmp_path}/packed",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/packed").isEmpty()
