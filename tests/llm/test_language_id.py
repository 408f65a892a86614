"""Tests for language identification: accuracy on held-out texts and correctness of the n-gram kernel."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.llm import language_id
from ordermill.llm.language_id import (
    Landmarks,
    identify_languages,
    filter_by_language,
    spectrum,
    train_language_model,
)
from ordermill.llm.queries import document_languages
from ordermill.llm.sampling import bounded_sample
from ordermill.sources.warehouse import read_table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES_BY_LANGUAGE,
    assert_extra_columns_kept,
    documents,
    prose,
    with_conflicting_columns,
)

LABELLED = schemas.table(text=schemas.TEXT, lang=schemas.TEXT)
TEXTS_WITHOUT_LETTERS = (None, "", " \t\r\n", "12 345!")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 5 + seed, language), language)
        for language in SYLLABLES_BY_LANGUAGE
        for seed in range(10, 40)
    ]
    return train_language_model(
        create_literal_df(
            spark, LABELLED, [*rows, (None, "lost"), ("12", "lost"), ("a", None)]
        )
    )


def test_kernel_equals_normalized_shared_ngram_count():
    texts = ["banana band", "Bandana", "кова", "a"]
    ngrams = [
        {
            f" {text.lower()} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 2)
        }
        for text in texts
    ]
    spectra = [spectrum(text.encode()) for text in texts]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[1:]] for a in ngrams
    ]
    np.testing.assert_allclose(Landmarks(spectra[1:]).kernel(spectra), expected)


def test_kernel_memory_is_bounded_for_long_text_with_large_alphabet():
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FFF, (256, 400))
    texts = ["".join(map(chr, row)).encode() for row in code_points]
    spectra = list(map(spectrum, texts))
    combined_spectrum = spectrum(b" ".join(texts))
    landmarks = Landmarks(spectra)
    tracemalloc.start()
    kernel = landmarks.kernel([combined_spectrum])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(
        kernel, [[(len(ngrams) / len(combined_spectrum)) ** 0.5 for ngrams in spectra]]
    )
    assert peak_bytes < 32 << 20


def test_spectrum_is_independent_of_chunk_size(monkeypatch):
    expected = spectrum(prose(1).encode())
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 7)
    assert list(spectrum(prose(1).encode())) == list(expected)


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        0.25 < len(held_out_correct) / len(rows) < 0.42
        and np.mean(held_out_correct) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score", "lang"),
        model,
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len({(row.text, row.lang_pred, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    for row in rows:
        assert (
            (row.lang_pred, row.score) == ("und", 0)
            if row.text in TEXTS_WITHOUT_LETTERS
            else row.lang_pred in SYLLABLES_BY_LANGUAGE
        )
        assert "vik" not in (row.text or "") or (
            row.lang_pred == "north" and 0.9 < row.score <= 1
        )
    assert_extra_columns_kept(rows)


def test_filter_uses_full_text_and_drops_unselected_languages(spark, model):
    rows = [
        (1, "1 " * 600_000 + prose(1, language="east")),
        (2, prose(2, language="south")),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    assert filter_by_language(
        docs_df, model, languages=["east", "north"]
    ).collect() == docs_df.take(1)


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    untrained_model = train_language_model(create_literal_df(spark, LABELLED))
    docs_df = documents(spark, [(1, "a"), (2, "2")])
    assert_rows_equal(
        identify_languages(docs_df, untrained_model),
        [(1, "a", "und", 0.0), (2, "2", "und", 0.0)],
    )
    assert_rows_equal(filter_by_language(docs_df, untrained_model), [(1, "a")])
    assert identify_languages(documents(spark), model).isEmpty()


def test_sample_is_bounded_per_language_and_independent_of_partitioning(spark):
    rows = (
        [(str(n), "common") for n in range(2000)]
        + [("same", "copied")] * 2000
        + [("x", "rare"), ("y", "rare")]
    )
    labelled_df = create_literal_df(spark, LABELLED, rows)
    sample = collect_sorted_rows(bounded_sample(labelled_df, 100, per="lang"))
    counts = Counter(lang for _, lang in sample)
    assert 85 <= counts["common"] <= 100 and (counts["copied"], counts["rare"]) == (
        1,
        2,
    )
    assert_rows_equal(
        bounded_sample(labelled_df.repartition(3), 100, per="lang"), sample
    )
