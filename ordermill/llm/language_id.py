"""Language identification with a string kernel.

The kernel is the blended presence spectrum: the number of character n-grams of length 1 to ``MAX_GRAM`` that two texts
share, normalized so that a text's self-similarity is 1. A one-vs-rest ridge regression per language is solved in the
span of a small set of landmark texts (the Nystroem method):

    (K' K + ridge * L) a = K' y

K is the kernel matrix between examples and landmarks, and L the one between landmarks. Executors accumulate K' K and
K' y, so only landmarks-by-landmarks matrices are collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when

from ordermill.llm.arrays import chunk_by_weight, iter_rows, sorted_distinct
from ordermill.llm.columns import text_bytes, unique_column_name
from ordermill.llm.sampling import bounded_sample
from ordermill.scratch import materialize, short_lived_intermediates

UNDETERMINED = "und"
MAX_GRAM = 4
GRAM_BITS = 20
# Each training task returns one landmarks-by-landmarks matrix to the driver.
TRAINING_TASKS = 16

_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 20
_GRAMS_PER_PRODUCT = 1 << 16
_GRAMS_UNPACKED = 1 << 11
_TEXTS_PER_PRODUCT = 128


@dataclass(frozen=True)
class LanguageModel:
    """The fitted regressions in primal form: one row of ``weights`` for each hashed n-gram in ``grams``.

    A text's kernel with the landmarks is the product of its presence vector and theirs. Premultiplying the landmark
    vectors by the coefficients gives the same outputs from a product with only one column per language.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray


@short_lived_intermediates()
def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 3000,
    landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a sample of ``examples_per_language`` distinct texts per language.

    Landmarks are drawn from that sample, evenly across languages. Rows with a null language or no letters are
    excluded, and duplicate rows count once. If no rows remain, the model has no languages.
    """
    valid_rows = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", text_bytes().alias("text")
    )
    examples = materialize(
        bounded_sample(valid_rows, examples_per_language, per="lang")
    )
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0), np.float32))

    landmark_examples = bounded_sample(
        examples, max(landmarks // len(languages), 1), per="lang"
    )
    spectra = _compute_spectra(landmark_examples)
    basis = Landmarks(spectra)
    shape = len(spectra), len(spectra) + len(languages)

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        rows = ((lang, spectrum(text)) for lang, text in iter_rows(batches))
        for chunk in chunk_by_weight(rows, lambda row: _estimate_batch_cost(row[1]), 1):
            labels, chunk_spectra = zip(*chunk)
            kernel = basis.kernel(chunk_spectra)
            total += kernel.T @ np.hstack([kernel, np.equal.outer(labels, languages)])
        yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = (
        examples.coalesce(TRAINING_TASKS)
        .mapInArrow(sum_normal_equations, "sums binary")
        .collect()
    )
    gram_matrix, targets = np.hsplit(
        sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums),
        [len(spectra)],
    )
    landmark_kernel = np.vstack(
        [
            basis.kernel(batch)
            for batch in chunk_by_weight(spectra, _estimate_batch_cost, 1)
        ]
    )
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * landmark_kernel, targets, rcond=1e-10
    )[0]
    return LanguageModel(
        tuple(languages), basis.grams, basis.gram_weights(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of the positive regression outputs.

    Predictions depend only on the full text, so identical texts get identical results. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language that sorts
    first; a text that shares no n-grams with any landmark gets that language with score 0. Empty input gives empty
    output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gram_index = _build_gram_index(model.grams)
        labels = pa.array(model.languages)
        for texts in batches:
            outputs = [np.empty((0, len(labels)))]
            for batch in chunk_by_weight(
                (spectrum(text.as_py()) for text in texts), _estimate_batch_cost, 1
            ):
                presence, rows, scales = _build_presence_matrix(
                    batch, gram_index, np.float64
                )
                outputs.append(presence @ model.weights[rows] * scales[:, None])
            outputs = np.vstack(outputs)
            positive_outputs = outputs.clip(min=0)
            scores = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
                min=1e-12
            )
            yield pa.StructArray.from_arrays(
                [labels.take(outputs.argmax(axis=1)), scores.round(9)],
                ["lang", "score"],
            )

    pred_col = unique_column_name(docs, "found")
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    scored = docs.withColumn(
        pred_col, when(_has_letter(), predict(text_bytes())).otherwise(undetermined)
    )
    return scored.withColumns(
        {"lang_pred": col(pred_col)["lang"], "score": col(pred_col)["score"]}
    ).drop(pred_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep the rows, unchanged, that are predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored = identify_languages(docs.select("text", struct("*").alias("row")), model)
    allowed_languages = list(model.languages if languages is None else languages)
    return scored.filter(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    ).select("row.*")


def spectrum(text: bytes) -> np.ndarray:
    """Return the sorted distinct n-gram hashes of a text, lowercased and padded with a space on each side."""
    chars = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    distinct_hashes = []
    for start in range(0, len(chars), _CHARS_AT_ONCE):
        window = chars[start : start + _CHARS_AT_ONCE + MAX_GRAM - 1]
        hashes = [window * _MULTIPLIER]
        for shift in range(1, MAX_GRAM):
            hashes.append((hashes[-1][:-1] + window[shift:]) * _MULTIPLIER)
        distinct_hashes = [
            sorted_distinct(
                np.concatenate(
                    [*distinct_hashes, *(gram >> (32 - GRAM_BITS) for gram in hashes)]
                )
            )
        ]
    return distinct_hashes[0]


class Landmarks:
    """The landmark texts as a bit matrix of n-grams by landmarks, with at most 2 ** GRAM_BITS rows."""

    def __init__(self, spectra: list[np.ndarray]):
        self.grams = sorted_distinct(np.concatenate(spectra))
        self.scales = _scales(spectra)
        self._row_of = _build_gram_index(self.grams)
        self._bits = np.zeros((len(self.grams), (len(spectra) + 7) // 8), np.uint8)
        for column, grams in enumerate(spectra):
            self._bits[self._row_of[grams], column // 8] |= 0x80 >> column % 8

    def kernel(self, spectra: list[np.ndarray]) -> np.ndarray:
        presence, rows, scales = _build_presence_matrix(
            spectra, self._row_of, np.float32
        )
        shared_counts = np.zeros((len(spectra), len(self.scales)), np.float32)
        for start in range(0, len(rows), _GRAMS_UNPACKED):
            chunk = slice(start, start + _GRAMS_UNPACKED)
            landmark_presence = np.unpackbits(
                self._bits[rows[chunk]], axis=1, count=len(self.scales)
            )
            shared_counts += presence[:, chunk] @ landmark_presence.astype(np.float32)
        return shared_counts * np.outer(scales, self.scales)

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for column, row in enumerate(coefficients * self.scales[:, None]):
            weights[self._bits[:, column // 8] & (0x80 >> column % 8) > 0] += row
        return weights.astype(np.float32)


def _compute_spectra(texts: DataFrame) -> list[np.ndarray]:
    """Collect the spectra of a few texts in deterministic order. Unlike the raw texts, spectra are bounded in size."""

    @arrow_udf("binary")
    def encode_spectra(batch: pa.Array) -> pa.Array:
        return pa.array(
            [spectrum(text.as_py()).tobytes() for text in batch], pa.binary()
        )

    return [
        np.frombuffer(grams, np.uint32)
        for (grams,) in sorted(texts.select(encode_spectra("text")).collect())
    ]


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _build_presence_matrix(
    spectra: list[np.ndarray], gram_index: np.ndarray, dtype: type
) -> tuple[np.ndarray, ...]:
    """Return a 0/1 matrix of texts by their known n-grams, those n-grams' row indices, and normalization factors."""
    rows = gram_index.take(np.concatenate(spectra))
    text_indices = np.repeat(
        np.arange(len(spectra)), [len(grams) for grams in spectra]
    )[rows >= 0]
    rows = rows[rows >= 0]
    is_present = np.bincount(rows) > 0
    presence = np.zeros((len(spectra), is_present.sum()), dtype)
    presence[text_indices, (np.cumsum(is_present) - 1).take(rows)] = 1
    return presence, is_present.nonzero()[0], _scales(spectra)


def _scales(spectra: list[np.ndarray]) -> np.ndarray:
    return np.array([len(grams) for grams in spectra]) ** -0.5


def _build_gram_index(grams: np.ndarray) -> np.ndarray:
    """Build a lookup table from every possible hash to its index in ``grams``, or -1 if absent."""
    gram_index = np.full(1 << GRAM_BITS, -1, np.int32)
    gram_index[grams] = np.arange(len(grams))
    return gram_index


def _estimate_batch_cost(grams: np.ndarray) -> float:
    """Estimate the fraction of one matrix multiplication batch that a text uses."""
    return len(grams) / _GRAMS_PER_PRODUCT + 1 / _TEXTS_PER_PRODUCT
