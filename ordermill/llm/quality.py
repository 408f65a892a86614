"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Uses FTRL-Proximal updates (McMahan et al., "Ad click prediction: a view from the trenches", 2013). In each epoch, a
fixed number of learners start from the same state and train on their own partition one example at a time. Their states
are then averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from ordermill.llm.arrays import run_starts
from ordermill.llm.columns import text_bytes
from ordermill.llm.sampling import bounded_sample
from ordermill.llm.words import WHITE_SPACE, hash_ngrams, hash_words
from ordermill.scratch import checkpoint, materialize, short_lived_intermediates

FEATURE_BITS = 18
MAX_NGRAM = 2
NUM_LEARNERS = 4
# With fewer examples than this, each epoch makes multiple passes over the data.
MIN_UPDATES = 2000
MAX_PASSES = 20
THRESHOLD = 0.3

_BIAS_INDEX = 1 << FEATURE_BITS
# Treat a run of ASCII punctuation as a separate word, so "!!" maps to the same feature regardless of what precedes it.
_BYTE_CLASSES = np.array(
    [
        0 if b in WHITE_SPACE else 1 if b > 127 or chr(b).isalnum() else 2
        for b in range(256)
    ],
    "u1",
)
# Replaces any word equal to the previous word. Otherwise, no single n-gram feature could capture word repetition.
_REPEAT_MARKER = np.uint64(0xD1770D1770D1770D)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties. State rows are z and n."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights: one per hashed n-gram feature, followed by the bias."""

    weights: np.ndarray


@short_lived_intermediates()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) on the full text of at most ``max_examples`` documents.

    Labels are joined on ``doc_id``. Null ids and other label values are ignored, and multiple labels for the same id
    are averaged. Documents are deduplicated by id. With no training examples, the model scores every text 0.5.
    """
    digest = xxhash64(text_bytes()).alias("digest")
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_digests = (
        docs.select("doc_id", digest)
        .groupBy("doc_id")
        .agg(F.min("digest").alias("digest"))
    )
    sample = bounded_sample(
        materialize(doc_digests.join(targets, "doc_id")), max_examples
    )
    # Deduplicate by text and label so that duplicate documents aren't overweighted.
    sample = sample.groupBy("digest", "label").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", digest, text_bytes().alias("text")).join(
        broadcast(sample), ["doc_id", "digest"]
    )
    repartitioned = texts.distinct().repartitionById(
        NUM_LEARNERS, pmod("digest", lit(NUM_LEARNERS)).cast("int")
    )
    examples = checkpoint(
        repartitioned.sortWithinPartitions("digest", "label").select("text", "label")
    )

    passes = min(ceil(MIN_UPDATES / max(examples.count(), 1)), MAX_PASSES)
    state = np.zeros((2, _BIAS_INDEX + 1))
    for _ in range(epochs):
        state = _train_epoch(examples, state, ftrl, passes)
    return QualityModel(ftrl.weights(state))


def quality_score(model: QualityModel) -> Column:
    """Return the probability of label 1 for the full ``text``. Null or empty text is scored using only the bias."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.array(
            [
                (model.weights[indices] * values).sum()
                for indices, values in features(texts)
            ]
        )
        return pa.array(_sigmoid(margins))

    return score(text_bytes())


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0). Identical texts get identical scores."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, without adding columns."""
    return docs.filter(quality_score(model) >= threshold)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector per text: the square roots of its length-normalized n-gram counts, plus a bias term."""
    for words in hash_words(texts, _BYTE_CLASSES):
        words[1:][words[1:] == words[:-1]] = _REPEAT_MARKER
        ngrams = np.concatenate(
            [hash_ngrams(words, length) for length in range(1, MAX_NGRAM + 1)]
        )
        indices = np.append(
            np.sort((ngrams >> (64 - FEATURE_BITS)).astype(np.int32)), _BIAS_INDEX
        )
        starts = run_starts(indices)
        yield indices[starts], np.append(
            np.sqrt(np.diff(starts) / max(len(ngrams), 1)), 1.0
        )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, ftrl: Ftrl, passes: int
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        for batch in chain.from_iterable(repeat(batch, passes) for batch in batches):
            for (indices, values), label in zip(
                features(batch["text"]), batch["label"].to_pylist(), strict=True
            ):
                ftrl.learn(local_state, indices, values, label)
        yield pa.record_batch({"state": [local_state.tobytes()]})

    states = [
        np.frombuffer(row.state)
        for row in examples.mapInArrow(train_partition, "state binary").collect()
    ]
    return np.mean(states, axis=0).reshape(state.shape) if states else state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
