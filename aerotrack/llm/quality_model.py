"""Quality classifier: averaged subword embeddings with a softmax output.

A text is the mean of learned vectors of its hashed words, of pairs of neighbouring words
and of the byte n-grams inside words. A pair is hashed by the difference of its words, so
that all immediate repetitions share one vector. As the output layer is linear, each bucket's vector is folded into one number after
training, and scoring a text is a sum over its buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField

from aerotrack.llm.frames import with_text_columns
from aerotrack.llm.words import IS_SPACE, Words, mix, split_words, sum_by_text

_NGRAMS = (3, 4)


@dataclass
class QualityModel:
    """Difference of the two classes' outputs for each bucket, and the bias."""

    weights: np.ndarray
    bias: float


def _features(words: Words, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, first feature of each text) for words, pairs and each n-gram length."""
    size = np.uint64(buckets)
    found = [((words.hashes % size).astype(np.int64), words.first)]
    at, _ = words.windows(2)
    pairs = mix(words.hashes[at + 1] - words.hashes[at])
    found.append(((pairs % size).astype(np.int64), np.searchsorted(at, words.first)))
    blank = IS_SPACE[words.data]
    values = np.where(blank, 32, words.data).astype(np.uint64)
    blanks = np.concatenate([[0], np.cumsum(blank)])
    for n in _NGRAMS:
        last = len(values) - n + 1
        if last <= 0:
            found.append((np.zeros(0, np.int64), np.zeros_like(words.offsets)))
            continue
        gram = np.full(last, n, np.uint64)
        for j in range(n):
            gram = (gram << np.uint64(8)) | values[j : last + j]
        at = np.arange(last)
        end = np.repeat(words.offsets[1:], np.diff(words.offsets))[:last]
        at = at[(at + n <= end) & (blanks[n - 1 : n - 1 + last] == blanks[1 : 1 + last])]
        found.append(((mix(gram[at]) % size).astype(np.int64), np.searchsorted(at, words.offsets)))
    return found


def train_quality_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    buckets: int = 1 << 17,
    dimensions: int = 8,
    epochs: int = 6,
    rate: float = 20.0,
    seed: int = 1,
) -> QualityModel:
    """Fit on a sample of labelled rows (label 1: good, 0: bad) that fits on one machine.

    The caller bounds the sample. Rows without a label are left out; null texts are empty.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    table = rows.toArrow()
    order = np.random.default_rng(seed)
    vectors = order.normal(0, 0.1, (buckets, dimensions)).astype(np.float32)
    output = order.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    labels = table.column("label").to_numpy()
    samples = []
    for batch in table.to_batches(max_chunksize=64):
        features = _features(split_words(batch.column("text")), buckets)
        for i in range(len(batch)):
            ids = np.concatenate([b[first[i] : first[i + 1]] for b, first in features])
            unique, counts = np.unique(ids, return_counts=True)
            samples.append((unique, (counts / max(len(ids), 1)).astype(np.float32)))
    steps = epochs * len(samples)
    done = 0
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            ids, share = samples[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[ids]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= 0.01 * step * np.outer(mean, error)
            bias -= 0.002 * step * error
            vectors[ids] -= step * share[:, None] * back
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Append the probability that a text is good. Null and wordless texts get the bias alone."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        total = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for ids, first in _features(split_words(texts), len(model.weights)):
            total += sum_by_text(model.weights[ids].astype(np.float64), first)
            count += np.diff(first)
        logit = total / np.maximum(count, 1) + model.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))]

    return with_text_columns(docs, text, [StructField(name, DoubleType())], compute)
