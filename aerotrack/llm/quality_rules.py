"""Rule-based quality: text statistics and a log-likelihood ratio of hashed n-grams.

The ratio compares how likely a text's words and word pairs are in trusted texts and in the
corpus as a whole, per n-gram. Every text at or above the threshold stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from aerotrack.llm.frames import with_text_columns
from aerotrack.llm.words import Words, mix, slices, span_hashes, split_words, sum_by_text

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ngrams(words: Words, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, first n-gram of each text) for words and for pairs of words."""
    at, pairs = words.windows(2)
    m = np.uint64(buckets)
    return [
        ((words.hashes % m).astype(np.int64), words.first),
        ((pairs % m).astype(np.int64), np.searchsorted(at, words.first)),
    ]


def learn_ratio(docs: DataFrame, trusted: str, text: str = "text", buckets: int = 1 << 16, prior: float = 1.0) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket, counted over all rows.

    ``trusted`` names a boolean column that marks the target texts (null: not trusted). The
    result has ``buckets`` entries, whatever the size of the corpus.
    """

    def count(batches):
        raw = np.zeros(buckets, np.int64)
        target = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            marked = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for ids, first in _ngrams(split_words(batch.column("text")), buckets):
                raw += np.bincount(ids, minlength=buckets)
                target += np.bincount(ids[np.repeat(marked, np.diff(first))], minlength=buckets)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(trusted), F.lit(False)).alias("trusted"))
    sums = rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw = np.full(buckets, prior)
    target = np.full(buckets, prior)
    raw[sums["bucket"]] += sums["raw"]
    target[sums["bucket"]] += sums["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of keys that also stand earlier, and of keys that stand anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    shared = np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def _duplicate_lines(words: Words) -> np.ndarray:
    if not len(words.hashes):
        return np.zeros(len(words.first) - 1, np.int64)
    breaks = np.flatnonzero(words.data == 10)
    start = np.union1d(words.offsets[:-1], breaks + 1)
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end = np.where((end > start) & (words.data[end - 1] == 10), end - 1, end)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(words.offsets, start, side="right") - 1
    later, _ = _repeats(mix(span_hashes(words.data, start, end) + text.astype(np.uint64)))
    return np.bincount(text[later], minlength=len(words.first) - 1)


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    at, hashes = words.windows(size)
    text = words.text_of_word()[at]
    _, shared = _repeats(mix(hashes + text.astype(np.uint64)))
    covered = np.zeros(len(words.hashes), bool)
    for j in range(size):
        covered[at[shared] + j] = True
    return sum_by_text(covered, words.first)


def score_rules(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """Append text statistics and ``llr``, the mean log-likelihood ratio per n-gram.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words in three-word windows
    that the text holds more than once. Null and wordless texts have zeros throughout.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        char = (words.data & 0xC0) != 0x80
        in_words = np.concatenate([[0], np.cumsum(char)])
        chars = sum_by_text(in_words[words.end] - in_words[words.start], words.first)
        symbols = sum_by_text(_IS_SYMBOL[words.data], words.offsets)
        total = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for ids, first in _ngrams(words, len(ratio)):
            total += sum_by_text(ratio[ids], first)
            count += np.diff(first)
        columns = [words.counts, chars, symbols, _duplicate_lines(words), _repeated_words(words)]
        return [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(total / np.maximum(count, 1))]

    return with_text_columns(docs, text, [*(StructField(c, LongType()) for c in _COUNTS), StructField("llr", DoubleType())], compute)
