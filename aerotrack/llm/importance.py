"""Draw the documents that look most like a set of target texts.

Words (and runs of words) fall into buckets by their CRC-32. A bucket's gain says how much
more common it is in the target than in the corpus; a document weighs the sum of its gains.
Adding Gumbel noise to the weights and taking the highest sums draws without replacement, in
proportion to the exponential of the weight.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aerotrack.llm.words import LOWER, NOT_ALNUM, Words, gather, slices, split_words, sum_by_text
from aerotrack.session import checkpointed

# Longer features are cut into rows of this many bytes.
ROW = 256


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _update(crc: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Take each row of a two-dimensional byte array into its CRC register, column by column."""
    for column in rows.T:
        crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return crc


def _skip_tables() -> np.ndarray:
    """What each byte of a register becomes after ROW zero bytes; registers are linear."""
    registers = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    return _update(registers, np.zeros((1024, ROW), np.uint8)).reshape(4, 256)


_SKIP = _skip_tables()


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte span.

    Spans of equal length form one matrix. Of a long span, the first bytes do so too; its whole
    rows of ROW bytes are summed up side by side, then folded in one after the other.
    """
    size = end - start
    head = np.where(size >= 2 * ROW, size % ROW, size)
    crc = np.full(len(size), 0xFFFFFFFF, np.uint32)
    order = np.argsort(head, kind="stable")
    edges = np.flatnonzero(np.diff(head[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:], strict=False):
        group = order[a:b]
        crc[group] = _update(crc[group], data[start[group, None] + np.arange(head[group[0]])])
    rows = (size - head) // ROW
    long = np.flatnonzero(rows)
    long = long[np.argsort(-rows[long], kind="stable")]
    if len(long):
        first = np.cumsum(rows[long]) - rows[long]
        bytes_ = data[gather((start + head)[long], rows[long] * ROW)].reshape(-1, ROW)
        sums = _update(np.zeros(len(bytes_), np.uint32), bytes_)
        for i in range(rows[long[0]]):
            now = long[: np.searchsorted(-rows[long], -i)]
            old = crc[now]
            moved = _SKIP[0][old & 0xFF] ^ _SKIP[1][(old >> 8) & 0xFF] ^ _SKIP[2][(old >> 16) & 0xFF] ^ _SKIP[3][old >> 24]
            crc[now] = moved ^ sums[first[: len(now)] + i]
    return crc ^ np.uint32(0xFFFFFFFF)


def _features(words: Words, longest: int, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket of each feature, first feature of each text) for runs of 1 to ``longest`` words."""
    # All words in lower case, each with one blank after it, so that runs of words are spans.
    size = words.end - words.start + 1
    after = np.cumsum(size)
    joined = LOWER[np.append(words.data, 32)[gather(words.start, size)]]
    joined[after - 1] = 32
    found = []
    for n in range(1, longest + 1):
        at, hashes = words.windows(n)
        _, one, place = np.unique(hashes, return_index=True, return_inverse=True)
        start = (after - size)[at[one]]
        crc = crc32_spans(joined, start, after[at[one] + n - 1] - 1)
        found.append(((crc % np.uint32(buckets)).astype(np.int64)[place], np.searchsorted(at, words.first)))
    return found


def _split(texts: pa.Array) -> Words:
    return split_words(texts, fold_case=True, gaps=NOT_ALNUM)


def count_buckets(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none.

    The result has ``buckets`` numbers, whatever the size of the table.
    """

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for ids, _ in _features(_split(batch.column("text")), longest, buckets):
                total += np.bincount(ids, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand-fold log-ratio of each bucket's smoothed share in the target and the corpus."""
    n = len(corpus)
    s, t = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, key: str, gains: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of every row; null texts have zeros."""

    def score(batches):
        for batch in slices(batches):
            words = _split(batch.column("text"))
            weight = np.zeros(len(batch), np.int64)
            n = np.zeros(len(batch), np.int64)
            for ids, first in _features(words, longest, len(gains)):
                weight += sum_by_text(gains[ids], first)
                n += np.diff(first)
            columns = [batch.column("id"), pa.array(words.counts.astype(np.int64)), pa.array(n), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel(key: Column, seed: int) -> Column:
    """Thousand-fold Gumbel noise of a key, the same in every run with this seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def with_positions(df: DataFrame, *order: Column) -> DataFrame:
    """Append ``position``, 1, 2, 3... in the given order, without bringing all rows together.

    Rows are sorted into ranges and stored; each range starts after the rows of those before.
    """
    spark = df.sparkSession
    rows = checkpointed(spark, df.repartitionByRange(*order).sortWithinPartitions(*order))
    rows = rows.withColumn("position", F.monotonically_increasing_id())
    part = F.shiftright("position", 33)
    before, starts = 0, []
    for row in sorted(rows.groupBy(part.alias("part")).count().collect()):
        starts.append((row["part"], before))
        before += row["count"]
    # One row for each partition.
    offsets = F.broadcast(spark.createDataFrame(starts, "_part long, _before long"))
    place = F.col("position").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return rows.join(offsets, part == F.col("_part")).withColumn("position", place).drop("_part", "_before")


def draw(weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Append ``score`` and ``rank`` to the result of ``weigh``.

    Of the texts with at least ``min_words`` words, ``percent`` in a hundred are drawn: those
    with the highest scores, equal ones by smaller id. All others have no rank. Repeated rows
    are drawn each for itself.
    """
    scored = weighed.withColumn("score", F.col("weight") + gumbel(F.col("id"), seed))
    fit = F.col("n_words") >= min_words
    ranked = with_positions(scored, fit.desc(), F.col("score").desc(), F.col("id").asc())
    drawn = ranked.where(fit).count() * percent // 100
    return ranked.withColumn("rank", F.when(fit & (F.col("position") <= drawn), F.col("position"))).drop("position")
