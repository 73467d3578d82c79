"""Benchmark decontamination by SimHash of item-sized windows.

For every item length, the windows of that many words get a 64-bit SimHash of their
shingles. Fingerprints are compared in blocks: two that differ in at most ``radius`` bits
agree in at least one of ``radius + 1`` blocks, so none within the radius is missed. The
similarity of the shingle multisets then decides.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from aerotrack.llm.frames import with_text_columns
from aerotrack.llm.words import IS_GAP, Words, split_words

_BITS = 64


@dataclass
class Items:
    """Items of one length: names, shingles, fingerprints, and sorted values of each block."""

    size: int
    names: list[str]
    shingles: np.ndarray
    prints: np.ndarray


def _fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes; repeated shingles weigh more."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8), axis=1).reshape(*shingles.shape, _BITS)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > shingles.shape[1], axis=1).view(np.uint64)[:, 0]


def _near(prints: np.ndarray, items: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (print, item) that differ in at most ``radius`` bits."""
    edges = np.linspace(0, _BITS, radius + 2).astype(int)
    pairs = []
    for low, high in zip(edges, edges[1:], strict=False):
        mask = np.uint64((1 << (high - low)) - 1)
        own, other = (prints >> np.uint64(low)) & mask, (items >> np.uint64(low)) & mask
        order = np.argsort(other, kind="stable")
        left = np.searchsorted(other[order], own, side="left")
        count = np.searchsorted(other[order], own, side="right") - left
        which = np.repeat(np.arange(len(own)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + left[which]
        item = order[place]
        close = np.bitwise_count(prints[which] ^ items[item]) <= radius
        pairs.append(which[close] * len(items) + item[close])
    found = np.unique(np.concatenate(pairs))
    return np.stack([found // len(items), found % len(items)], axis=1)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over joint weight of two shingle multisets."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    shared = (x & y).total()
    return shared / (x.total() + y.total() - shared)


def _load(rows: list, shingle: int) -> dict[int, list[Items]]:
    """Items by shingle size; items with fewer words than a shingle count as one shingle."""
    words = split_words(pa.array([r["text"] for r in rows], pa.string()), True, IS_GAP)
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(words.counts.tolist()):
        if n:
            by_length.setdefault(n, []).append(i)
    found: dict[int, list[Items]] = {}
    for length, which in sorted(by_length.items()):
        size = min(shingle, length)
        at, hashes = words.windows(size)
        first = np.searchsorted(at, words.first[which])
        own = np.stack([hashes[f : f + length - size + 1] for f in first])
        found.setdefault(size, []).append(Items(length - size + 1, [rows[i]["name"] for i in which], own, _fingerprints(own)))
    return found


def _matches(words: Words, size: int, groups: list[Items], similarity: float, radius: int):
    """(text, item, similarity in percent, first word) of all windows that are similar enough."""
    at, hashes = words.windows(size)
    known = np.unique(np.concatenate([g.shingles.ravel() for g in groups]))
    flags = np.zeros(1 << 20, bool)
    flags[known & np.uint64(len(flags) - 1)] = True
    hits = np.flatnonzero(flags[hashes & np.uint64(len(flags) - 1)])
    hits = hits[np.isin(hashes[hits], known)]
    if not len(hits):
        return
    text = words.text_of_word()
    for group in groups:
        # A window can only be similar enough if that share of its shingles is known.
        n = group.size
        starts = np.unique((hits[:, None] - np.arange(n)).ravel())
        starts = starts[(starts >= 0) & (starts + n <= len(at))]
        starts = starts[at[starts + n - 1] - at[starts] == n - 1]
        shared = np.searchsorted(hits, starts + n) - np.searchsorted(hits, starts)
        starts = starts[shared >= similarity * n]
        for part in np.array_split(starts, len(starts) // 4096 + 1):
            if not len(part):
                continue
            windows = hashes[part[:, None] + np.arange(n)]
            for w, item in _near(_fingerprints(windows), group.prints, radius):
                value = _similarity(windows[w], group.shingles[item])
                if value >= similarity:
                    first = at[part[w]]
                    yield int(text[first]), group.names[item], value, int(first - words.first[text[first]])


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    item: str,
    text: str = "text",
    shingle: int = 5,
    similarity: float = 0.8,
    radius: int = 20,
    block_rows: int = 20_000,
    name: str = "passages",
) -> DataFrame:
    """Append the benchmark items found in each text: array of (item, percent, first_word).

    Case and ASCII punctuation do not matter. Each item counts once per text, at its most
    similar place, the earliest of equals. Null and wordless texts and items match nothing.
    Benchmarks of any size are taken in blocks of about ``block_rows`` items, each compared
    with all texts in turn.
    """
    match = StructType([StructField("item", StringType()), StructField("percent", LongType()), StructField("first_word", LongType())])
    arrow = pa.list_(pa.struct([("item", pa.string()), ("percent", pa.int64()), ("first_word", pa.int64())]))
    rows = benchmark.select(F.col(item).cast("string").alias("name"), F.col("text").alias("text"))
    blocks = max(1, -(-rows.count() // block_rows))
    docs = docs.drop(name)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).orderBy("name", "text").collect()
        groups = _load(part, shingle)

        def compute(texts: pa.Array, groups=groups) -> list[pa.Array]:
            words = split_words(texts, True, IS_GAP)
            best: list[dict] = [{} for _ in range(len(texts))]
            for size, own in groups.items():
                for row, found, value, first in _matches(words, size, own, similarity, radius):
                    rank = (-value, first)
                    if found not in best[row] or rank < best[row][found]:
                        best[row][found] = rank
            lists = [
                [{"item": k, "percent": int(-100 * v), "first_word": f} for k, (v, f) in sorted(b.items(), key=str)] for b in best
            ]
            return [pa.array(lists, arrow)]

        column = f"{name}_{block}"
        docs = with_text_columns(docs, text, [StructField(column, ArrayType(match))], compute)
    columns = [f"{name}_{b}" for b in range(blocks)]
    return docs.withColumn(name, F.concat(*columns)).drop(*columns)
