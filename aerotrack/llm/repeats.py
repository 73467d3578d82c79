"""Removal of repeated passages by lookup of word windows.

The corpus is its own reference, indexed in blocks: each window of words belongs to the block
of its anchor, the smallest hash of the short word runs inside it, so equal windows meet in
one block. Each block tells for its windows where the same words start first. Neighbouring
windows copied from one place form a factor; a long copied passage can give several. As every
window is looked up, also those across the border of two factors, nothing is missed there.

Windows that share an anchor travel in one row, each as its full hash. Around a very common
line there are too many different windows for one block; there each window is its own anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField

from aerotrack.llm.frames import with_text_columns
from aerotrack.llm.words import gather, mix, slices, split_words, sum_by_text

_RUN = 6
# An anchor of about so many windows is busy, as counted in one of _SAMPLE texts.
_BUSY = 1 << 16
_SAMPLE = 16
_ROWS = "anchor long, id long, start int, marks binary, size int, source_id long, source_start int"
_FACTORS = "id long, start int, size int, source_id long, source_start int"


def _anchors(words, window: int) -> np.ndarray:
    """Smallest hash of the runs of _RUN words in the window that starts at each word."""
    at, runs = words.windows(_RUN)
    low = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max)
    low[at] = runs
    need, have = window - _RUN + 1, 1
    while have < need:
        step = min(have, need - have)
        low[: len(low) - step] = np.minimum(low[: len(low) - step], low[step:])
        have += step
    return low


def _first_places(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys in order of (id, start): the first of equal ones, and whether it is elsewhere."""
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate([[True], np.diff(keys[order]) != 0])[: len(keys)]
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    return first, (ids[first] != ids) | (starts[first] != starts)


def _stretches(ids, starts, *same) -> tuple[np.ndarray, np.ndarray]:
    """First and size of stretches in which starts count up and all else stays equal."""
    cut = (np.diff(ids) != 0) | (np.diff(starts) != 1)
    for values in same:
        cut |= np.diff(values) != 0
    first = np.concatenate([[0], np.flatnonzero(cut) + 1])[: len(ids)]
    return first, np.diff(np.append(first, len(ids)))


def _factors(ids, starts, first, copied) -> list[np.ndarray]:
    """Columns of _FACTORS for the copied windows."""
    c = np.flatnonzero(copied)
    source = first[c]
    head, size = _stretches(ids[c], starts[c], ids[source], starts[source] - starts[c])
    return [ids[c][head], starts[c][head].astype(np.int32), size.astype(np.int32), ids[source][head], starts[source][head].astype(np.int32)]


def _count_anchors(window: int):
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            anchors, n = np.unique(_anchors(words, window)[words.windows(window)[0]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return run


def _index_rows(window: int, busy: np.ndarray):
    """Windows of each slice of texts; those repeated within the slice are settled at once."""

    def run(batches):
        for batch in slices(batches):
            batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
            words = split_words(batch.column("text"))
            at, keys = words.windows(window)
            if not len(at):
                continue
            text = words.text_of_word()[at]
            ids, starts = batch.column("id").to_numpy()[text], at - words.first[text]
            anchors = _anchors(words, window)[at]
            anchors = np.where(np.isin(anchors, busy), keys, anchors)
            first, copied = _first_places(keys, ids, starts)
            own = np.flatnonzero((first == np.arange(len(at))))
            head, size = _stretches(ids[own], starts[own], anchors[own])
            ends = np.concatenate([[0], np.cumsum(size) * 8]).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(keys[own])])
            none = pa.nulls(len(head), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [anchors[own][head].view(np.int64), ids[own][head], starts[own][head].astype(np.int32), packed, none, none.cast(pa.int64()), none],
                ["anchor", "id", "start", "marks", "size", "source_id", "source_start"],
            )
            done = _factors(ids, starts, first, copied)
            yield pa.RecordBatch.from_arrays(
                [mix(done[0].view(np.uint64)).view(np.int64), *done[:2], pa.nulls(len(done[0]), pa.binary()), *done[2:]],
                ["anchor", "id", "start", "marks", "size", "source_id", "source_start"],
            )

    return run


def _resolve(batches):
    """Factors from rows sorted by (anchor, id, start). First windows of an anchor that goes on
    in the next batch are carried over."""
    names = ["id", "start", "size", "source_id", "source_start"]
    carried = [np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64)]
    for batch in batches:
        settled = batch.column("marks").is_null()
        yield batch.filter(settled).select(names)
        rows = batch.filter(pc.invert(settled))
        if not len(rows):
            continue
        packed = rows.column("marks")
        _, ends, data = packed.buffers()
        ends = np.frombuffer(ends, np.int32)[packed.offset : packed.offset + len(rows) + 1]
        size = np.diff(ends) // 8
        marks = np.frombuffer(data, np.uint64, ends[-1] // 8)[ends[0] // 8 :]
        step = gather(np.zeros(len(rows), np.int64), size)
        anchors = np.concatenate([carried[0], np.repeat(rows.column("anchor").to_numpy(), size)])
        keys = np.concatenate([carried[1], marks])
        ids = np.concatenate([carried[2], np.repeat(rows.column("id").to_numpy(), size)])
        starts = np.concatenate([carried[3], np.repeat(rows.column("start").to_numpy(), size) + step])
        first, copied = _first_places(keys, ids, starts)
        copied[: len(carried[0])] = False
        yield pa.RecordBatch.from_arrays(_factors(ids, starts, first, copied), names)
        last = np.flatnonzero((anchors == anchors[-1]) & (first == np.arange(len(keys))))
        carried = [anchors[last], keys[last], ids[last], starts[last]]


def index_windows(rows: DataFrame, window: int) -> DataFrame:
    """Rows of _ROWS from (id, text): equal windows have equal anchors, and no anchor has very many different ones."""
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(_SAMPLE)) == 0).mapInArrow(_count_anchors(window), "anchor long, n long")
    busy = sample.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= _BUSY // _SAMPLE).select("anchor").collect()
    return rows.mapInArrow(_index_rows(window, np.array([r.anchor for r in busy], np.int64).view(np.uint64)), _ROWS)


def find_factors(docs: DataFrame, key: str, text: str = "text", window: int = 20) -> DataFrame:
    """Copied stretches: rows (id, start, size, source_id, source_start), counted in words.

    ``size`` counts windows: the words start .. start + size + window - 2 of text ``id`` stand
    already at ``source_start`` of text ``source_id``, which has a smaller id or is the same
    text. ``key`` is an integer column. Texts without a key or with fewer words than a window
    have no factors, and rows that share a key are one text that occurs several times.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    return index_windows(rows, window).repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInArrow(_resolve, _FACTORS)


def remove_repeats(docs: DataFrame, key: str, text: str = "text", window: int = 20) -> DataFrame:
    """Append ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes when a window of ``window`` words over it also starts earlier in the corpus.
    Kept words are joined by one blank. Null and wordless texts give an empty text.
    """
    spans = find_factors(docs, key, text, window).groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("copied_spans"))
    docs = docs.drop("copied_spans", "id") if key != "id" else docs.drop("copied_spans")
    joined = docs.join(spans.withColumnRenamed("id", "copied_id").hint("merge"), F.col(key).cast("long") == F.col("copied_id"), "left").drop("copied_id")

    def compute(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        n = len(words.hashes)
        counts = spans.value_lengths().fill_null(0).to_numpy()
        flat = spans.flatten()
        owner = np.repeat(np.arange(len(texts)), counts)
        start = np.minimum(words.first[owner] + flat.field("start").to_numpy(), words.first[owner + 1])
        end = np.minimum(start + flat.field("size").to_numpy() + window - 1, words.first[owner + 1])
        depth = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
        kept = np.cumsum(depth)[:n] == 0
        left = sum_by_text(kept, words.first)
        start, size = words.start[kept], (words.end - words.start)[kept] + 1
        data = np.append(words.data, np.uint8(32))[gather(start, size)]
        ends = np.cumsum(size)
        data[ends - 1] = 32
        of_text = np.concatenate([[0], np.cumsum(left)])
        offsets = np.concatenate([[0], ends])[of_text]
        # Every kept word brought one blank; the last one of each text goes.
        data = np.delete(data, offsets[1:][left > 0] - 1)
        offsets = offsets - np.concatenate([[0], np.cumsum(left > 0)])
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return [texts.cast(pa.string()), pa.array(words.counts), pa.array(words.counts - left)]

    added = [StructField("kept_text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return with_text_columns(joined, text, added, compute, ["copied_spans"]).drop("copied_spans")
