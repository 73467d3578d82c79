"""Text scoring by context-tree weighting over bytes, with a word-count baseline.

Each byte is eight binary decisions. A decision has one context tree for the bits before it
in the byte; its nodes are the last 0 to ``depth`` bytes. A node estimates the next bit by the
Krichevsky-Trofimov rule from its counts, and the tree mixes the estimates of all depths by
how well each explains the learning texts. Counts and weights are DataFrame aggregations,
level by level, and the tree grows with the corpus.

Texts are kept in packs of some megabytes. A pack asks for each of its words and byte strings
once, and gets the answers back, so that no model has to fit into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerotrack.llm.frames import stored
from aerotrack.llm.words import LOWER, Words, slices, split_words, sum_by_text, text_bytes
from aerotrack.session import checkpointed

_PACK_BYTES = 16 << 20
_PACK = "pack long, ids array<long>, learn array<boolean>, sizes array<long>, data binary"
# Texts are cut into words and byte strings this many bytes at a time.
_SLICE_BYTES = 1 << 20
_SCORES = pa.schema(
    [("id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())]
)
_U = np.uint64


def _packs(batches):
    """Rows of many texts each, compressed together. The number of a pack is that of its
    partition and its place there."""
    packer, held, size, n = zstandard.ZstdCompressor(level=1), [], 0, 0

    def row():
        table = pa.Table.from_batches(held)
        data, offsets = text_bytes(table.column("text"))
        lists = [[table.column("id").to_pylist()], [table.column("learn").to_pylist()], [np.diff(offsets)]]
        arrays = [pa.array([(TaskContext.get().partitionId() << 32) + n]), *map(pa.array, lists), pa.array([packer.compress(data.tobytes())])]
        return pa.RecordBatch.from_arrays(arrays, ["pack", "ids", "learn", "sizes", "data"])

    for batch in slices(batches):
        held.append(batch)
        size += batch.nbytes
        if size >= _PACK_BYTES:
            yield row()
            held, size, n = [], 0, n + 1
    if held:
        yield row()


def _unpacked(batch: pa.RecordBatch, i: int):
    """Slices (id, learn, text) of one pack."""
    data = zstandard.ZstdDecompressor().decompress(batch.column("data")[i].as_py())
    offsets = np.concatenate([[0], np.cumsum(batch.column("sizes")[i].values.to_numpy())]).astype(np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    columns = [batch.column("ids")[i].values, batch.column("learn")[i].values, texts]
    return slices([pa.RecordBatch.from_arrays(columns, ["id", "learn", "text"])], size=_SLICE_BYTES)


def _grams(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and the end of each text: the byte above its ``depth`` predecessors.

    The latest predecessor is lowest. Texts start after zero bytes and end with one.
    """
    n = np.diff(words.offsets)
    shift = np.repeat(np.arange(len(n)) * (depth + 1) + depth, n)
    padded = np.zeros(len(words.data) + len(n) * (depth + 1), np.uint64)
    padded[np.arange(len(words.data)) + shift] = LOWER[words.data]
    keys = padded << _U(8 * depth)
    for j in range(1, depth + 1):
        keys[j:] |= padded[:-j] << _U(8 * (j - 1))
    first = words.offsets + np.arange(len(n) + 1)
    own = np.arange(first[-1]) + np.repeat((np.arange(len(n)) + 1) * depth, n + 1)
    return keys[own].view(np.int64), first


def _questions(depth: int | None):
    """Distinct words (or byte strings) of each pack, and how often its learning texts have them."""

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                keys, counts = [], []
                for part in _unpacked(batch, i):
                    words = split_words(part.column("text"), True)
                    own, first = _grams(words, depth) if depth else (words.hashes.view(np.int64), words.first)
                    learn = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), np.diff(first))
                    learned, times = np.unique(own[learn], return_counts=True)
                    others = np.unique(own[~learn])
                    keys += [learned, others]
                    counts += [times, np.zeros(len(others), np.int64)]
                keys, counts = np.concatenate(keys), np.concatenate(counts)
                order = np.argsort(keys, kind="stable")
                head = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])[: len(keys)])
                total = np.add.reduceat(counts[order], head) if len(head) else counts
                pack = np.full(len(head), batch.column("pack")[i].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(pack), pa.array(keys[order][head]), pa.array(total)], ["pack", "key", "learned"])

    return run


def _log_gamma(x: Column) -> Column:
    """ln(gamma(x)) for x > 0, by Stirling's series eight steps further on."""
    y, below = x + 8, F.lit(1.0)
    for i in range(8):
        below = below * (x + i)
    return (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.ln(below)


def tree_scores(grams: DataFrame, depth: int) -> DataFrame:
    """log10 probability (key, value) of each string's last byte after its predecessors.

    ``grams`` has a row (key, n) for every string to score, with n = 0 for those not learned.
    """
    spark = grams.sparkSession
    context, byte = F.col("key").bitwiseAND((1 << 8 * depth) - 1), F.shiftright("key", 8 * depth)
    bits = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")
    decided = grams.select("key", context.alias("context"), "n", byte.alias("byte"), bits).select(
        "key",
        "context",
        "n",
        F.expr("shiftright(byte, 8 - i) + shiftleft(1L, i)").alias("before"),
        F.expr("shiftright(byte, 7 - i) & 1").alias("bit"),
    )
    zeros, ones = (F.sum(F.when(F.col("bit") == b, F.col("n")).otherwise(0)) for b in (0, 1))
    level = decided.groupBy("context", "before").agg(zeros.alias("zeros"), ones.alias("ones"), F.lit(0.0).alias("below"))
    half = math.log(0.5)
    levels = []
    for d in range(depth, -1, -1):
        if d < depth:
            up = F.col("context").bitwiseAND((1 << 8 * d) - 1).alias("context")
            level = levels[-1].groupBy(up, "before").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("all").alias("below"))
        own = _log_gamma(F.col("zeros") + 0.5) + _log_gamma(F.col("ones") + 0.5) - _log_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi)
        level = level.withColumn("own", own)
        top = F.greatest("own", "below")
        both = half + top + F.ln(F.exp(F.col("own") - top) + F.exp(F.col("below") - top))
        level = level.withColumn("all", both if d < depth else F.col("own"))
        share = F.exp(half + F.col("own") - F.col("all")) if d < depth else F.lit(1.0)
        one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        level = level.withColumn("share", share).withColumn("one", one)
        levels.append(checkpointed(spark, level.select("context", "before", "zeros", "ones", "all", "share", "one")))
    mixed = levels[-1].select("context", "before", (F.col("share") * F.col("one")).alias("p"), (1 - F.col("share")).alias("rest"))
    for d in range(1, depth + 1):
        child = levels[depth - d].select(F.col("context").alias("child"), "before", "share", "one", F.col("context").bitwiseAND((1 << 8 * (d - 1)) - 1).alias("context"))
        mixed = child.join(mixed, ["context", "before"]).select(
            F.col("child").alias("context"),
            "before",
            (F.col("p") + F.col("rest") * F.col("share") * F.col("one")).alias("p"),
            (F.col("rest") * (1 - F.col("share"))).alias("rest"),
        )
    chance = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return decided.join(mixed, ["context", "before"]).groupBy("key").agg(F.sum(F.log10(chance)).alias("value"))


def _score(depth: int, ends: int, total: int, distinct: int):
    """Scores of the texts of one pack, from its row and its answers."""

    def run(pack: pa.Table, answers: pa.Table) -> pa.Table:
        keys, values, is_word = (answers.column(c).to_numpy() for c in ("key", "value", "is_word"))
        known = []
        for own in (np.flatnonzero(is_word), np.flatnonzero(~is_word)):
            own = own[np.argsort(keys[own])]
            known.append((keys[own], values[own]))
        (word_keys, word_counts), (gram_keys, gram_scores) = known
        scored = []
        for part in _unpacked(pack, 0):
            words = split_words(part.column("text"), True)
            counts = word_counts[np.searchsorted(word_keys, words.hashes.view(np.int64))]
            grams, first = _grams(words, depth)
            score = sum_by_text(gram_scores[np.searchsorted(gram_keys, grams)], first)
            tokens = words.counts + 1
            n_known = sum_by_text(counts > 0, words.first) + (ends > 0)
            base = sum_by_text(np.log10(counts + 1.0), words.first) + math.log10(ends + 1)
            base -= tokens * math.log10(total + distinct + 1)
            bits = -score * math.log2(10) / np.diff(first)
            columns = [part.column("id"), part.column("learn"), tokens, n_known, np.full(len(tokens), total), base, score, bits]
            scored.append(pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _SCORES.names))
        return pa.Table.from_batches(scored)

    return run


def score_texts(docs: DataFrame, key: str, learn: str, text: str = "text", depth: int = 4) -> DataFrame:
    """Score every text: (id, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte).

    The boolean column ``learn`` marks the texts to learn from (null: not). ``score`` is the
    log10 probability of the text's bytes and its end, with A-Z read as a-z. ``base_score`` is
    that of its words and its end by add-one word counts; ``n_known`` of the ``n_tokens`` were
    learned, out of ``train_tokens``. ``bits_per_byte`` is the code length of the text under the
    tree, its end counted as a byte. Null texts are empty, and rows of one id stay separate.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(text, F.lit("")).alias("text"))
    packs = checkpointed(spark, rows.mapInArrow(_packs, _PACK))
    asked = "pack long, key long, learned long"
    everywhere = F.sum("learned").over(Window.partitionBy("key"))
    leads = F.row_number().over(Window.partitionBy("key").orderBy("pack")) == 1
    words = stored(packs.mapInArrow(_questions(None), asked).select("pack", "key", "learned", everywhere.alias("n"), leads.alias("leads")), "words")
    sums = words.agg(F.sum("learned").alias("total"), F.count_if(F.col("leads") & (F.col("n") > 0)).alias("distinct")).first()
    ends = packs.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    grams = stored(packs.mapInArrow(_questions(depth), asked), "byte_strings")
    scores = tree_scores(checkpointed(spark, grams.groupBy("key").agg(F.sum("learned").alias("n"))), depth)
    answers = words.select("pack", "key", F.col("n").cast("double").alias("value"), F.lit(True).alias("is_word")).union(
        grams.join(scores, "key").select("pack", "key", "value", F.lit(False))
    )
    run = _score(depth, ends, (sums["total"] or 0) + ends, sums["distinct"] + (ends > 0))
    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(run, from_arrow_schema(_SCORES))
