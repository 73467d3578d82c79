"""Near-duplicate documents by a chosen-path similarity join of their word shingles.

Documents that have the same shingle set count as one. The others go down several
independent trees: at each node, one position of the MinHash signature, picked by the node,
sends every document to the child of its minwise token there. Nodes that have become small
are compared exhaustively; large ones branch on. After the last level, what is still large
consists of texts that are nearly alike. It is first dealt at random into small nodes, which
joins most of it; then all texts of different components are compared, block by block, on
their full shingle sets. A pair of similarity s is missed by one tree of depth d with a chance
of 1 - s**d, so a dozen trees find practically all. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import gc

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerotrack.llm.frames import whole_groups
from aerotrack.llm.words import Words, gather, mix, slices, split_words
from aerotrack.session import checkpointed as _checkpointed

POSITIONS = 128
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 2**31, POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, POSITIONS, dtype=np.uint32)
_SKETCH = "id long, n_shingles long, set_a long, set_b long, signature array<int>"


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Store ``df``, after removing the shuffle files of steps that are stored already.

    Spark removes them only when the driver's JVM collects its garbage, which may be long after
    the many rounds of this operator.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return _checkpointed(spark, df)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; texts of fewer words are one shingle."""
    at, hashes = words.windows(size)
    first = np.searchsorted(at, words.first)
    whole = words.whole()
    short = words.counts < size
    return [
        (whole[i : i + 1] if words.counts[i] else whole[:0]) if short[i] else np.unique(hashes[a:b])
        for i, (a, b) in enumerate(zip(first, first[1:], strict=False))
    ]


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(POSITIONS, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in np.array_split(values, len(values) // 2048 + 1):
        if len(part):
            np.minimum(low, (part * _FACTORS[:, None] + _OFFSETS[:, None]).min(axis=1), out=low)
    return low.view(np.int32)


def _sketches(size: int):
    def run(batches):
        for batch in slices(batches):
            sets = shingle_sets(split_words(batch.column("text"), True), size)
            total = np.array([[len(s), s.sum(dtype=np.uint64).view(np.int64), mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)] for s in sets], np.int64)
            signatures = np.concatenate([_signature(s) for s in sets])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * POSITIONS, pa.int32()), pa.array(signatures))
            columns = [batch.column("id"), *(pa.array(total[:, i]) for i in range(3)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _compare(least: float, crossing: bool):
    """Pairs (a, b), a < b, whose signatures agree enough, from rows sorted by (node, id).

    Gives every document its best partner among smaller ids, and names all others that have a
    partner by a pair with themselves; with ``crossing``, all partners of other components.
    """

    def run(batches):
        for table in whole_groups(batches, "node"):
            nodes, ids, component = (table.column(c).to_numpy() for c in ("node", "id", "component"))
            brief = np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint8).reshape(-1, POSITIONS)
            head = np.searchsorted(nodes, nodes)
            before = np.arange(len(nodes)) - head
            for rows in np.array_split(np.arange(len(nodes)), int(before.sum()) // 50_000 + 1):
                b = np.repeat(rows, before[rows])
                a = gather(head[rows], before[rows])
                if not len(a):
                    continue
                agree = (brief[a] == brief[b]).mean(axis=1)
                good = (agree >= least) & (ids[a] != ids[b])
                if crossing:
                    good &= component[a] != component[b]
                a, b, agree = a[good], b[good], agree[good]
                if not crossing and len(a):
                    order = np.lexsort((a, -agree, b))
                    top = np.concatenate([[True], np.diff(b[order]) != 0])
                    named = np.unique(a)
                    a, b = np.concatenate([a[order][top], named]), np.concatenate([b[order][top], named])
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return run


def _confirm(size: int, percent: int):
    """Pairs that are similar enough, from rows sorted by (hub, salt, member first)."""

    def run(batches):
        unpack = zstandard.ZstdDecompressor()
        hub, own = None, None
        small = (b.slice(i, 100) for b in batches for i in range(0, len(b), 100))
        for batch in small:
            texts = pa.array([unpack.decompress(t) for t in batch.column("packed").to_pylist()], pa.binary())
            sets = shingle_sets(split_words(texts, True), size)
            a, b = [], []
            for key, member, s in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), sets, strict=True):
                if key == member:
                    hub, own = key, s
                elif hub != key:
                    raise ValueError(f"no text for document {key}")
                else:
                    shared = len(np.intersect1d(own, s, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(s) - shared):
                        a.append(key)
                        b.append(member)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join the same labels as the links a-b: each label and its smallest."""
    labels, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(labels))
    while True:
        least = np.minimum(low[a], low[b])
        after = low.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == low).all():
            moved = low != np.arange(len(low))
            return labels[moved], labels[low[moved]]
        low = after


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each set in ``left`` has in common with each one in ``right``."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), 1024):
        a, b = np.searchsorted(column, [start, start + 1024])
        held = np.zeros((len(sets), 1024), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        total += held[left] @ held[right].T
    return total


def _link_blocks(size: int, percent: int):
    """Links between components, from rows sorted by pair of blocks; side 0 meets all others."""

    def run(batches):
        unpack = zstandard.ZstdDecompressor()
        for table in whole_groups(batches, "pair"):
            pairs = table.column("pair").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(pairs)) + 1), len(pairs)]
            for start, end in zip(edges, edges[1:], strict=False):
                rows = table.slice(start, end - start)
                component, second = rows.column("component").to_numpy(), rows.column("second").to_numpy()
                sets = []
                for i in range(0, len(rows), 100):
                    texts = [unpack.decompress(t) for t in rows.column("packed").slice(i, 100).to_pylist()]
                    sets += shingle_sets(split_words(pa.array(texts, pa.binary()), True), size)
                left = np.flatnonzero(~second)
                right = np.flatnonzero(second) if second.any() else left
                if not len(left):
                    continue
                counts = np.array([len(s) for s in sets])
                for part in np.array_split(left, len(left) * len(right) // 4_000_000 + 1):
                    shared = _shared(sets, part, right)
                    good = (100 + percent) * shared.astype(np.int64) >= percent * (counts[part][:, None] + counts[right])
                    a, b = np.nonzero(good & (component[part][:, None] != component[right]))
                    a, b = _joined(component[part][a], component[right][b])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _block_pairs(members: DataFrame) -> DataFrame:
    """Rows (pair, second, id, component): pairs of blocks in which all components of a node meet.

    The largest component of a node is not compared with itself. A block holds 4,000 texts and a
    million shingles at most on average, so most nodes are one block and send each text once.
    """
    sizes = members.groupBy("node", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    nodes = sizes.groupBy("node").agg(
        F.max(F.struct("n", "component", "weight")).alias("most"), F.sum("n").alias("n"), F.sum("weight").alias("weight")
    )

    def blocks(n: Column, weight: Column) -> Column:
        return F.ceil(F.greatest(n / 4000, weight / 1_000_000)).cast("int")

    nodes = nodes.where("most.n < n").select(
        "node",
        F.col("most.component").alias("main"),
        blocks(F.col("most.n"), F.col("most.weight")).alias("of_main"),
        blocks(F.col("n") - F.col("most.n"), F.col("weight") - F.col("most.weight")).alias("others"),
    )
    rows = members.join(nodes, "node").withColumn("is_main", F.col("component") == F.col("main"))
    spot = F.xxhash64("id", "node")
    block = F.when(F.col("is_main"), F.col("others") + F.pmod(spot, F.col("of_main"))).otherwise(F.pmod(spot, F.col("others"))).cast("int")
    last = F.when(F.col("is_main"), F.col("others") - 1).otherwise(F.col("others") + F.col("of_main") - 1)
    rows = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    pair = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select(pair.alias("pair"), (F.col("block") > F.col("other")).alias("second"), "id", "component")


def _with_whole_components(members: DataFrame, everyone: DataFrame) -> DataFrame:
    """Each node's main component, also its members elsewhere, with the node's other texts.

    Rows (node, id, component, n_shingles), where the node is the main component's name.
    """
    sizes = members.groupBy("node", "component").agg(F.count("*").alias("n"))
    mains = sizes.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
    mains = mains.where("components > 1").select("node", F.col("main.component").alias("main"), F.col("main.n").alias("here"))
    totals = everyone.groupBy(F.col("component").alias("main")).agg(F.count("*").alias("total"))
    mains = mains.join(totals, "main").where("total > here").select("node", "main")
    others = members.join(mains, "node").where("component != main").select(F.col("main").alias("node"), "id", "component", "n_shingles")
    whole = everyone.join(mains.select(F.col("main").alias("component")).distinct(), "component", "left_semi")
    return others.distinct().union(whole.select(F.col("component").alias("node"), "id", "component", "n_shingles"))


def _pack(batches):
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [pack.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "packed"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that has an edge: (id, component).

    ``edges`` has columns a and b. Neighbours are hung on the smallest one around, by turns
    those above and those below each id, until nothing changes. Each turn is checkpointed.
    """
    spark = edges.sparkSession

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = checkpointed(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = digest(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.where("a > b").distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        after = checkpointed(spark, down.union(low.select("a", F.col("low").alias("b"))).distinct())
        now = digest(after)
        # Stars are left when nothing moved.
        if now == before:
            top = after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).union(top)
        edges, before = after, now


def _tree_nodes(sketches: DataFrame, trees: int, levels: int, small: int) -> DataFrame:
    """Rows (node, id, large) of all nodes that are small enough to compare and have two members.

    Nodes still large after the last level are dealt into small ones; ``large`` names the former.
    """
    spark = sketches.sparkSession

    def child(node: Column) -> Column:
        return F.xxhash64(node, F.get("signature", F.pmod(node, F.lit(POSITIONS)).cast("int")))

    roots = F.array(*(F.xxhash64(F.lit(t)) for t in range(trees)))
    rows = sketches.select("id", F.explode(F.transform(roots, child)).alias("node"))
    found = None
    for level in range(levels):
        rows = checkpointed(spark, rows)
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = rows.join(sizes, "node")
        if level == levels - 1:
            dealt = F.xxhash64("node", F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("size") / small)))
            large = F.when(F.col("size") > small, F.col("node"))
            ready = sized.select(F.when(F.col("size") > small, dealt).otherwise(F.col("node")).alias("node"), "id", large.alias("large"))
        else:
            ready = sized.where(F.col("size") <= small).select("node", "id", F.lit(None).cast("long").alias("large"))
            rows = sized.where(F.col("size") > small).join(sketches, "id").select("id", child(F.col("node")).alias("node"))
        found = ready if found is None else found.union(ready)
    return found


def near_duplicates(
    docs: DataFrame, key: str, text: str = "text", shingle: int = 5, percent: int = 80, trees: int = 12, levels: int = 4, small: int = 32
) -> DataFrame:
    """One row per input row: (id, n_shingles, component_id, kept).

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent``; a component is named by its smallest id, and that document is kept. Words are
    parted by blanks and compared without ASCII case. Documents without words are linked with
    nothing. Those without an id are kept and have no component. Rows that share an id are
    one document. ``key`` is an integer column.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = checkpointed(spark, rows.mapInArrow(_sketches(shingle), _SKETCH))
    same = ["n_shingles", "set_a", "set_b"]
    sets = sketches.where("n_shingles > 0 and id is not null").groupBy(*same)
    sets = checkpointed(spark, sets.agg(F.min("id").alias("id"), F.first("signature").alias("signature")))
    brief = F.unhex(F.array_join(F.transform("signature", lambda v: F.lpad(F.hex(v.bitwiseAND(255)), 2, "0")), ""))
    members = checkpointed(spark, _tree_nodes(sets, trees, levels, small).join(sets.select("id", "n_shingles", brief.alias("brief")), "id"))
    least = percent / 100 - 0.12  # four standard deviations of the signatures' agreement

    def pairs(rows: DataFrame, crossing: bool) -> DataFrame:
        rows = rows.select("node", "id", "component", "brief").repartition("node").sortWithinPartitions("node", "id")
        return checkpointed(spark, rows.mapInArrow(_compare(least, crossing), "a long, b long").distinct())

    def confirmed(candidates: DataFrame) -> DataFrame:
        # A busy hub is split: each part of its partners gets a copy of the hub's text.
        parts = candidates.groupBy("a").agg(F.ceil(F.count("*") / 500).alias("parts"))
        spread = candidates.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("salt"))
        needed = spread.union(spread.select("a", F.col("a").alias("b"), "salt").distinct())
        texts = needed.join(packed, needed["b"] == packed["id"]).select("a", "b", "salt", "packed")
        return texts.repartition("a", "salt").sortWithinPartitions("a", "salt", "b").mapInArrow(_confirm(shingle, percent), "a long, b long")

    def linked(members: DataFrame) -> DataFrame:
        blocks = checkpointed(spark, _block_pairs(members))
        texts = blocks.join(packed, "id").select("pair", "second", "component", "packed")
        return texts.repartition("pair").sortWithinPartitions("pair").mapInArrow(_link_blocks(shingle, percent), "a long, b long")

    first = pairs(members.withColumn("component", F.col("id")), False)
    # Whatever is compared later has a partner here or is in a large node.
    named = first.select(F.col("a").alias("id")).union(first.select("b")).union(members.where("large is not null").select("id")).distinct()
    packed = checkpointed(spark, rows.join(named, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_pack, "id long, packed binary"))
    # One partner for each document joins most groups; the rest is compared across components.
    one = first.where("a < b").groupBy("b").agg(F.min("a").alias("a"))
    links = checkpointed(spark, confirmed(one))
    labels = connected_components(links)
    known = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = confirmed(pairs(known.where("large is null"), True))
    large = known.where("large is not null").select(F.col("large").alias("node"), "id", "component", "n_shingles")
    more = more.union(linked(large))

    def joined(labels: DataFrame, more: DataFrame) -> DataFrame:
        # Components stand for the links before.
        return connected_components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    labels = joined(labels, more)
    # A text's only partner may be in none of its nodes, but in a component that it met there.
    everyone = sets.select("id", "n_shingles").join(labels, "id")
    left = large.drop("component").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    left = checkpointed(spark, _with_whole_components(left.select("node", "id", "component", "n_shingles"), everyone))
    if not left.isEmpty():
        labels = joined(labels, linked(left))
    named_sets = sets.drop("signature").join(labels, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    found = sketches.drop("signature").join(named_sets, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select("id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
