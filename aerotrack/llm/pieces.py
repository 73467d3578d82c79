"""N-best segmentation into SentencePiece vocabulary pieces, and decoding.

A text's lattice has one edge for each piece that matches at a place. The forward Viterbi
pass gives the best score up to every place. That score is an exact estimate of what is
left to gain for a search from the end, so A* expands only what the n best need.

No piece crosses from a word into the next blank, so the lattice falls apart into parts of
blanks and a word. Equal parts are solved once. The n best segmentations of a text differ
from its best one only in the n-1 parts with the closest runner-up, and A* searches those.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from aerotrack.llm.frames import with_text_columns
from aerotrack.llm.words import gather, span_hashes, sum_by_text, text_bytes

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_SHIFTS = (44, 24, 4)
# Encoding takes some 200 bytes for each byte of text, in every worker of an executor.
_SLICE_BYTES = 1 << 19
_DECODED_ROWS = 500


@dataclass
class Vocabulary:
    """Pieces as bytes, with blanks for the blank sign, and a hashed trie of their prefixes.

    A prefix is looked up by its hash in tables of 2**20 slots, each using other bits of the
    hash; one whose slot is taken goes to the next table.
    """

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray
    piece_of: np.ndarray
    tables: list[np.ndarray]

    def __post_init__(self) -> None:
        self.data = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.sizes = np.array([len(p) for p in self.pieces])
        self.ends = np.cumsum(self.sizes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Trie node of each prefix hash, 0 where no piece starts like that."""
        nodes = self.tables[0][keys >> _U(_SHIFTS[0])]
        other = np.flatnonzero((self.keys[nodes] != keys) & (nodes > 0))
        for table, shift in zip(self.tables[1:], _SHIFTS[1:], strict=False):
            nodes[other] = table[(keys[other] >> _U(shift)) & _U(0xFFFFF)]
            other = other[(self.keys[nodes[other]] != keys[other]) & (nodes[other] > 0)]
        nodes[other] = 0
        return nodes


def _roll(hashes: np.ndarray, data: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ data) * _STEP
    return hashes ^ (hashes >> _U(31))


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model with byte fallback. Byte pieces cost more than any other piece.

    A BPE model stores merge ranks instead of log-probabilities; by Zipf's law a rank r
    stands for a probability in proportion to 1/r.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    raw = np.array([model.get_score(i) for i in range(size)])
    pieces, byte_ids, plain = [b""] * size, np.full(256, -1, np.int32), []
    for i in range(size):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(text[1:-1], 16)] = i
            pieces[i] = bytes([int(text[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = text.replace("▁", " ").encode()
            if b" " in pieces[i].lstrip(b" "):
                raise ValueError(f"piece {i} crosses a word's end, which this lattice does not support")
            plain.append(i)
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte fallback, so not every text could be decoded")
    ranks = np.all(raw == np.floor(raw))
    scores = -np.log(np.minimum(np.maximum(-raw, 0) + 2, 10.0 * size)) - np.log(np.log(size)) if ranks else raw
    scores[byte_ids] = scores.min() - 10
    nodes: dict[int, int] = {}
    mask, step = (1 << 64) - 1, int(_STEP)
    for i in plain:
        key = 0
        for n, byte in enumerate(pieces[i], 1):
            key = ((key ^ byte) * step) & mask
            key ^= key >> 31
            nodes.setdefault(key, -1)
            if n == len(pieces[i]):
                nodes[key] = i
    # Node 0 stands for no prefix.
    keys = np.array([0, *nodes], np.uint64)
    tables, left = [], np.arange(1, len(keys))
    for shift in _SHIFTS:
        table = np.zeros(1 << 20, np.int32)
        slot = (keys[left] >> _U(shift)) & _U(0xFFFFF)
        table[slot[::-1]] = left[::-1]
        tables.append(table)
        left = left[table[slot] != left]
    if len(left):
        raise ValueError("the prefix tables are too small for this vocabulary")
    return Vocabulary(pieces, scores, byte_ids, keys, np.array([-1, *nodes.values()], np.int32), tables)


class _Lattice:
    """Edges and Viterbi scores of many parts laid end to end, the longest first.

    A part of n bytes has n + 1 places, ``head`` to ``tail``. Edges are sorted by the place
    where they end, so those into one place, and those of one part, lie together.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, first: np.ndarray):
        size = np.diff(first)
        part = np.repeat(np.arange(len(size), dtype=np.int32), size)
        self.head, self.tail = first[:-1] + np.arange(len(size)), first[1:] + np.arange(len(size))
        at, key, values = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.uint64), data.astype(np.uint64)
        left = first[1:].astype(np.int32)[part] - at
        starts, ids, lengths = [], [], []
        n = 0
        while len(at):
            n += 1
            key = _roll(key, values[at + n - 1])
            node = vocabulary.find(key)
            piece = vocabulary.piece_of[node]
            if n == 1:  # bytes stand in where no piece of one byte does
                piece = np.where(piece < 0, vocabulary.byte_ids[data], piece)
            whole = np.flatnonzero(piece >= 0)
            starts.append(at[whole])
            ids.append(piece[whole])
            lengths.append(np.full(len(whole), n, np.int32))
            longer = np.flatnonzero((node > 0) & (left[at] > n))
            at, key = at[longer], key[longer]
        start, ids, length = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (starts, ids, lengths))
        start = start + part[start]
        # Edges come by length, and those of one end place stay so.
        order = np.argsort(start + length, kind="stable")
        self.start, self.id = start[order], ids[order]
        self.score = vocabulary.scores[self.id]
        self.into = np.concatenate([[0], np.cumsum(np.bincount(start + length, minlength=len(data) + len(size)))])
        self._search_forward(size)

    def _search_forward(self, size: np.ndarray) -> None:
        """Best and second-best score of every place, and the edge that gives the best."""
        self.forward, self.edge = np.zeros(len(self.into) - 1), np.full(len(self.into) - 1, -1)
        second = np.full(len(self.forward), -np.inf)
        active = len(size)
        for depth in range(1, int(size.max(initial=0)) + 1):
            active = int(np.searchsorted(-size[:active], -depth, side="right"))
            places = self.head[:active] + depth
            count = self.into[places + 1] - self.into[places]
            places, count = places[count > 0], count[count > 0]
            if not len(places):
                continue
            edges = gather(self.into[places], count)
            heads = np.cumsum(count) - count
            value = self.forward[self.start[edges]] + self.score[edges]
            best = np.maximum.reduceat(value, heads)
            top = np.flatnonzero(value == np.repeat(best, count))[::-1]
            owner = np.searchsorted(heads, top, side="right") - 1
            chosen = np.zeros(len(places), np.int64)
            chosen[owner] = top
            self.forward[places], self.edge[places] = best, edges[chosen]
            value[chosen] = second[self.start[edges[chosen]]] + self.score[edges[chosen]]
            second[places] = np.maximum.reduceat(value, heads)
        self.gap = self.forward[self.tail] - second[self.tail]

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Edges of every part's best path, in text order, and the first edge of each part."""
        now, parts, found = self.tail.copy(), np.arange(len(self.tail)), []
        while len(parts):
            edge = self.edge[now]
            found.append((parts, edge))
            now = self.start[edge]
            going = now > self.head[parts]
            parts, now = parts[going], now[going]
        # Edges are sorted by end place, so their own order is the text order.
        edges = np.sort(np.concatenate([e for _, e in found]))
        count = np.bincount(np.concatenate([p for p, _ in found]), minlength=len(self.tail))
        return edges, np.concatenate([[0], np.cumsum(count)])

    def n_best(self, part: int, n: int) -> tuple[list[float], list[list[int]]]:
        """Scores and pieces of the n best paths of a part, by A* from its end.

        A state is a place with all behind it decided. The forward score of the place is
        exactly what the rest can still add, so states come off the heap in final order.
        """
        head, tail = int(self.head[part]), int(self.tail[part])
        into = (self.into[head : tail + 2] - self.into[head]).tolist()
        edges = slice(int(self.into[head]), int(self.into[tail + 1]))
        start, score, piece = (self.start[edges] - head).tolist(), self.score[edges].tolist(), self.id[edges].tolist()
        forward = self.forward[head : tail + 1].tolist()
        # A path is its first piece and the path behind it; the number keeps equal states apart.
        heap, scores, paths, pushed = [(-forward[-1], tail - head, 0.0, 0, None)], [], [], 0
        while heap and len(scores) < n:
            total, place, behind, _, path = heapq.heappop(heap)
            if not place:
                scores.append(-total)
                paths.append([])
                while path:
                    paths[-1].append(path[0])
                    path = path[1]
                continue
            for e in range(into[place], into[place + 1]):
                reached, pushed = behind + score[e], pushed + 1
                heapq.heappush(heap, (-forward[start[e]] - reached, start[e], reached, pushed, (piece[e], path)))
        return scores, paths


def _joint(lists: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The n best sums with one score of each list: the loss against the best sum, and the scores' places."""
    sums = [(0.0, ())]
    for scores in lists:
        sums = sorted((x + scores[0] - s, (*taken, k)) for x, taken in sums for k, s in enumerate(scores))[:n]
    return sums


def _parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every part: a blank after another byte, or a text's first byte."""
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    fresh[1:-1] |= (data[1:] == 32) & (data[:-1] != 32)
    return np.flatnonzero(fresh[:-1])


def encode(
    vocabulary: Vocabulary, texts: pa.Array, n_best: int
) -> tuple[np.ndarray, np.ndarray, list[list[float]], list[list[np.ndarray]]]:
    """Best pieces of all texts, first piece of each text, and each text's n best scores and segmentations.

    As in the model's own encoder, a text that is not empty gets one blank in front.
    """
    data, offsets = text_bytes(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    start = _parts(data, offsets)
    size = np.diff(np.append(start, len(data)))
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64), [[0.0] for _ in texts], [[np.zeros(0, np.int64)] for _ in texts]
    which, chosen = _alike(span_hashes(data, start, start + size), size)
    own = size[chosen]
    lattice = _Lattice(vocabulary, data[gather(start[chosen], own)], np.concatenate([[0], np.cumsum(own)]))
    edges, first = lattice.paths()
    counts = np.diff(first)[which]
    pieces = lattice.id[edges[gather(first[:-1][which], counts)]]
    ends = np.concatenate([[0], np.cumsum(counts)])
    of_text = np.searchsorted(start, offsets)
    best = sum_by_text(lattice.forward[lattice.tail][which], of_text)
    gaps = lattice.gap[which]
    solved: dict[int, tuple[list[float], list[list[int]]]] = {}
    scores, segmentations = [], []
    for i, (a, b) in enumerate(zip(of_text.tolist(), of_text[1:].tolist(), strict=False)):
        close = np.arange(a, b)
        if b - a >= n_best > 1:
            close = np.sort(a + np.argpartition(gaps[a:b], n_best - 2)[: n_best - 1])
        close = close.tolist()
        for at in close:
            if (part := int(which[at])) not in solved:
                losses, paths = lattice.n_best(part, n_best)
                # Of equally good paths, the one chosen for the best segmentation comes first.
                chosen_path = pieces[ends[at] : ends[at + 1]].tolist()
                solved[part] = losses, [chosen_path, *(p for p in paths if p != chosen_path)][: len(paths)]
        options = [solved[int(which[at])] for at in close]
        joint = _joint([losses for losses, _ in options], n_best)
        scores.append([float(best[i]) - loss for loss, _ in joint])
        segmentations.append([])
        for _, taken in joint:
            cut, now = [], ends[a]
            for at, (_, paths), k in zip(close, options, taken, strict=True):
                if k:
                    cut += [pieces[now : ends[at]], paths[k]]
                    now = ends[at + 1]
            cut.append(pieces[now : ends[b]])
            segmentations[-1].append(np.concatenate(cut) if len(cut) > 1 else cut[0])
    return pieces, ends[of_text], scores, segmentations


def _alike(keys: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part among the distinct ones, longest first, and where those stand."""
    _, chosen, which = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(-size[chosen], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[which], chosen[order]


def decode(vocabulary: Vocabulary, pieces: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of piece sequences; the blank in front goes."""
    size = vocabulary.sizes[pieces]
    data = vocabulary.data[gather(vocabulary.ends[pieces] - size, size)]
    offsets = np.concatenate([[0], np.cumsum(size)])[first]
    filled = np.diff(offsets) > 0
    data = np.delete(data, offsets[:-1][filled])
    offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def _starts(lists: list) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])


def _lists(starts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", n_best: int = 4) -> DataFrame:
    """Append ``pieces`` (best segmentation), and ``scores`` and ``segmentations`` of the n best, best first.

    Null and empty texts have no pieces and the single score 0. Fewer than ``n_best`` scores
    mean that the text has no more segmentations.
    """
    fields = [
        StructField("pieces", ArrayType(IntegerType())),
        StructField("scores", ArrayType(DoubleType())),
        StructField("segmentations", ArrayType(ArrayType(IntegerType()))),
    ]

    def compute(texts: pa.Array) -> list[pa.Array]:
        pieces, first, scores, segmentations = encode(vocabulary, texts, n_best)
        flat = [s for found in segmentations for s in found]
        return [
            _lists(first, pa.array(pieces, pa.int32())),
            pa.array(scores, pa.list_(pa.float64())),
            _lists(_starts(segmentations), _lists(_starts(flat), pa.array(np.concatenate([np.zeros(0, np.int64), *flat]), pa.int32()))),
        ]

    return with_text_columns(docs, text, fields, compute, size=_SLICE_BYTES)


def decode_texts(docs: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """Append the text of a column of pieces; null pieces give an empty text."""
    kept = [f for f in docs.schema.fields if f.name != name]

    def run(batches):
        for batch in (b.slice(i, _DECODED_ROWS) for b in batches for i in range(0, len(b), _DECODED_ROWS)):
            lists = batch.column(pieces)
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            texts = decode(vocabulary, lists.flatten().to_numpy(), first).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), texts], [*(f.name for f in kept), name])

    return docs.mapInArrow(run, docs.select(*(f.name for f in kept)).schema.add(StructField(name, StringType())))
