"""Count the tokens of texts with a finite-state form of a byte-level BPE tokenizer.

Two machines read each text once. The first parts it into the pieces that are encoded each for
itself. It has eight states, so a chunk of text is a map from the state before it to the state
after it; the maps of all chunks are composed by a parallel prefix scan, and every chunk then
knows its first state. The second machine reads a piece byte by byte, and each transition
carries the number of tokens it adds. Its states are made when a text first needs them.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from aerotrack.llm.words import slices, span_hashes, sum_by_text, text_bytes

CHUNK = 512
# Transitions and pieces kept at hand; beyond this number the machine starts afresh.
MAX_STEPS = 1_000_000
# Longest piece whose whole way through the machine is kept.
MAX_KNOWN = 32
NEVER = 1 << 60

# What a character can be to the first machine. The last blank before a word belongs to it.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, SUFFIX_2, SUFFIX_3 = range(8)
# States: the kind of piece that the character before belongs to; n more characters of a suffix.
DONE, LETTERS, NUMBERS, OTHERS, SPACES, OPEN, ONE_MORE, TWO_MORE = range(8)
SUFFIXES = ["s", "t", "m", "d", "re", "ve", "ll"]  # with an apostrophe before, English endings


def _split_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for 8 * symbol + state; symbols from 8 on begin a text."""
    after = np.array([LETTERS, NUMBERS, OTHERS, SPACES, OPEN, DONE, ONE_MORE, TWO_MORE])
    goes = np.repeat(after, 8).reshape(8, 8)
    begins = np.ones((8, 8), bool)
    for symbol, state in [(LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SPACE, SPACES)]:
        begins[symbol, state] = False
    begins[[LETTER, NUMBER, OTHER], OPEN] = False
    for symbol in (SUFFIX_2, SUFFIX_3):  # not a suffix when other signs stand before the apostrophe
        begins[symbol, [OTHERS, OPEN]] = False
        goes[symbol, [OTHERS, OPEN]] = OTHERS
    begins[:, [ONE_MORE, TWO_MORE]] = False
    goes[:, ONE_MORE], goes[:, TWO_MORE] = DONE, ONE_MORE
    fresh = np.repeat(after, 8).reshape(8, 8)
    return np.concatenate([goes, fresh]).astype(np.uint8).ravel(), np.concatenate([begins, np.ones((8, 8), bool)]).ravel()


_GOES, _BEGINS = _split_machine()


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Marks of the characters that begin a piece; the first symbol must begin a text."""
    n = len(symbols)
    rows = np.zeros(-(-max(n, 1) // CHUNK) * CHUNK, np.int16)
    rows[:n] = symbols.astype(np.int16) * 8
    columns = np.ascontiguousarray(rows.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = _GOES[column[:, None] + maps]
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.concatenate([[DONE], maps[:-1, DONE]]).astype(np.uint8)
    marks = np.empty(columns.shape, bool)
    for column, mark in zip(columns, marks, strict=True):
        at = column + state
        mark[:] = _BEGINS[at]
        state = _GOES[at]
    return marks.T.ravel()[:n]


def character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Where runs of code points of one kind begin, and the kind, as the tokenizer library has it."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    points = np.concatenate([np.arange(0x80, 0xD800), np.arange(0xE000, 0x110000)])
    runs = [int(points[a]) for _, (a, _) in split("".join(map(chr, points)))]
    runs = [*range(0x80), *runs]

    def kind(point: int) -> int:
        for symbol, before in [(LETTER, "a"), (NUMBER, "1"), (OTHER, "!")]:
            if len(split(before + chr(point))) == 1:
                return symbol
        return SPACE

    return np.array(runs), np.array([kind(p) for p in runs], np.uint8)


class TokenCounter:
    """Counts tokens exactly as the tokenizer in a ``tokenizers`` JSON file gives them.

    For byte-level BPE without a normalizer. Special tokens are found inside texts, as the
    library does by default; none are added.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        form = model["pre_tokenizer"]
        if model["model"]["type"] != "BPE" or model["normalizer"] or form["type"] != "ByteLevel" or form["add_prefix_space"] or not form["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = [t["content"].encode() for t in model["added_tokens"]]
        tokenizer = Tokenizer.from_file(path)
        alphabet = {tokenizer.encode(chr(b)).tokens[-1]: b for b in range(0x80)}
        # The other 128 bytes are last bytes of two-byte characters or first bytes of longer ones.
        for point in [*range(0x80, 0x800), *range(0x800, 0xD800, 0x40), *range(0x10000, 0x110000, 0x1000)]:
            for sign, b in zip(pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(point))[0][0], chr(point).encode(), strict=True):
                alphabet.setdefault(sign, b)
        names = model["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.merges = {(names[a], names[b]): rank for rank, (a, b) in enumerate(pairs)}
        # First and last parts of each token, the largest first, with the rank of the merge that ends them.
        self.heads = {i: [(i, NEVER)] for i in names.values()}
        self.tails = {i: [(i, NEVER)] for i in names.values()}
        broken = set()
        for rank, (a, b) in enumerate(pairs):
            left, right, whole = names[a], names[b], names[a + b]
            if not self._stay_apart(left, right, whole):
                broken.add(whole)
            self.heads[whole] += [(left, rank), *self.heads[left][1:]]
            self.tails[whole] += [(right, rank), *self.tails[right][1:]]
        self.tokens = {bytes(alphabet[c] for c in t): i for t, i in names.items() if i not in broken and all(c in alphabet for c in t)}
        self.prefixes = {t[:n] for t in self.tokens for n in range(1, len(t) + 1)}
        runs, kinds = character_kinds()
        self.kinds = np.repeat(kinds, np.diff(runs, append=0x110000))
        self._restart()

    def _restart(self) -> None:
        # A state lists the places from which a token may still be under way: the bytes since,
        # the last token before, and the tokens up to there less those up to here.
        self.states = [((b"", None, 0),)]
        self.number = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.pieces: dict[bytes, int] = {}

    def _stay_apart(self, left: int, right: int, whole: int | None = None) -> bool:
        """Whether no merge joins a part of one token to a part of the next while both exist.

        Of equal merges the leftmost comes first. ``whole`` allows the merge of both tokens to it.
        """
        for a, a_ends in self.tails[left]:
            for b, b_ends in self.heads[right]:
                rank = self.merges.get((a, b), NEVER)
                if rank < a_ends and rank <= b_ends and rank < NEVER and not (whole is not None and a == left and b == right):
                    return False
        return True

    def _make_step(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and added tokens. The tokens of a text without its last one are those of the
        shorter text, so the last token decides; it is the one that may follow what is before it."""
        grown = [(text + bytes([byte]), before, count) for text, before, count in self.states[state]]
        last, added = next((t, count + 1) for text, before, count in grown if (t := self.tokens.get(text)) is not None and (before is None or self._stay_apart(before, t)))
        after = (*((text, before, count - added) for text, before, count in grown if text in self.prefixes), (b"", last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        step = self.steps[state << 8 | byte] = (self.number[after], added)
        return step

    def count_piece(self, piece: bytes) -> int:
        total = self.pieces.get(piece)
        if total is not None:
            return total
        if len(self.steps) + len(self.pieces) > MAX_STEPS:
            self._restart()
        state = total = 0
        steps = self.steps
        for byte in piece:
            state, added = steps.get(state << 8 | byte) or self._make_step(state, byte)
            total += added
        if len(piece) <= MAX_KNOWN:
            self.pieces[piece] = total
        return total

    def _symbols(self, data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.kinds[points]
        after = np.append(points[1:], 0)
        after[:-1][fresh[1:]] = 0
        space = symbols == SPACE
        last = np.append(space[:-1] & ~space[1:] & ~fresh[1:], False)
        symbols[last] = LAST_SPACE
        symbols[last & (points == 32)] = LAST_BLANK
        quotes = np.flatnonzero(points == 39)
        second = np.append(after[1:], 0)
        second[after == 0] = 0
        for suffix in SUFFIXES:
            found = quotes[after[quotes] == ord(suffix[0])]
            if len(suffix) == 2:
                found = found[second[found] == ord(suffix[1])]
            symbols[found] = SUFFIX_2 if len(suffix) == 1 else SUFFIX_3
        return symbols + 8 * fresh.astype(np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null and empty texts have none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        special = _find(data, offsets, self.special)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        fresh = np.zeros(len(data) + 1, bool)
        fresh[offsets] = True
        fresh[special.ravel()] = True
        start = chars[piece_starts(self._symbols(data, fresh[chars]))]
        end = np.append(start[1:], len(data))
        _, one, place = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        whole = data.tobytes()
        counts = np.array([self.count_piece(whole[a:b]) for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)])[place]
        for a, b in special:
            inside = slice(*np.searchsorted(start, [a, b]))
            counts[inside] = 0
            counts[inside.start] = 1
        return sum_by_text(counts, np.searchsorted(start, offsets))


def _find(data: np.ndarray, offsets: np.ndarray, strings: list[bytes]) -> np.ndarray:
    """Spans of the given strings inside single texts, from left to right, the longest first."""
    whole, found = data.tobytes(), []
    for string in strings:
        at = whole.find(string)
        while at >= 0:
            text = np.searchsorted(offsets, at, side="right")
            if at + len(string) <= offsets[text]:
                found.append((at, at + len(string)))
            at = whole.find(string, at + 1)
    kept = []
    for a, b in sorted(found, key=lambda s: (s[0], -s[1])):
        if not kept or a >= kept[-1][1]:
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def count_tokens(docs: DataFrame, key: str, path: str, text: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every row, for the tokenizer file at ``path``.

    Null texts count as empty. Repeated rows and rows without a key are counted like any other.
    """
    # The vocabulary has a fixed size. A worker keeps its machine from one task to the next.
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(path))

    def run(batches):
        for batch in slices(batches):
            sizes = np.diff(text_bytes(batch.column("text"))[1])
            columns = [batch.column("id"), pa.array(sizes), pa.array(counter.value.count(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
