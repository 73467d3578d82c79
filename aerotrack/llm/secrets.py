"""Secret scanning with built-in functions only.

Known forms (assignments, access keys, long hex runs) are found by pattern. Other candidate
strings count as secrets when some window of them has a high Shannon entropy for their
character class and no allow-list entry matches. Spans count code points, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group whose length counts, least length, quick test that a text must pass.
FORMS = [
    ("assign", _ASSIGN, 2, 6, "[:=]"),
    ("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    ("hex", "[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
]
_PLAIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Character class, its characters, least entropy in bits of a window, whether a digit is needed.
# Nine of ten random windows of 20 characters reach these limits, more for hexadecimal.
CLASSES = [
    ("alnum", _PLAIN + "+/=_-", 3.85, True),
    ("plain", _PLAIN, 3.82, False),
    ("hexadecimal", "0123456789abcdefABCDEF", 3.0, True),
]
# The same for strings that keep to a smaller alphabet; the first that fits counts.
ALPHABETS = [("^([a-z]+|[A-Z]+)$", 3.45), ("^([a-z0-9]+|[A-Z0-9]+)$", 3.62), ("^[A-Za-z]+$", 3.78)]
ALLOWED = ["(?i)example", r"^\d+$", r"^(.{1,8})\1+$"]
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, test: str) -> Column:
    """All matches of a pattern, left to right, with their places.

    Only texts that match ``test``, which any match implies, are searched in full. The texts between matches give the places: a match starts after all that stands before.
    """
    pieces = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.length(piece["value"])
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value")
        )
        longer = F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))
        return F.when(piece["value"].isNull(), state).otherwise(longer)

    found = F.aggregate(pieces, start, step, lambda state: state["found"])
    return F.when(text.rlike(test), found).otherwise(F.array().cast(_SPAN))


def window_entropy(value: Column, characters: str, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters.

    Counts follow the window: one character enters, one leaves, and the sum of c*log2(c)
    changes by their two terms. Strings shorter than the window give 0.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(characters), c))
    moves = F.zip_with(
        codes,
        F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")),
    )
    start = F.struct(
        F.array_repeat(F.lit(0), len(characters) + 1).alias("counts"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("best"),
    )

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, move: Column) -> Column:
        enters, leaves, counts = move["enters"], move["leaves"], state["counts"]
        more = F.get(counts, enters)
        less = F.get(counts, leaves)
        total = state["total"] + F.when(enters.eqNullSafe(leaves), F.lit(0.0)).otherwise(
            term(more + 1) - term(more) - F.coalesce(term(less) - term(less - 1), F.lit(0.0))
        )
        moved = F.transform(
            counts, lambda n, i: n + (i == enters).cast("int") - F.coalesce((i == leaves).cast("int"), F.lit(0))
        )
        entropy = math.log2(window) - total / window
        full = state["seen"] + 1 >= window
        after = F.struct(
            moved.alias("counts"),
            (state["seen"] + 1).alias("seen"),
            total.alias("total"),
            F.when(full, F.greatest(state["best"], entropy)).otherwise(state["best"]).alias("best"),
        )
        return F.when(enters.isNull(), state).otherwise(after)

    return F.aggregate(moves, start, step, lambda state: state["best"])


def find_secrets(
    docs: DataFrame, text: str = "text", window: int = 20, allowed: Sequence[str] = ALLOWED, name: str = "secrets"
) -> DataFrame:
    """Append an array of spans (start, rank, end, kind, value), ordered by start and kind.

    The kinds are those of FORMS, then ``entropy``. A high-entropy string that overlaps a
    known form is left to that form, and one that a pattern of ``allowed`` matches is no
    secret. Null and empty texts have no spans.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    steps = docs.drop(name) if name != text else docs
    forms = [f"{name}_{kind}" for kind, *_ in FORMS]
    for rank, (kind, pattern, group, least, test) in enumerate(FORMS):
        found = _spans(value, kind, rank, pattern, test)
        long_enough = F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)
        steps = steps.withColumn(forms[rank], long_enough)
    steps = steps.withColumn(name, F.concat(*forms)).drop(*forms)
    for label, characters, least, with_digit in CLASSES:
        # Whole runs of the class that are long enough. Paths and hyphenated words are no secrets,
        # so a digit is asked for where they fit the class.
        digit, test = "", f"[{characters}]{{{window}}}"
        if with_digit:
            digit = f"(?=[{characters}]*[0-9])"
            test = f"[0-9][{characters}]{{{window // 2 - 1}}}|[{characters}]{{{window // 2 - 1}}}[0-9]"
        pattern = f"(?<![{characters}]){digit}[{characters}]{{{window},}}"

        def secret(s: Column) -> Column:
            known = F.exists(name, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            listed = F.lit(False)
            for entry in allowed:
                listed = listed | s["value"].rlike(entry)
            limit = F.lit(least)
            for alphabet, lower in reversed(ALPHABETS):
                limit = F.when(s["value"].rlike(alphabet), min(lower, least)).otherwise(limit)
            return F.when(known | listed, F.lit(False)).otherwise(window_entropy(s["value"], characters, window) >= limit)

        extra = f"{name}_{label}"
        steps = steps.withColumn(extra, _spans(value, "entropy", len(FORMS), pattern, test))
        steps = steps.withColumn(extra, F.filter(extra, secret))
        steps = steps.withColumn(name, F.concat(name, extra)).drop(extra)
    return steps.withColumn(name, F.array_sort(name))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", spans: str = "secrets") -> DataFrame:
    """Replace the text of each span by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] < state["at"], state["parts"]).otherwise(
            F.concat(state["parts"], F.array(kept, F.lit(mask)))
        )
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), added.alias("parts"))

    masked = F.aggregate(
        spans,
        start,
        step,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return docs.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text)))
