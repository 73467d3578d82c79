"""Language identification by compression.

Each language gets a dictionary of sample text. A text belongs to the language whose
dictionary makes it compress best; it is rejected when the runner-up is about as good.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from aerotrack.llm.frames import with_text_columns

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
# A run that always compresses. zstandard stores blocks with little gain as they are, which
# would make all languages equal for very short texts.
_FILLER = b"\0" * 256
_COLUMNS = [
    StructField("lang_pred", StringType()),
    StructField("score", DoubleType()),
    StructField("rejected", BooleanType()),
]


def _letters(text: str) -> bytes:
    """Lower-cased runs of letters, one blank around each."""
    return f" {' '.join(_LETTERS.findall(text.lower()))} ".encode()


def learn_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", dictionary_bytes: int = 1 << 17, sample_rows: int = 200
) -> dict[str, bytes]:
    """One dictionary of the letters of sample text per language.

    ``sample_rows`` is about how many texts per language are fetched, chosen by hash; their
    pieces share the ``dictionary_bytes`` evenly. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        (F.length("text") > 0) & F.col("lang").isNotNull()
    )
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return {}
    piece = dictionary_bytes // sample_rows
    share = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, sample_rows / n))))
    spot = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    # A piece from a place that depends on the text, so that openings do not dominate.
    at = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - piece, F.lit(1))) + 1
    sample = rows.where(spot < share[F.col("lang")]).select("lang", F.substring("text", at, F.lit(piece)).alias("piece"))
    pieces: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "piece").collect():
        pieces.setdefault(r["lang"], []).append(_letters(r["piece"]))
    return {k: b"".join(v) for k, v in sorted(pieces.items())}


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    min_margin: float = 0.002,
    chunk_bytes: int = 1 << 14,
    level: int = 6,
) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``score`` is 1/2 when the two best languages compress the text equally well and nears 1
    as they part. ``rejected`` marks texts whose relative margin is under ``min_margin``, and
    all texts without a letter (null and empty ones too), which are ``und`` with score 0. Ties
    go to the language that sorts first. Long texts are compressed whole, in chunks, so that
    the dictionary counts for each part.
    """
    names = sorted(dictionaries)

    def compute(texts: pa.Array) -> list[pa.Array]:
        packers = []
        for name in names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            packers.append(
                zstandard.ZstdCompressor(dict_data=data, level=level, write_content_size=False, write_dict_id=False)
            )
        found, scores, rejected = [], [], []
        for value in texts.to_pylist():
            # Signs such as a half or a superscript two count as word characters, but are no letters.
            if not packers or not any(map(str.isalpha, value or "")):
                found.append(UNDETERMINED)
                scores.append(0.0)
                rejected.append(True)
                continue
            raw = _letters(value)
            parts = [raw[i : i + chunk_bytes] for i in range(0, len(raw), chunk_bytes)]
            parts[-1] += _FILLER
            sizes = sorted((sum(len(p.compress(x)) for x in parts), i) for i, p in enumerate(packers))
            best = sizes[0]
            margin = 1 - best[0] / sizes[1][0] if len(sizes) > 1 else 1.0
            found.append(names[best[1]])
            scores.append(1 - 0.5 / (1 + 50 * margin))
            rejected.append(margin < min_margin)
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]

    return with_text_columns(docs, text, _COLUMNS, compute)
