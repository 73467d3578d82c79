"""The whole pipeline over a small made-up corpus with planted cases and clashing column names.

Credentials here are invented.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotrack.llm import language

DDL = "doc_id long, text string, lang string, source string, n_chars long, score string, rejected string, passages string, secrets string"


def words(letters: str, seed: int, n: int) -> str:
    lexicon = ["".join(random.Random(f"{letters}{i}").choices(letters, k=5)) for i in range(300)]
    return " ".join(random.Random(seed).choices(lexicon, k=n))


def test_numeric_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("½ ² 12",), ("½ a",)], "text string")
    found = language.identify_language(docs, {"de": b" ein kleiner text ", "en": b" a little text "}).collect()
    assert found[0].lang_pred == "und" and found[0].rejected and found[1].lang_pred != "und"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_planted_documents(spark, tmp_path):
    texts = {i: (words("abcdefgh" if i % 2 else "stuvwxyz", i, 80), "aa" if i % 2 else "bb") for i in range(40)}
    item = words("ijklmn", 1, 14)
    texts[50] = (texts[3][0] + " end", "aa")
    texts[51] = (f"{words('abcdefgh', 51, 40)} {item} {words('abcdefgh', 52, 40)}", "aa")
    texts[52] = (words("abcdefgh", 53, 60) + " password=abcdef12", "aa")
    texts[53] = (None, "aa")
    texts[54] = ("12 ½ !", None)
    rows = [(i, t, lang, "web", len(t or ""), "s", "r", "p", f"k{i}") for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, DDL).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, item), (2, texts[5][0].split()[0]), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == spark.read.schema(DDL).parquet(f"{tmp_path}/documents.parquet").schema
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(40), 52}
    assert kept[52].text.endswith("[secret]") and kept[52].n_chars == len(kept[52].text)
    assert all((r.score, r.rejected, r.passages, r.secrets) == ("s", "r", "p", f"k{i}") for i, r in kept.items())
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.select("doc_id").collect()} == set(kept)
    with pytest.raises(ValueError):
        corpus_pipeline.encode_documents(spark, docs.withColumn("scores", F.lit(1)), str(tmp_path))
