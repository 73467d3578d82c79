"""Corpus pipeline: from raw documents to vocabulary pieces ready for training.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. ``run`` writes
every stage's result to the shared checkpoint folder and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerotrack.llm import decontamination, language, near_duplicates, pieces, secrets
from aerotrack.llm.queries import piece_model, read
from aerotrack.session import fresh_dir

# Shorter benchmark items are everyday phrases; a document that holds one is no leak.
MIN_ITEM_WORDS = 8


def _set_aside(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, out of the way of those that operators add."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now."""
    return rows.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unclear: no letters, or two languages fit equally well."""
    found = language.identify_language(_set_aside(docs), language.learn_dictionaries(docs))
    return _restored(found.where(~F.col("rejected")), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates, once, and all rows without an id."""
    kept = near_duplicates.near_duplicates(docs, "doc_id").where("kept and id is not null").select(F.col("id").alias("doc_id"))
    named = docs.join(kept.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least MIN_ITEM_WORDS words."""
    items = read(spark, sf_dir, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= MIN_ITEM_WORDS)
    found = decontamination.find_benchmark_passages(_set_aside(docs), items, "item_id")
    return _restored(found.where(F.size("passages") == 0), docs)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secrets.mask_secrets(secrets.find_secrets(_set_aside(docs)))
    return _restored(masked, docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts as vocabulary pieces, with the best segmentations and their scores.

    Columns named ``pieces``, ``scores`` or ``segmentations`` would be lost, so they are refused.
    """
    if taken := {"pieces", "scores", "segmentations"} & set(docs.columns):
        raise ValueError(f"rename the columns {sorted(taken)} of the documents first")
    return pieces.encode_texts(docs, pieces.load_vocabulary(piece_model())).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; the last stage's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
