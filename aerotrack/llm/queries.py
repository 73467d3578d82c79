"""Table queries of the text operators: each takes (spark, data_dir) and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerotrack.llm import (
    context_tree,
    decontamination,
    importance,
    language,
    near_duplicates,
    pieces,
    quality_model,
    quality_rules,
    ranked_search,
    repeats,
    secrets,
    token_counts,
)
from aerotrack.llm.frames import learning_fold

# Labelled documents that the quality classifier is fitted on, at most.
SAMPLE_ROWS = 6000
# Documents whose n-grams are less likely than this in trusted texts, per n-gram, are dropped.
MIN_LLR = -0.3
# Documents with more tokens than this do not fit into one training sequence.
MAX_TOKENS = 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four folds that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", learning_fold(F.col("doc_id"), 5, 0))
    dictionaries = language.learn_dictionaries(docs.where(~F.col("held_out")))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; fitted on at most SAMPLE_ROWS labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    labels = labels.where(F.col("quality").isNotNull() & ~learning_fold(F.col("doc_id"), 5, 0))
    chosen = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    # The sample's ids are bounded by SAMPLE_ROWS, so the texts need no shuffle.
    sample = docs.join(F.broadcast(chosen), "doc_id").orderBy("doc_id")
    scored = quality_model.score_quality(docs, quality_model.train_quality_model(sample))
    return scored.select(
        "doc_id",
        learning_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document.

    Trusted texts are those labelled as good. ``base_failed`` marks texts under 50 words or
    with more than half of their words in repeated three-word windows.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    good = read(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    # Always a merge join: the labels grow with the documents, and so must not be broadcast.
    ratio = quality_rules.learn_ratio(docs.join(good.hint("merge"), "doc_id", "left"), "trusted")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.score_rules(docs, ratio).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("llr") >= MIN_LLR)).alias("kept"),
        "llr",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per known form, a digest of those, and all spans."""
    found = secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in secrets.FORMS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its similarity and place."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read(spark, data_dir, "benchmark"), "item_id")
    return found.select("doc_id", F.explode("passages").alias("p")).select(
        "doc_id", F.col("p.item").cast("long").alias("item_id"), F.col("p.percent").alias("percent"), F.col("p.first_word").alias("first_word")
    )


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces and back: piece count and digest, scores and digests
    of the four best segmentations, and whether decoding gives the text again."""
    vocabulary = pieces.load_vocabulary(piece_model())
    docs = pieces.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    docs = docs.withColumn("segmentation_hashes", F.transform("segmentations", lambda s: F.xxhash64(s))).drop("segmentations")
    return pieces.decode_texts(docs, vocabulary).select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        F.xxhash64("pieces").alias("pieces_hash"),
        "scores",
        "segmentation_hashes",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, "doc_id").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, "doc_id", shingle=3, percent=85).withColumnRenamed("id", "doc_id")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six of seven folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("learn", ~learning_fold(F.col("doc_id"), 7, 2))
    return context_tree.score_texts(docs, "doc_id", "learn").select(
        F.col("id").alias("doc_id"),
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    found = ranked_search.search(docs, "doc_id", items, "item_id", k=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and in tokens of the byte-level BPE tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), "doc_id", path)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    gains = importance.bucket_gains(importance.count_buckets(docs), importance.count_buckets(read(spark, data_dir, "benchmark")))
    drawn = importance.draw(importance.weigh(docs, "doc_id", gains), percent=10, min_words=20, seed=2024)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
