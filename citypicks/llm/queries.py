"""Jobs that apply the operators to whole tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypicks.llm import chat, curves, importance, language, mixing, multi_index, ngram_join, packing, pii, repeats, templates, toxicity
from citypicks.sources.lake import input_path


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, table)).select(*columns)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.98."""
    return multi_index.duplicate_vectors(_read(spark, folder, "embeddings", "vec_id", "embedding", "label"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents", "doc_id", "text"), tokenizer_file())


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = _read(spark, folder, "embeddings", "vec_id", "embedding")
    return curves.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.span_digest(pii.personal_data(_read(spark, folder, "documents", "doc_id", "text")))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """What the training examples of all conversations say when read back."""
    return chat.digest(chat.expand_replies(conversations))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels to learn from; a quarter, by a checksum of the id, is held out to measure with."""
    return _read(spark, folder, "labels", "doc_id", "toxic").filter(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with the labelled examples behind it."""
    scores = toxicity.toxicity_scores(_read(spark, folder, "documents", "doc_id", "text"), training_labels(spark, folder))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted", "evidence")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its recurring lines."""
    return templates.drop_recurring_lines(_read(spark, folder, "documents", "doc_id", "text"))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix that favours small sources."""
    docs = _read(spark, folder, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs, mixing.balanced_weights(docs)).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by at least 90 percent."""
    return ngram_join.ngram_components(_read(spark, folder, "documents", "doc_id", "text"), words=3, percent=90)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier passage of 100 bytes or more, and a hash of the rest."""
    found = repeats.remove_repeats(_read(spark, folder, "documents", "doc_id", "text"), hashed=True)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.lower(F.hex("kept")).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = _read(spark, folder, "documents", "doc_id", "text", "lang")
    found = language.detect_language(docs, docs.filter(~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def documents_like_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth part drawn by it."""
    return importance.resample(_read(spark, folder, "documents", "doc_id", "text"), _read(spark, folder, "benchmark", "text"))
