"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before has kept, as (doc_id, text, lang, source, n_chars)
with any further columns, and its result is stored as Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypicks.llm import mixing, ngram_join, packing, queries, templates, toxicity
from citypicks.plans.inputs import work_root
from citypicks.sources.lake import input_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the nearest labelled examples don't mark as toxic."""
    scores = toxicity.toxicity_scores(docs, queries.training_labels(spark, folder))
    return docs.join(scores.filter("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without recurring lines; one that held nothing else goes."""
    cleaned = templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.filter("n_dropped = 0 or trim(text) <> ''").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 percent of its 5-word n-grams."""
    copies = ngram_join.ngram_components(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with slot and place, which give the mixed order."""
    mixed = mixing.mix_sources(docs, mixing.balanced_weights(docs))
    return mixed.drop("mixed_source")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and offset; sequences follow the mixed order."""
    return packing.pack_documents(docs, queries.tokenizer_file(), keep_ids=True, order=("slot", "place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; intermediate results go to the session's shared folder."""
    docs, root = spark.read.parquet(input_path(folder, "documents")), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
