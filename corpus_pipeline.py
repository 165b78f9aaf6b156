"""A training corpus from raw documents: toxic texts, unknown languages and near copies go, the rest is packed.

Every stage takes the session, the documents that the stage before it kept, and the folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.language import UNKNOWN, fit_languages, language
from corvid.llm.packing import packed_documents
from corvid.llm.simhash import near_duplicates
from corvid.llm.toxicity import TOXIC_FROM, fit_toxicity, toxicity
from corvid.session import scratch_path
from corvid.sources.tables import scan_table

LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold; the labels table teaches the model."""
    labels = scan_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity("text", model)["score"] < TOXIC_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or no language more likely than the rest."""
    scored = docs.withColumn("_language", language("text", fit_languages(docs)))
    return scored.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs.select("doc_id", "text"), shingle=3, radius=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every kept document in training sequences of 4096 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each stage keeps is written to the shared folder for the next."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
