"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet and read
again, so a stage that fails is repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.encoder import tokenizer_path
from keyflow.llm.exact_duplicates import drop_exact_duplicates
from keyflow.llm.language import document_languages
from keyflow.llm.near_duplicates import near_duplicate_groups
from keyflow.llm.packing import packed_documents
from keyflow.llm.tables import broadcast_if_few, materialise, new_path, table, without
from keyflow.llm.toxicity import toxicity_scores

# A document whose words are less surely of one language than this goes.
LEAST_LANGUAGE_SCORE = 0.5


def in_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without letters or in no clear language go."""
    found = document_languages(docs, with_key=True)
    return without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return without(docs, toxicity_scores(docs, table(spark, sf_dir, "labels"), with_key=True).where("predicted = 1"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Documents may lack an id or share one, so in the search each is known by its text.
    """
    named = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    groups = near_duplicate_groups(named, shingle_words=5, percent=80).select(F.col("doc_id").alias("_text"), "component_id")
    ids = docs.select(F.xxhash64("text").alias("_text"), F.col("doc_id").alias("_id"))
    members = materialise(groups.join(ids, "_text").distinct(), "members")
    stays = members.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_text")).alias("first"))
    gone = members.join(stays, "component_id").where(F.col("_text") != F.col("first._text")).select("_text").distinct()
    gone = materialise(gone, "gone")
    return docs.join(broadcast_if_few(gone), F.xxhash64(docs["text"]) == gone["_text"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents and their places in sequences of 1024 tokens."""
    return packed_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", in_one_language),
    ("toxicity", not_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    path = new_path(spark, STAGES[-1][0])
    STAGES[-1][1](spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)
