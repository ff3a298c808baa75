"""Corpus jobs over a folder of input tables, each with its production parameters."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.alignment import aligned_tokens, groups_as_text, link_counts, list_lengths, with_link_statistics
from keyflow.llm.chunked_encoding import encoding_digests
from keyflow.llm.encoder import tokenizer_path
from keyflow.llm.exact_duplicates import exact_duplicates
from keyflow.llm.language import document_languages
from keyflow.llm.language_model import language_model_scores
from keyflow.llm.licences import licence_notices
from keyflow.llm.manifest import manifest
from keyflow.llm.near_duplicates import near_duplicate_groups
from keyflow.llm.packing import packed_documents
from keyflow.llm.tables import new_path, table
from keyflow.llm.token_files import read_token_files, write_token_files
from keyflow.llm.toxicity import toxicity_scores
from keyflow.llm.vector_search import top_inner_products
from keyflow.llm.warc import read_archive, write_archive
from keyflow.llm.words import few_rows


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"), shingle_words=4, percent=80)


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and describe each from what is read back."""
    path = new_path(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark.read.parquet(path))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal texts, and which document of each stays."""
    return exact_duplicates(table(spark, sf_dir, "documents"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces with the CRC-32 of their ids, as little-endian 32-bit integers, in place of the ids."""
    for batch in batches:
        ids = batch.column("ids")
        data, ends = ids.flatten().to_numpy(), ids.value_lengths().to_numpy().cumsum().tolist()
        crcs = pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *ends][:-1], ends, strict=True)], pa.int64())
        names = ["ids_crc32" if c == "ids" else c for c in batch.schema.names]
        yield pa.RecordBatch.from_arrays([crcs if c == "ids_crc32" else batch.column(c) for c in names], names=names)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with digests of the pieces' ids."""
    packed = packed_documents(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.mapInArrow(
        _digested, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encoding_digests(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and list the records read back."""
    path = new_path(spark, "archive")
    write_archive(table(spark, sf_dir, "pages"), path)
    return read_archive(spark.read.parquet(path))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_inner_products(table(spark, sf_dir, "embeddings"), every=100, k=10)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return document_languages(table(spark, sf_dir, "documents"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return licence_notices(table(spark, sf_dir, "documents"))


def without_line_feeds() -> Column:
    """The texts of about half of the documents without their line feeds, as a careless copy would leave them."""
    even = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    return F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against copies of which some lost their line feeds."""
    return manifest(table(spark, sf_dir, "documents"), without_line_feeds())


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned documents as the sizes of their lists and a digest of their groups."""
    for batch in few_rows(batches, 256):
        sizes = [list_lengths(batch.column("tokens_a")), list_lengths(batch.column("tokens_b")), batch.column("n_links")]
        digests = pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in groups_as_text(batch)], pa.string())
        links = [batch.column(c) for c in ("n_links", "n_best", "count_sum")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *sizes, *links, digests],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
        )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with digests of the groups."""
    docs = table(spark, sf_dir, "documents")
    aligned = aligned_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return with_link_statistics(aligned, link_counts(aligned)).mapInArrow(
        _described, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a language model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model_scores(table(spark, sf_dir, "documents"), held_out)
