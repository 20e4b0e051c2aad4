"""Ready-made jobs over a folder of tables: each runs one operator over a whole table.

All take a session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.centroids import cluster_vectors
from ledgerline.llm.class_packing import pack_in_classes
from ledgerline.llm.credentials import secret_report
from ledgerline.llm.embedding_dedup import near_duplicate_vectors
from ledgerline.llm.filter_audit import audit_filters
from ledgerline.llm.graph_search import build_index, nearest
from ledgerline.llm.language import identify_language
from ledgerline.llm.minhash import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.piece_codec import round_trip_digests
from ledgerline.llm.resharding import rewrite_shards
from ledgerline.llm.substring_dedup import repeated_passage_digests
from ledgerline.llm.toxicity import toxicity_report
from ledgerline.session import new_run_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 13-word passages that an earlier one has."""
    return repeated_passage_digests(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found in an index over all."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(build_index(vectors), vectors.where("vec_id % 100 = 0"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents into 24 shards of nearly equal bytes, with few moves; every row's place there."""
    placed = rewrite_shards(_table(spark, folder, "documents"), new_run_root(spark, "document-shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    return round_trip_digests(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, live-looking ones told from copied examples."""
    return secret_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return identify_language(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for every vector of 64 components, after five passes."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can be applied in."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in full sequences of 2048 tokens that cut few documents."""
    return pack_in_classes(_table(spark, folder, "documents"))
