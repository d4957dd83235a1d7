"""Each operator with its default parameters, over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.byte_pairs import byte_pair_round_trip
from linkrank.llm.collocations import collocations
from linkrank.llm.credentials import secret_spans, span_digest
from linkrank.llm.fill_in_middle import fill_in_middle_digest
from linkrank.llm.licenses import license_notices
from linkrank.llm.merge_counts import token_counts
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.nearest import nearest_vectors
from linkrank.llm.outliers import judged_documents
from linkrank.llm.packing import packed_sequences
from linkrank.llm.passages import repeated_passages
from linkrank.llm.sharding import balanced_shards
from linkrank.llm.training_order import training_shards


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order; one row per sequence."""
    return training_shards(_documents(spark, sf_dir))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of near-equal bytes."""
    return balanced_shards(_documents(spark, sf_dir), shards=40)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the secrets of every document."""
    return span_digest(secret_spans(_documents(spark, sf_dir)))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the passages that repeat across documents."""
    return repeated_passages(_documents(spark, sf_dir))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name every document's group of near duplicates and the one to keep."""
    return near_duplicates(_documents(spark, sf_dir))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by its text statistics."""
    return judged_documents(_documents(spark, sf_dir)).drop("distance")


def document_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to token ids and decode it again."""
    return byte_pair_round_trip(_documents(spark, sf_dir))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the licence notices of every document that has one."""
    return license_notices(_documents(spark, sf_dir))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_sequences(_documents(spark, sf_dir))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over 1024."""
    return token_counts(_documents(spark, sf_dir))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the 2000 strongest phrases of every language."""
    return collocations(_documents(spark, sf_dir))


def document_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, put it back, and give digests of both."""
    return fill_in_middle_digest(_documents(spark, sf_dir))
