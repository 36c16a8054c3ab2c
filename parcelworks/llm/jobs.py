"""Jobs that apply the corpus operators to whole source tables, given a Spark session and a source directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from parcelworks.llm.bpe import BytePairCodec
from parcelworks.llm.jaccard import cluster_by_jaccard
from parcelworks.llm.licences import scan_licences, train_licence_model
from parcelworks.llm.main_text import main_text
from parcelworks.llm.neighbours import nearest_neighbours
from parcelworks.llm.packing import pack_documents
from parcelworks.llm.repeats import remove_duplicate_substrings
from parcelworks.llm.sharding import assign_shards
from parcelworks.llm.toxicity import train_toxicity_model
from parcelworks.llm.vector_dedup import cosine_components
from parcelworks.sources.parquet import read_table

TOXICITY_THRESHOLD = 0.3


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect each document's licence and the paragraphs that state it."""
    return scan_licences(
        read_table(spark, source_dir, "documents"), train_licence_model()
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings with a cosine similarity of at least 0.95."""
    return cosine_components(
        read_table(spark, source_dir, "embeddings"), threshold=0.95
    )


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens and return the position of each chunk."""
    return build_sequence_layout(
        _read_texts(spark, source_dir, "documents"), tokenizer_dir
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    codec = BytePairCodec(
        spark, _resolve_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    encoded = _read_texts(spark, source_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings, and hash the remainder."""
    return remove_duplicate_substrings(
        _read_texts(spark, source_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(
        _read_texts(spark, source_dir, "documents"), shingle_words=5, threshold=0.8
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = _read_texts(spark, source_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a position in one of 256 shards."""
    return assign_shards(
        read_table(spark, source_dir, "documents"), "doc_id", shards=256
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = _read_texts(spark, source_dir, "documents")
    scored = docs.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        train_and_score_toxicity(docs, source_dir).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_and_score_toxicity(docs: DataFrame, source_dir: str) -> Column:
    """Train a model on ``docs`` and three quarters of the labels, and return a column that scores ``text``."""
    labels = read_table(docs.sparkSession, source_dir, "labels").filter(~_is_holdout())
    return train_toxicity_model(docs, labels).score("text")


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum."""
    tokenizer_file = _resolve_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer_file, content=crc32("ids").alias("ids_crc32"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the vocabulary files, in tokenizer_dir or in TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def _read_texts(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table, repartitioning it if the scan has too few partitions to use all cores."""
    df = read_table(spark, source_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
