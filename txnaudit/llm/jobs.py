"""The operators over a folder of tables (`documents.parquet`, `embeddings.parquet`,
`labels.parquet`, `benchmark.parquet` and `conversations.parquet`).

Each function takes a SparkSession and the folder. Tokenizer files are read from the folder
in the environment variable TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnaudit.llm import (
    centroids,
    compression,
    document_tree,
    licenses,
    line_dedup,
    mix,
    near_dups,
    neighbours,
    packing,
    quality,
    repeats,
    sentencepiece_codec,
    top_products,
)
from txnaudit.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All vectors, and those that are searched for: every hundredth id."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vectors, vectors.where("vec_id % 100 = 0")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return neighbours.nearest_neighbours(*_vectors(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector, exactly."""
    return top_products.top_products(*_vectors(spark, tables_dir))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of tokens, a checksum of their ids, whether the
    original library gives the same ids, and whether the text comes back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.xxhash64("ids").alias("ids_xxhash64"), "same", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings of 400 bytes that occur twice, and what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("cut.removed").alias("n_removed"), F.col("cut.runs").alias("n_spans"), F.col("cut.sha256").alias("kept_sha256"), "cut.text")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less the runs of lines that occurred earlier."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it stays for the group."""
    return near_dups.near_duplicates(read_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, as learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    machine = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, machine).select("doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def text_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document's text is made of, and whether simple rules and its compression let it stay."""
    return compression.judge_texts(read_table(spark, tables_dir, "documents"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return document_tree.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among eight."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def corpus_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source's languages, before and after documents with bad labels are dropped."""
    return mix.language_mix(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
