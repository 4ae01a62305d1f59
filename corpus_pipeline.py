"""From raw documents to training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table that is written and
read again as the next one's docs. All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnaudit.llm import jobs, line_dedup, near_dups, packing, quality, repeats
from txnaudit.llm.storage import divide, store
from txnaudit.session import apply_recommended
from txnaudit.sources.tables import read_table


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """docs with another text, and n_chars, where there is such a column, to match."""
    docs = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    apply_recommended(spark)
    machine = quality.train(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs, machine)
    return scored.where(F.col(scored.columns[-1]) == 1).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that occurred earlier."""
    apply_recommended(spark)
    return _with_text(line_dedup.remove_repeated_lines(docs), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    apply_recommended(spark)
    gone = store(near_dups.near_duplicates(docs).where("not kept").select("doc_id"), "pipeline-gone")
    near, far = divide(docs, gone, "doc_id")
    return near.join(gone.hint("merge"), "doc_id", "left_anti").select(*docs.columns).unionByName(far)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of over 50 words, or of 400 bytes and more, that occur twice."""
    apply_recommended(spark)
    cut = repeats.remove_repeats(docs, words=51)
    return _with_text(cut, f"{cut.columns[-1]}.text", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    apply_recommended(spark)
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
