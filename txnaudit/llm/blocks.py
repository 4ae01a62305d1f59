"""Comparing queries with vectors of their group, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnaudit.llm.storage import store

#: Vectors and queries of one block.
VECTORS, QUERIES = 20_000, 1_000


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """(vec_id, embedding) without vectors that are null or hold null or non-finite numbers.

    Vectors of zeros stay only if asked for. All must have one length: that of most of them.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    found = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~odd)
    if not zero:
        found = found.where(F.exists("embedding", lambda x: x != 0))
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("embedding") == (length["length"] if length else 0))


def matrix(column) -> np.ndarray:
    """An array column, whose rows have one length, as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bounded_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most so many vectors, the same ones in any order of the table."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").toArrow()
    return matrix(found.column(0)) if len(found) else np.zeros((0, 1))


def _best(k: int, scores: Callable[[np.ndarray, np.ndarray], np.ndarray], out: pa.DataType):
    """For each query of a block its k best vectors: least score first, then least id."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [], [], []
        if len(queries) and len(vectors):
            ids, data = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"])
            asked, points = queries["query_id"].to_numpy(), matrix(queries["point"])
            for at in range(0, len(asked), 64):
                for query, row in zip(asked[at:at + 64], scores(points[at:at + 64], data), strict=True):
                    other = np.nonzero(ids != query)[0]
                    if len(other) > k:
                        other = other[row[other] <= np.partition(row[other], k - 1)[k - 1]]
                    other = other[np.lexsort((ids[other], row[other]))[:k]]
                    for x, y in zip(found, (np.full(len(other), query), ids[other], row[other]), strict=True):
                        x.append(y)
        joined = [np.concatenate(x) if x else np.zeros(0) for x in found]
        return pa.table({"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)), "score": pa.array(joined[2], out)})

    return run


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The k least scores of each query among rows that may repeat, with ranks from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def compare(queries: DataFrame, vectors: DataFrame, keys: list[str], k: int, scores, integers: bool = False) -> DataFrame:
    """(query_id, vec_id, score): the k vectors of least score for each query and group.

    queries has query_id, embedding and keys; vectors has vec_id, embedding and keys.
    Groups are dealt out in blocks, so a group of any size is shared by many tasks.
    """
    sizes = store(queries.groupBy(*keys).agg(F.ceil(F.count("*") / QUERIES).alias("q")).join(
        vectors.groupBy(*keys).agg(F.ceil(F.count("*") / VECTORS).alias("v")), keys), "blocks-sizes")
    part = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).alias(f"{n}_block")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(f"{n}_block")
    left = queries.join(sizes, keys).select(
        *(F.col(x).alias(f"of_{x}") for x in keys), "query_id", F.col("embedding").alias("point"), part("query_id", "q"), every("v"))
    right = vectors.join(sizes, keys).select(*keys, "vec_id", "embedding", part("vec_id", "v"), every("q"))
    blocks = ["q_block", "v_block"]
    kind = (pa.int64(), "long") if integers else (pa.float64(), "double")
    return left.groupBy(*(f"of_{x}" for x in keys), *blocks).cogroup(right.groupBy(*keys, *blocks)).applyInArrow(
        _best(k, scores, kind[0]), f"query_id long, vec_id long, score {kind[1]}")
