"""Exact search for the largest inner products: a Voronoi join.

Pivots divide queries and vectors into cells. Each query is first compared with the
vectors of its own cell; its k-th best score there is a floor for the final one. A vector at
distance r of its pivot p can't score more than q.p + |q| r with a query q. So a summary of the
floors says, for each pair of cells, from which r on vectors can matter to any query,
and only these are copied to the query's cell and compared there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.blocks import bounded_sample, compare, matrix, nearest, usable
from txnaudit.llm.storage import store

#: Cells, and the vectors among which their pivots are sought.
CELLS, SAMPLE = 16, 4_096
SCALE = 1024
#: Whole numbers up to this size are exact in double precision.
EXACT = 2.0 ** 53


def _pivots(sample: np.ndarray, cells: int) -> np.ndarray:
    """Means of the sample's parts, after a few rounds of moving them."""
    pivots = sample[:cells] if len(sample) else np.zeros((1, 1))
    for _ in range(5 if len(sample) else 0):
        cell = _distance(sample, pivots).argmin(1)
        pivots = np.stack([sample[cell == c].mean(0) if (cell == c).any() else pivots[c] for c in range(len(pivots))])
    return pivots


def _distance(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((points - p) ** 2).sum(1)) for p in pivots], axis=1)


def _celled(pivots: np.ndarray):
    def run(batches):
        for batch in batches:
            distance = _distance(matrix(batch.column(1)), pivots)
            cell = distance.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell.astype(np.int32)), pa.array(distance[np.arange(len(cell)), cell])],
                                             names=["vec_id", "embedding", "cell", "radius"])

    return run


def _needed(pivots: np.ndarray):
    """By query and other cell: the radius from which vectors can reach the query's floor."""

    def run(batches):
        for batch in batches:
            points, floor = matrix(batch.column(1)), batch.column(3).to_numpy(zero_copy_only=False)
            size = np.sqrt((points ** 2).sum(1))[:, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                radius = (floor[:, None] - points @ pivots.T) / size
            radius = np.where((size > 0) & np.isfinite(radius), radius - 1e-6 * (1 + np.abs(radius)), -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(2).to_numpy(), len(pivots))), pa.array(np.tile(np.arange(len(pivots), dtype=np.int32), len(points))), pa.array(radius.ravel())],
                                             names=["to", "cell", "needed"])

    return run


def _products(points: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products with their sign turned, so that the best are the least; beyond 64 bits, the end of the range."""
    if np.abs(points).max() * np.abs(data).max() * data.shape[1] < EXACT:
        return -(points @ data.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(points) @ whole(data).T
    return np.array([[-max(-2 ** 63 + 1, min(2 ** 63 - 1, x)) for x in row] for row in exact], np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The k vectors of largest inner product for each query, exactly.

    Both tables have vec_id (unique) and embedding; each number x counts as
    floor(scale * x). A query's own id is no candidate. Returns query_id, rank from 1, vec_id and score,
    ties to the smaller id; all candidates where there are fewer. Vectors that are null, of another
    length than most, or that hold null or non-finite numbers take no part.
    """
    whole = usable(vectors, zero=True).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    pivots = _pivots(bounded_sample(whole, SAMPLE), CELLS)
    data = store(whole.mapInArrow(_celled(pivots), "vec_id long, embedding array<double>, cell int, radius double"), "products-cells")
    asked = data.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), "embedding", "cell")
    own = store(nearest(compare(asked, data, ["cell"], k, _products, integers=True), k), "products-own")
    floor = own.where(F.col("rank") == k).select("query_id", (-F.col("score")).cast("double").alias("floor"))
    needed = asked.join(floor, "query_id", "left").select("query_id", "embedding", "cell", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    needed = needed.mapInArrow(_needed(pivots), "to int, cell int, needed double").where("to != cell").groupBy("to", "cell").agg(F.min("needed").alias("needed"))
    copies = data.join(F.broadcast(needed), "cell").where("radius >= needed").select(F.col("to").alias("cell"), "vec_id", "embedding")
    found = own.select("query_id", "vec_id", "score").unionByName(compare(asked, copies, ["cell"], k, _products, integers=True))
    return nearest(found, k).select("query_id", "rank", "vec_id", (-F.col("score")).alias("score"))
