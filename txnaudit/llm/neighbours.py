"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table cuts `FUNCTIONS` random directions into steps and files each vector under its
steps. A query visits its own bucket and then perturbed ones, one step up or down in some
directions, in the order of their estimated success: the less far the query lies from the
borders that they cross, the sooner. The candidates of all tables are merged, and
their exact distances decide. Queries that find too few candidates, as those far from
most vectors do, are compared with all vectors.

How many buckets to visit is fitted on a bounded sample, in which neighbours lie further
off than among all vectors, so the recall aimed at there is a low estimate.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.blocks import bounded_sample, compare, matrix, nearest, usable
from txnaudit.llm.storage import store

TABLES, FUNCTIONS, STEP = 3, 6, 2.5
SAMPLE, SAMPLE_QUERIES, RECALL = 8_000, 200, 0.96
#: Every way to go one step down, none or up in each direction.
MOVES = np.array(list(itertools.product((-1, 0, 1), repeat=FUNCTIONS)))


class Tables:
    """Random directions, steps as wide as the data's spread asks, and the way to probe them."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(sample.shape[1], TABLES * FUNCTIONS))
        spread = (sample @ self.directions).std() if len(sample) > 1 else 0
        self.step = STEP * (spread or 1.0)
        self.shift = rng.uniform(0, 1, TABLES * FUNCTIONS)
        self.probes = len(MOVES)

    def places(self, points: np.ndarray) -> np.ndarray:
        """By row, table and direction: where a vector lies, in steps."""
        return (points @ self.directions / self.step + self.shift).reshape(len(points), TABLES, FUNCTIONS)

    def order(self, places: np.ndarray) -> np.ndarray:
        """By row and table: the moves, those with the best chance first."""
        within = places - np.floor(places)
        costs = np.stack([within ** 2, np.zeros_like(within), (1 - within) ** 2], axis=-1)
        total = sum(costs[:, :, k][:, :, MOVES[:, k] + 1] for k in range(FUNCTIONS))
        return np.argsort(total, axis=-1, kind="stable")

    def fit(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Set how many buckets to visit so that the sample's queries find enough of their k nearest."""
        asked = sample[:SAMPLE_QUERIES]
        if len(sample) <= k:
            return
        steps, places = np.floor(self.places(sample)), self.places(asked)
        rank = np.argsort(self.order(places), axis=-1)
        code = 3 ** np.arange(FUNCTIONS)[::-1]
        needed = []
        for row, point in enumerate(asked):
            near = np.argsort(((sample - point) ** 2).sum(1), kind="stable")[1:k + 1]
            moves = steps[near] - np.floor(places[row])
            at = np.where((np.abs(moves) <= 1).all(-1), ((moves + 1) @ code), -1).astype(int)
            visits = np.where(at >= 0, np.take_along_axis(rank[row], np.maximum(at, 0).T, axis=1).T, len(MOVES))
            needed.append(visits.min(axis=1))
        self.probes = min(len(MOVES), int(np.quantile(np.concatenate(needed), recall)) + 1)


def _filed(tables: Tables, queries: bool):
    """Rows for every bucket that a vector is in, or that a query visits."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256 if queries else 4096):
                part = batch.slice(at, 256 if queries else 4096)
                places = tables.places(matrix(part.column(1)))
                steps = np.floor(places)[:, :, None]
                if queries:
                    steps = steps + MOVES[tables.order(places)[:, :, :tables.probes]]
                rows = np.repeat(np.arange(len(part)), TABLES * steps.shape[2])
                table = np.tile(np.repeat(np.arange(TABLES), steps.shape[2]), len(part))
                steps = steps.reshape(len(rows), FUNCTIONS).astype(np.int64)
                bucket = pa.FixedSizeListArray.from_arrays(pa.array(steps.ravel()), FUNCTIONS).cast(pa.list_(pa.int64()))
                kept = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(table.astype(np.int32)), bucket, kept.column(0), kept.column(1)],
                                                 names=["table", "bucket", part.schema.names[0], "embedding"])

    return run


def _distances(points: np.ndarray, data: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((data - x) ** 2).sum(1)) for x in points])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The k nearest vectors found for each query, by Euclidean distance.

    Both tables have vec_id (unique) and embedding. A query's own id is no candidate.
    Returns query_id, rank from 1, vec_id and score (the distance in double precision),
    ties to the smaller id; fewer than k only where there are no more vectors. Vectors that are null, zero, of
    another length than most, or that hold null or non-finite numbers take no part.
    """
    data = store(usable(vectors, zero=False), "neighbours-vectors")
    sample = bounded_sample(data, SAMPLE)
    tables = Tables(sample)
    tables.fit(sample, k, recall)
    asked = data.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), "embedding")
    schema = "table int, bucket array<long>, {} long, embedding array<double>"
    filed = data.mapInArrow(_filed(tables, False), schema.format("vec_id"))
    visits = asked.mapInArrow(_filed(tables, True), schema.format("query_id"))
    found = store(nearest(compare(visits, filed, ["table", "bucket"], k, _distances), k).select("query_id", "rank", "vec_id", "score"), "neighbours-found")
    short = store(asked.join(found.where(F.col("rank") == k), "query_id", "left_anti"), "neighbours-short")
    if short.isEmpty():
        return found
    together = lambda df: df.withColumn("group", F.lit(0))
    more = nearest(compare(together(short), together(data), ["group"], k, _distances), k)
    return found.join(short, "query_id", "left_anti").unionByName(more.select("query_id", "rank", "vec_id", "score"))
