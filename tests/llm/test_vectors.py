"""Vector searches against comparison with every vector."""

import os

import numpy as np
import pytest

from txnaudit.llm.neighbours import nearest_neighbours
from txnaudit.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet"))
    odd = [(-1, None), (-2, [None] + [0.1] * 63), (-3, [float("nan")] * 64), (-4, [0.0] * 64), (-5, [1.0]), (-100, [float("inf")] * 64)]
    twins = df.where("vec_id in (100, 7)").selectExpr("vec_id + 100000 as vec_id", "embedding")
    return df.select("vec_id", "embedding").unionByName(twins).unionByName(spark.createDataFrame(odd, SCHEMA))


def rows(df, zero):
    good = {r.vec_id: np.array(r.embedding, float) for r in df.collect() if r.embedding and len(r.embedding) == 64 and None not in r.embedding}
    good = {k: v for k, v in good.items() if np.isfinite(v).all() and (zero or v.any())}
    return np.array(list(good)), np.stack(list(good.values()))


def ranked(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_neighbours_reach_their_recall(spark, data_root, folder):
    df = table(spark, data_root, folder)
    ids, x = rows(df, False)
    got, hits, total = ranked(nearest_neighbours(df, df.where("vec_id % 100 = 0"))), 0, 0
    assert got.keys() == {i for i in ids.tolist() if i % 100 == 0}
    for query, found in got.items():
        distance = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        by_id = dict(zip(ids.tolist(), distance.tolist(), strict=True))
        assert all(abs(by_id[v] - s) < 1e-12 for v, s in found)
        assert found == sorted(found, key=lambda f: (f[1], f[0])) and len(found) == 10
        hits += len({v for v, _ in found} & set(ids[order].tolist()))
        total += 10
    assert hits / total >= 0.9


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_products_equal_all_products(spark, data_root, folder):
    df = table(spark, data_root, folder)
    ids, x = rows(df, True)
    x = np.floor(1024 * x).astype(np.int64)
    got = ranked(top_products(df, df.where("vec_id % 100 = 0")))
    assert got.keys() == {i for i in ids.tolist() if i % 100 == 0}
    for query, found in got.items():
        score = x @ x[ids == query][0]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        assert found == [(int(ids[i]), int(score[i])) for i in order]


def test_large_numbers_few_rows_and_an_empty_table(spark):
    few = spark.createDataFrame([(100, [1e9, 2.0]), (1, [1e9, 1.0]), (2, [-1e30, 0.0])], SCHEMA)
    assert [(r.vec_id, r.score) for r in top_products(few, few.where("vec_id = 100")).orderBy("rank").collect()] == [
        (1, 2 ** 63 - 1), (2, -2 ** 63 + 1)]
    assert [r.vec_id for r in nearest_neighbours(few, few.where("vec_id = 100")).orderBy("rank").collect()] == [1, 2]
    empty = spark.createDataFrame([], SCHEMA)
    assert top_products(empty, empty).count() == 0 and nearest_neighbours(empty, empty).count() == 0


def test_queries_far_from_most_vectors_find_all_their_neighbours(spark):
    """Made-up vectors, one in a hundred ten times as long as the others."""
    x = np.random.default_rng(5).normal(size=(3000, 64)) / 8
    x[::100] *= 10
    df = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], SCHEMA)
    got = ranked(nearest_neighbours(df, df.where("vec_id % 100 = 0")))
    assert {query: len(found) for query, found in got.items()} == dict.fromkeys(range(0, 3000, 100), 10)
