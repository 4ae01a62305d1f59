"""The quality classifier on labels it has not seen."""

import os

import numpy as np
import pytest

from txnaudit.llm import quality as Q


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_labels(spark, data_root, folder):
    docs, labels = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = Q.score_quality(docs, Q.train(docs, labels))
    rows = scored.join(labels, "doc_id").where(Q.held_out()).select("score", "predicted", "quality").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == k]) for k in (1, 0))
    auc = (good[:, None] > bad[None]).mean() + (good[:, None] == bad[None]).mean() / 2
    print(folder, len(rows), "auc", auc, "kept", (good >= Q.THRESHOLD).mean(), "rejected", (bad < Q.THRESHOLD).mean())
    assert auc >= 0.95 and (good >= Q.THRESHOLD).mean() >= 0.98
    assert scored.count() == docs.count() and scored.where("not score between 0 and 1 or predicted != int(score >= 0.3)").count() == 0


def test_pairs_by_their_sum():
    rng = np.random.default_rng(1)
    machine = Q.Machine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    found, values = np.array([1, 4, 8, 2]), np.array([0.5, 1.0, 2.0, 3.0])
    plain = 0.3 + sum(machine.weights[i] * x for i, x in zip(found[:3], values[:3], strict=True)) + sum(
        machine.factors[found[i]] @ machine.factors[found[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    assert np.isclose(machine.logits(found, values, np.array([0, 3, 4]))[0][0], plain)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "a " * 50_000, "z")], "doc_id long, text string, score string")
    scored = Q.score_quality(docs, Q.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")))
    assert scored.columns == ["doc_id", "text", "score", "score_", "predicted"]
    assert all(0 <= r.score_ <= 1 for r in scored.collect())
    assert scored.limit(0).count() == 0
