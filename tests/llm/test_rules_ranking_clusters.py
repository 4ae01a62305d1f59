"""Text rules, document ranking and centroids against plain versions."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from txnaudit.llm import document_tree as T
from txnaudit.llm.centroids import cluster_vectors
from txnaudit.llm.compression import judge_texts

# Made-up texts: short, odd white space, symbols, repeated lines and words.
ODD = [None, "", " \n\t", "a", "a b a b a b", "x|y #1 <é>\n\nx|y #1 <é>\n x|y #1 <é>", "one\x0btwo\x1cthree four five", "the end\n" * 40,
       " ".join(f"w{k}" for k in range(60)), "A a A a A a " * 20, "z" * 3_000_000, "long words " * 200_000]


def documents(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-k, t) for k, t in enumerate(ODD, 1)], "doc_id long, text string")
    return df.unionByName(odd).selectExpr("doc_id", "text", "'x' as kept")


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered), failed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_counts_equal_plain_ones(spark, data_root, folder):
    docs = documents(spark, data_root, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in judge_texts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_compression_keeps_prose_and_rejects_loops_and_noise(spark, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    good = judge_texts(docs).join(labels.where("quality = 1"), "doc_id").where("not base_failed")
    assert good.where("kept").count() >= 0.999 * good.count()
    # Made-up texts: encoded random bytes, numbered copies of a line, and prose-like text with encoded bytes.
    rng = random.Random(1)
    noise = base64.b64encode(rng.randbytes(12_000)).decode()
    noise = " ".join(noise[k:k + 76] for k in range(0, len(noise), 76))
    numbered = "\n".join(f"{k} the same line of text comes again and again in this file" for k in range(300))
    half = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(1500)) + noise
    made = spark.createDataFrame(list(enumerate([noise, numbered, half])), "doc_id long, text string")
    assert [(r.base_failed, r.kept) for r in judge_texts(made).orderBy("doc_id").collect()] == [(False, False), (True, False), (False, False)]
    assert judge_texts(made.limit(0)).count() == 0


def plain_ranking(docs, items, best):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    total, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder,tree,items", [("sf0.01", 5_000, 250), ("odd", 70, 250), ("sf0.001", 11, 9)])
def test_ranking_equals_scores_of_all_documents(spark, data_root, monkeypatch, folder, tree, items):
    monkeypatch.setattr(T, "ITEMS", items)
    monkeypatch.setattr(T, "PIECE", tree)
    docs = documents(spark, data_root, folder)
    asked = spark.read.parquet(os.path.join(data_root, folder, "benchmark.parquet")).select("item_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, "The the THE Éa éa"), (-3, "nowherefound")], "item_id long, text string"))
    got = sorted(map(tuple, T.rank_documents(docs, asked).collect()))
    assert got == plain_ranking([(r.doc_id, r.text) for r in docs.collect()], list(map(tuple, asked.collect())), 20)


def test_small_trees_with_copies(monkeypatch):
    """A search over many small trees of made-up vectors finds what all scores give."""
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 9000, (30, 7)) * (rng.random((30, 7)) < 0.3)
    search, docs = T.Search(weights.astype(float), 4), []
    monkeypatch.setattr(T, "FOUND", 50)
    monkeypatch.setattr(T, "GROUP", 3)
    for _ in range(300):
        path = np.nonzero(rng.random(30) < 0.2)[0]
        for _ in range(rng.integers(1, 5) if len(path) else 0):
            docs.append((len(docs), path.astype(np.int32), rng.integers(1, 4, len(path)), int(rng.integers(80, 130))))
    for at in range(0, len(docs), 90):
        ids, paths, times, m = zip(*docs[at:at + 90], strict=True)
        search.add(list(ids), list(paths), list(times), np.array(m))
    got = sorted((int(i), -int(s), int(d)) for found in search.found for i, d, s in zip(*found, strict=True))
    expected = []
    for item in range(7):
        scores = [(-int(sum(weights[t, item] * (10 ** 9 * c // (1000 * c + 12 * m)) for t, c in zip(p.tolist(), n.tolist(), strict=True))), d) for d, p, n, m in docs]
        expected += [(item, s, d) for s, d in sorted(x for x in scores if x[0] < 0)[:4]]
    assert got == sorted(expected)


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "A a c")], "item_id string, text string")
    assert [tuple(r)[:3] for r in T.rank_documents(docs, items).collect()] == [("q", 1, 1)]
    assert T.rank_documents(docs.limit(0), items).count() == 0 and T.rank_documents(docs, items.limit(0)).count() == 0


def plain_clusters(rows, clusters, rounds):
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v.tolist()) for i, v in rows if i is not None)
    centroids, x = np.array([v for _, v in order[:clusters]]), np.stack([v for _, v in rows])
    nearest = lambda: ((x[:, None] - centroids[None]) ** 2).sum(2)
    for _ in range(rounds):
        of = nearest().argmin(1)
        centroids = np.stack([x[of == k].sum(0) // (of == k).sum() if (of == k).any() else c for k, c in enumerate(centroids)])
    d = nearest()
    of, least = d.argmin(1), d.min(1)
    sha = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((str(i), int(k), int(s), int(least[of == k].sum()), int(least.sum()), sha[k]) for (i, _), k, s in zip(rows, of, least, strict=True))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_equal_plain_ones(spark, data_root, folder):
    nan = float("nan")
    odd = [(-1, None), (-2, [None] * 64), (-3, [nan] * 64), (-4, [1.0]), (-5, [0.0] * 64), (None, [0.5] * 64), (-6, [float("inf")] * 64)]
    df = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet")).select("vec_id", "embedding")
    df = df.unionByName(df.limit(5)).unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<double>"))
    rows = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float)).astype(int)) for r in df.collect()
            if r.embedding and len(r.embedding) == 64 and None not in r.embedding and np.isfinite(r.embedding).all()]
    got = sorted((str(r.vec_id), *tuple(r)[1:]) for r in cluster_vectors(df).collect())
    assert got == plain_clusters(rows, 8, 10)


def test_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([(k, [float(k)] * 3) for k in range(3)], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.distance) for r in cluster_vectors(df, length=3).collect()} == {(0, 0), (1, 0), (2, 0)}
    assert cluster_vectors(df).count() == 0 and cluster_vectors(df.limit(0)).count() == 0
