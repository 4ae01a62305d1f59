"""Near duplicates against all pairs of full shingle sets."""

import os
import random
import re

import pytest

from txnaudit.llm.near_dups import near_duplicates


def shingles(text: str | None) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(texts: dict) -> dict:
    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_shingle = {}
    for k, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(k)
    done = set()
    for group in by_shingle.values():
        for i, a in enumerate(group):
            for b in group[:i]:
                if (a, b) in done:
                    continue
                done.add((a, b))
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * len(sets[a] | sets[b]):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def check(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute(texts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_equal_all_pairs(spark, data_root, folder):
    check(spark, spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")))


def test_edited_copies_around_the_threshold(spark):
    """Made-up texts: copies of few originals with 0 to 6 words changed, chained copies and short texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(500)]
    texts, chain = {}, rng.choices(vocabulary, k=90)
    for k in range(60):
        original = random.Random(k % 5).choices(vocabulary, k=60 + 40 * (k % 5))
        for _ in range(rng.randrange(0, 7)):
            original[rng.randrange(len(original))] = rng.choice(vocabulary)
        texts[k] = " ".join(original)
    for k in range(60, 90):
        chain[rng.randrange(90)] = rng.choice(vocabulary)
        texts[k] = "\n".join(chain).upper()
    texts |= {90: "One two", 91: "one  TWO", 92: "one two three", 93: "", 94: None, 95: " \t ", 96: "ÉTÉ", 97: "été"}
    check(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")]
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, None, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
