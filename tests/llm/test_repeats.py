"""Removal of repeated passages against a dictionary of all strings."""

import hashlib
import random
from collections import defaultdict

import pytest

from txnaudit.llm.repeats import remove_repeats


def brute(texts: dict, length: int) -> dict:
    places = defaultdict(set)
    for doc, text in texts.items():
        for i in range(len(text) - length + 1):
            places[text[i:i + length]].add((doc, i))
    gone = {doc: bytearray(len(text)) for doc, text in texts.items()}
    for found in places.values():
        if len(found) > 1:
            for doc, i in found:
                gone[doc][i:i + length] = b"\1" * length
    out = {}
    for doc, text in texts.items():
        kept = bytes(c for c, g in zip(text, gone[doc], strict=True) if not g)
        runs = sum(g and (i == 0 or not gone[doc][i - 1]) for i, g in enumerate(gone[doc]))
        out[doc] = (sum(gone[doc]), runs, hashlib.sha256(kept).hexdigest())
    return out


def texts_with_repeats(seed: int) -> dict:
    """Made-up texts that share stretches around the threshold's length, edited copies and periodic runs."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    shared = [word(n) for n in (395, 399, 400, 401, 420, 530, 1200)]
    texts = {}
    for doc in range(40):
        parts = [word(rng.randrange(0, 300))]
        for _ in range(rng.randrange(0, 4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "X"
            cut = rng.randrange(0, 30) if rng.random() < 0.5 else 0
            parts += ["".join(passage)[cut:], word(rng.randrange(0, 200))]
        texts[doc] = "".join(parts)
    texts |= {100: "", 101: "ab" * 700, 102: "ab" * 450, 103: "z" * 400, 104: "z" * 401, 105: shared[-1], 106: shared[-1] * 3}
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_brute_force(spark, seed):
    texts = texts_with_repeats(seed)
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, cut string").repartition(3)
    got = {r.doc_id: (r.cut_.removed, r.cut_.runs, r.cut_.sha256) for r in remove_repeats(docs).collect()}
    assert got == brute({k: v.encode() for k, v in texts.items()}, 400)


def test_nulls_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    long = "".join(random.Random(3).choices("abcdefgh ", k=500))
    rows = [(1, long), (1, long), (None, long), (2, None), (3, "short")]
    got = sorted(((r.doc_id or 0, r.cut.removed, r.cut.text) for r in remove_repeats(spark.createDataFrame(rows, schema)).collect()))
    assert got == [(0, 0, long), (1, 0, long), (1, 0, long), (2, 0, ""), (3, 0, "short")]
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0


def test_passages_are_measured_in_words_too(spark):
    """Made-up texts that share 50 to 130 short words, under 400 bytes up to 51 words, between words of their own."""
    rng = random.Random(4)
    own = lambda: [f"w{rng.randrange(10 ** 9)}" for _ in range(30)]
    shared = {n: ["".join(rng.choices("abcdeé", k=rng.randrange(1, 6))) for _ in range(n)] for n in (50, 51, 130)}
    parts = {(n, copy): (own(), own()) for n in shared for copy in (0, 1)}
    texts = {10 * n + copy: " ".join(a) + " " + " \n"[copy].join(shared[n]) + "\n" + " ".join(b) for (n, copy), (a, b) in parts.items()}
    docs = spark.createDataFrame([*texts.items(), (1, None), (2, "")], "doc_id long, text string")
    got = {r.doc_id: r.cut.text.split() for r in remove_repeats(docs, words=51).collect()}
    assert got == {1: [], 2: []} | {10 * n + copy: a + (shared[n] if n == 50 else []) + b for (n, copy), (a, b) in parts.items()}
