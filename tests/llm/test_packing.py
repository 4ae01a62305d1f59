"""Packing against the tokenizer itself, and plans against their own rules."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from txnaudit.llm.packing import _encoder, pack_documents, plan


def first_fit_decreasing(lengths, size):
    rooms = []
    for x in sorted(lengths, reverse=True):
        k = next((k for k, r in enumerate(rooms) if r >= x), None)
        if k is None:
            rooms.append(size - x)
        else:
            rooms[k] -= x
    return len(rooms)


def test_plan_fills_sequences_without_gaps_and_as_well_as_first_fit():
    rng = random.Random(5)
    for _ in range(60):
        size = rng.choice([10, 64, 257])
        lengths = [min(size, max(1, int(rng.expovariate(1 / (size * rng.choice([0.1, 0.3, 0.6])))))) for _ in range(rng.randrange(0, 400))]
        counts, bins, seen = Counter(lengths), defaultdict(list), Counter()
        for length, first, last, sequence, each, base in plan(counts, size):
            assert first == seen[length]
            seen[length] = last
            for n in range(last - first):
                bins[sequence + n // each].append((base + n % each * length, length))
        assert seen == counts
        for items in bins.values():
            at = 0
            for offset, length in sorted(items):
                assert offset == at
                at += length
            assert at <= size
        assert len(bins) <= first_fit_decreasing(lengths, size) * 1.02 + 1


def test_pieces_hold_the_tokenizers_ids(spark, data_root):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    odd = ["", None, "a  b   c", " \n x\t y \n\n  z ", "<|endoftext|> it's\x1c o'clock  　 ", "word " * 5000, "\x85 \x85", "a \n b", "end "]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text").unionByName(
        spark.createDataFrame([(10_000 + k, t) for k, t in enumerate(odd)] + [(10_005, odd[5])], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {k: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for k, t in texts.items()}
    sequences, covered = defaultdict(list), Counter()
    for r in pack_documents(docs, path.read_text()).collect():
        assert 0 < r.length <= 2048
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert all(n == len(ids[k]) * (2 if k == 10_005 else 1) for k, n in covered.items()) and covered.keys() == ids.keys()
    for items in sequences.values():
        assert [o for o, _ in sorted(items)] == [sum(n for _, n in sorted(items)[:k]) for k in range(len(items))]
        assert sum(n for _, n in items) <= 2048
    assert len(sequences) <= -(-sum(covered.values()) // 2048) * 1.01 + 1


def test_every_character_splits_as_in_the_tokenizer():
    text = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    tokenizer, encode = Tokenizer.from_str(text), _encoder(text)
    around = [f"a{c}1 {c} .{c}b  {c}{c}" for c in map(chr, range(0x110000)) if not "\ud800" <= c <= "\udfff"]
    texts = ["".join(around[k:k + 500]) for k in range(0, len(around), 500)] + [" " * 1_500_000 + "x", "a" * 200_000, " \n" * 9]
    for one, other in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encode(one).tolist() == other.ids


def test_an_empty_table(spark):
    text = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), text).count() == 0
