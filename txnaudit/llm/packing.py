"""Packing documents into training sequences of fixed length.

Large items first: a document of more than a third of a sequence shares it with at
most one other such document, so these are matched greedily, each with the largest
that still fits. Smaller documents then go, largest first, where they leave the
smallest gap.

Only lengths matter for that, and a length is a number up to the sequence's size.
So the plan is made from the count of documents of each length, many sequences of
one pattern at a time, and its size depends on the sequence's length instead of the
number of documents. Each document finds its place by its number among those
of its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnaudit.llm.arrow import parts
from txnaudit.llm.storage import store

SEQUENCE = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Parts in which the documents of one length are numbered.
PARTS = 64
#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """From a text to the ids that the tokenizer gives it; names of special tokens are plain text.

    The merges of a plain byte-level tokenizer run in tiktoken, which gives the same ids in a
    third of the time. Other tokenizers, and texts with about a million white spaces in a row,
    too many for its regular expressions, go to the tokenizers library.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def plain(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    splits, model, added = spec["pre_tokenizer"] or {}, spec["model"], spec["added_tokens"]
    if (splits.get("type"), splits.get("add_prefix_space"), splits.get("use_regex", True), model["type"]) != ("ByteLevel", False, True, "BPE") \
            or spec["normalizer"] or not all(x["special"] for x in added):
        return plain
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(0x100)) - set(visible))
    byte = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    special = {x["content"] for x in added}
    ranks = {bytes(map(byte.__getitem__, token)): k for token, k in model["vocab"].items() if token not in special}
    merges = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def fast(text: str) -> np.ndarray:
        try:
            return merges.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return plain(text)

    return fast


def _tokenized(tokenizer_json: str, end_id: int, size: int):
    """Pieces of each document, from a byte-level tokenizer's ids and an end mark."""

    def run(batches):
        encode = _encoder(tokenizer_json)
        for batch in parts(batches, 200):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 0, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of each document: its place among the document's ids, and their CRC-32.

    A longer document is cut into pieces of full length, after a first one with
    the rest. A null text counts as empty; each row of docs counts as a document.
    """
    return docs.select("doc_id", "text").mapInArrow(_tokenized(tokenizer_json, end_id, size), PIECES)


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the items of each length go: (length, first, last, sequence, each, offset).

    Items number first to last - 1 of that length fill sequences from `sequence` on,
    `each` of them side by side, from `offset` on. Every sequence but perhaps the last
    of a row gets all `each`.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    out, opened = [], 0

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        out.append((length, used[length], used[length] + n, sequence, each, offset))
        used[length] += n
        left[length] -= n

    def room(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((sequence, n))

    def open_(length: int, n: int, each: int) -> int:
        """New sequences for n items, `each` in one."""
        nonlocal opened
        start, full, rest = opened, n // each, n % each
        put(length, n, start, each, 0)
        room(size - each * length, start, full)
        room(size - rest * length, start + full, int(rest > 0))
        opened += full + (rest > 0)
        return start

    large = sorted(x for x in counts if 3 * x > size)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        k = bisect_left(large, size - length + 1) - 1
        while k >= 0 and not left[large[k]]:
            large.pop(k)
            k -= 1
        partner = large[k] if k >= 0 else None
        if partner == length and left[length] > 1:
            n = left[length] // 2 * 2
            open_(length, n, 2)
        elif partner is None or partner == length:
            open_(length, left[length], 1)
        else:
            n, start = min(left[length], left[partner]), opened
            put(length, n, start, 1, 0)
            put(partner, n, start, 1, length)
            room(size - length - partner, start, n)
            opened += n
    for length in sorted((x for x in counts if 3 * x <= size), reverse=True):
        while left[length]:
            k = bisect_left(order, length)
            if k == len(order):
                open_(length, left[length], size // length)
                break
            gap = order[k]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[k]
            each, items = gap // length, left[length]
            full, rest = min(n, items // each), 0
            if full < n:
                rest = items - full * each
            put(length, full * each + rest, sequence, each, size - gap)
            room(gap - each * length, sequence, full)
            room(gap - rest * length, sequence + full, int(rest > 0))
            room(gap, sequence + full + (rest > 0), n - full - (rest > 0))
    return out


def _numbered(items: DataFrame) -> DataFrame:
    """Number the items of each length from 0, in parts, so that no length meets in one task."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")
    items = items.withColumn("part", part)
    counts = items.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return items.withColumn("within", within).join(F.broadcast(starts), ["length", "part"]).withColumn("number", F.col("ahead") + F.col("within") - 1)


def pack(items: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give each row of items, whose `length` is 1 to size, a sequence_id and an offset.

    Sequences are numbered from 0 and filled without gaps from offset 0. items has the
    columns of `tokenized_pieces`. What is broadcast and planned is bounded by size.
    """
    spark = items.sparkSession
    counts = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    rows = plan(counts, size)
    schema = "length long, first long, last long, sequence long, each long, base long"
    by_length = spark.createDataFrame(rows, schema).groupBy("length").agg(
        F.array_sort(F.collect_list(F.struct("first", "last", "sequence", "each", "base"))).alias("places"))
    place = F.element_at(F.filter("places", lambda p: (p["first"] <= F.col("number")) & (F.col("number") < p["last"])), 1)
    nth = F.col("number") - F.col("place.first")
    return (_numbered(items).join(F.broadcast(by_length), "length").withColumn("place", place)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("place.sequence") + F.floor(nth / F.col("place.each"))).alias("sequence_id"),
                    (F.col("place.base") + nth % F.col("place.each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, size: int = SEQUENCE) -> DataFrame:
    """Tokenize docs and pack them; see `tokenized_pieces` and `pack`."""
    return pack(store(tokenized_pieces(docs, tokenizer_json, end_id, size), "packing-pieces"), size)
