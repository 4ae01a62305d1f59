"""Repeated passages: every byte inside a string of given length that occurs twice.

The method is prefix doubling over suffixes, made sparse. Plain doubling gives
every position of the corpus a rank, and sorts pairs of ranks at growing offsets
until a position is unique or its prefix is as long as the threshold. Here only
some positions start: the hashes of `first` bytes that are least among their
neighbours (about one position in 60), chosen by content, so that equal strings
have equal choices. Every string of the threshold's length holds at least one.
Each round then ranks longer strings around the positions that still have a
partner: those whose string is unique leave, those whose widest string is repeated
are settled, and the rest are split and extended, from `first` bytes up to the
full length. Ranks are 128-bit names of strings, equal for equal strings, so no
round needs a global order.

Groups are only counted, by their least and greatest place; no pairs are made, and
one place of a settled group stays as witness for those who still need a partner.
Counts are stored before they are joined back, so that Spark can split the join of a
string that very many documents share.

Passages measured in words are found in the same way: each word becomes a code of
four bytes, so a passage of n words is a string of 4 n bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from txnaudit.llm.arrow import spans, utf8
from txnaudit.llm.hashing import BASES, Rolling, sliding
from txnaudit.llm.storage import divide, fresh, release, store

LENGTH = 400
#: Window starts that a position stands for, round by round.
WIDTHS = (128, 16, 1)
#: Bytes that are hashed at once.
CHUNK = 250_000
#: Bytes of a word's code.
CODE = 4

#: A stretch of window starts: it ends at byte `spot`, `low` bytes before the chosen
#: position; `before` and `after` reach from there over all of its windows.
NODES = "doc_id long, spot long, low int, before int, after int, core long, wide long"
SPANS = ArrayType(StructType([StructField("begins", LongType()), StructField("ends", LongType())]))
CUT = StructType([StructField("text", StringType()), StructField("sha256", StringType()), StructField("removed", LongType()), StructField("runs", LongType())])


def _anchors(length: int, width: int):
    """Chosen positions of every text, each for `width` starts of windows."""
    first, reach = length - width + 1, length + width

    def run(batches):
        one, two = Rolling(CHUNK + 2 * reach), Rolling(CHUNK + 2 * reach, 1)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi in spans(offsets, CHUNK, 2 * reach):
                if hi - lo < length:
                    continue
                part = data[lo:hi]
                sums = one.sums(part)
                order = (one.windows(sums, first) >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
                least = sliding(order, width)
                ends = offsets[np.searchsorted(offsets, lo, "right"):] - lo
                for end in ends[:np.searchsorted(ends, hi - lo, "right")]:
                    least[max(0, end - length + 1):end] = 0
                edge = np.zeros(width - 1, np.uint32)
                best = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
                at = np.nonzero(best[:len(order)] == order)[0]
                doc = np.searchsorted(offsets, at + lo, "right") - 1
                begin, end = offsets[doc] - lo, offsets[doc + 1] - lo
                left, right = at - width + 1, at + length
                whole = ((left >= 0) | (begin >= 0)) & ((right <= hi - lo) | (end <= hi - lo))
                at, doc, begin, end, left, right = (x[whole] for x in (at, doc, begin, end, left, right))
                left, right = np.maximum(left, begin), np.minimum(right, end)
                yield _rows(ids[doc], at - begin, np.zeros(len(at)), at - left, right - at,
                            one.stretch(sums, at, at + first), two.stretch(two.sums(part), left, right))

    return run


def _rows(ids, spot, low, before, after, core, wide) -> pa.RecordBatch:
    wide = wide + np.asarray(before).astype(np.uint64) * BASES[0]
    kinds = np.int64, np.int64, np.int32, np.int32, np.int32
    arrays = [pa.array(np.asarray(x).astype(kind)) for x, kind in zip((ids, spot, low, before, after), kinds, strict=True)]
    arrays += [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (core, wide)]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "spot", "low", "before", "after", "core", "wide"])


def _split(length: int, had: int, width: int):
    """The nodes of the next round: each range of `had` starts in parts of `width`."""

    def run(batches):
        one, two = Rolling(had + length), Rolling(had + length, 1)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            nodes = batch.column(2)
            each = np.frombuffer(nodes.buffers()[1], np.int32)[nodes.offset:nodes.offset + len(nodes) + 1]
            spots, lows = (nodes.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for row in range(len(batch)):
                text, out = data[offsets[row]:offsets[row + 1]], []
                for spot, low in zip(spots[each[row]:each[row + 1]], lows[each[row]:each[row + 1]], strict=True):
                    origin = max(0, spot - had + 1)
                    part = text[origin:spot + length]
                    shift = np.arange(0, had, width)
                    last = spot - shift
                    begin, end = np.maximum(last - width + 1, 0), np.minimum(last + length, len(text))
                    keep = end - begin >= length
                    shift, last, begin, end = shift[keep], last[keep], begin[keep], end[keep]
                    out.append((last, low + shift, last - begin, end - last,
                                one.stretch(one.sums(part), last - origin, last - width + 1 + length - origin),
                                two.stretch(two.sums(part), begin - origin, end - origin)))
                if out:
                    yield _rows(np.full(sum(len(x[0]) for x in out), ids[row]), *map(np.concatenate, zip(*out, strict=True)))

    return run


def _judge(nodes: DataFrame) -> DataFrame:
    """Nodes with a partner: whether they are settled, and whether they go on. The nodes are released."""
    place = F.xxhash64("doc_id", "spot")
    shared = store(nodes.groupBy("core").agg(F.min(place).alias("a"), F.max(place).alias("b"), (F.min("wide") != F.max("wide")).alias("mixed"))
                   .where("a != b").select("core", "mixed"), "repeats-shared")
    live = store(nodes.join(shared, "core"), "repeats-live")
    whole = store(live.groupBy("core", "wide").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("core", "wide", "a"), "repeats-whole")
    judged = store(live.join(whole, ["core", "wide"], "left").select(
        "doc_id", "spot", "low", "before", "after", F.col("a").isNotNull().alias("settled"),
        (F.col("mixed") & (F.col("a").isNull() | (F.col("a") == place))).alias("open")), "repeats-judged")
    release(nodes, shared, live, whole)
    return judged


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each document with a repeated string of `length` bytes: where they lie.

    docs has doc_id (long) and text. Returns doc_id and spans, a list of begins and
    ends (bytes of UTF-8), which may overlap. Equal rows count as one document.
    Rows without an id take no part.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    widths = [min(w, length) for w in WIDTHS]
    nodes = store(docs.where(F.octet_length("text") >= length).mapInArrow(_anchors(length, widths[0]), NODES), "repeats-nodes")
    found, used = None, []
    for had, width in zip(widths, [*widths[1:], 0], strict=True):
        judged = _judge(nodes)
        used.append(judged)
        settled = judged.where("settled").select("doc_id", (F.col("spot") - F.col("before")).alias("begins"), (F.col("spot") + F.col("after")).alias("ends"))
        found = settled if found is None else found.unionByName(settled)
        if width:
            still = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("spot", "low")).alias("nodes"))
            near, _ = divide(docs, still, "doc_id")
            nodes = store(near.join(still.hint("merge"), "doc_id").mapInArrow(_split(length, had, width), NODES), "repeats-nodes")
    found = store(found.groupBy("doc_id").agg(F.collect_list(F.struct("begins", "ends")).alias("spans")), "repeats-found")
    release(*used)
    return found


def _merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > reach[:-1]])
    return begins[new], reach[np.concatenate([new[1:], [True]])]


@F.arrow_udf(BinaryType())
def _joined(codes: pa.Array) -> pa.Array:
    """The codes of each text's words in a row."""
    data = np.ascontiguousarray(codes.values.to_numpy(zero_copy_only=False), np.int32)
    offsets = codes.offsets.to_numpy().astype(np.int64) * CODE
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


@F.arrow_udf(SPANS)
def _in_bytes(texts: pa.Array, spans_of: pa.Array) -> pa.Array:
    """Spans of codes as spans of the texts' bytes, without words that they hold in part."""
    data, offsets = utf8(texts)
    out = []
    for row, found in enumerate(spans_of):
        text = data[offsets[row]:offsets[row + 1]]
        edges = np.diff(np.concatenate([[False], (text != 32) & ((text < 9) | (text > 13)), [False]]).astype(np.int8))
        starts, stops = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
        begins, ends = _merged(*(found.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)))
        out.append([{"begins": a, "ends": b} for a, b in zip(starts[-(-begins // CODE)].tolist(), stops[ends // CODE - 1].tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("begins", pa.int64()), ("ends", pa.int64())])))


def repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """Like `repeated_spans`, for passages of so many words. White space parts words, and may differ."""
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    codes = F.transform(F.filter(F.split("text", r"\s+"), lambda w: w != ""), lambda w: F.hash(w))
    coded = store(docs.select("doc_id", codes.alias("codes")).where(F.size("codes") >= words).select("doc_id", _joined("codes").alias("text")), "repeats-coded")
    coded_spans = repeated_spans(coded, words * CODE)
    near, _ = divide(docs, coded_spans, "doc_id")
    found = store(near.join(coded_spans.hint("merge"), "doc_id").select("doc_id", _in_bytes("text", "spans").alias("spans")), "repeats-passages")
    release(coded, coded_spans)
    return found


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, spans_of: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    out = []
    for row, found in enumerate(spans_of):
        text = data[offsets[row]:offsets[row + 1]]
        if not found.is_valid:
            begins = ends = np.zeros(0, np.int64)
        else:
            begins, ends = _merged(*(found.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)))
        edges = np.concatenate([[0], np.column_stack([begins, ends]).ravel(), [len(text)]]).astype(np.int64)
        kept = b"".join(text[a:b].tobytes() for a, b in edges.reshape(-1, 2))
        out.append({"text": kept.decode("utf-8", "ignore"), "sha256": hashlib.sha256(kept).hexdigest(),
                    "removed": int((ends - begins).sum()), "runs": len(begins)})
    return pa.array(out, pa.struct([("text", pa.string()), ("sha256", pa.string()), ("removed", pa.int64()), ("runs", pa.int64())]))


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Take every repeated string of `length` bytes out of the texts, all copies alike.

    With `words`, repeated passages of at least so many words go too, however short their words are.

    Strings are judged on the input, overlaps count, and matches never cross
    documents. Returns the columns of docs and `cut`: the text that is left (a
    character cut in two goes), the sha256 of the bytes that are left, how many
    bytes went and in how many runs. A null text counts as empty. Documents must have
    unique ids; equal rows count as one document, and each is returned.
    """
    spans_name, cut = fresh(docs, "_spans"), fresh(docs, "cut")
    found = repeated_spans(docs, length)
    if words is not None:
        both = [found, repeated_passages(docs, words)]
        found = store(both[0].unionByName(both[1]).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeats-spans")
        release(*both)
    found = found.withColumnRenamed("spans", spans_name)
    near, far = divide(docs, found, "doc_id")
    text = F.coalesce("text", F.lit(""))
    near = near.join(found.hint("merge"), "doc_id", "left").withColumn(cut, _cut(text, spans_name)).select(*docs.columns, cut)
    return near.unionByName(far.withColumn(cut, F.struct(
        text.alias("text"), F.sha2(F.encode(text, "UTF-8"), 256).alias("sha256"), F.lit(0).cast("long").alias("removed"), F.lit(0).cast("long").alias("runs"))))
