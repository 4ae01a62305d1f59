"""Documents ranked for short texts by a search in trees of their terms.

Only terms of the searched items matter, so every document becomes a short vector of those that it
holds, rarest first, with how often each occurs. Documents that begin alike share a path in a
tree. Each branch knows how often its terms occur at most in one of its documents, and the least length of
these (as the number `m` of the score), which bounds every score below it. A depth-first
search skips the branches in which no document can still enter any item's best ones. As rare
terms weigh most, a branch without them ends soon.

Trees have a bounded number of documents; a task searches its trees one after the other, with the scores
to beat from those before, and hands on only its best documents for each item.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnaudit.llm.storage import release, store

BEST = 20
#: Runs of letters, digits and characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
#: Bytes that are split into terms at once.
PIECE = 2 ** 20
#: Documents of one tree, and of one group that is scored at once.
TREE, GROUP = 5_000, 250
#: Items and terms with which a block of items is full. Documents are read once for each block.
ITEMS, TERMS = 250, 20_000
#: Found scores that are gathered before the best are chosen.
FOUND = 50_000


def _pieces(text: bytes):
    """A text in parts that cut no term."""
    at = 0
    while at < len(text):
        rest = TERM.match(text, at + PIECE)
        end = rest.end() if rest else at + PIECE
        yield text[at:end].lower()
        at = end


def _vectors(ids: dict[bytes, int]):
    """For each document its number of terms, and which of ids it holds how often."""

    def run(batches):
        for batch in batches:
            totals, held = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                counts, total = Counter(), 0
                for piece in _pieces(text.as_py() or b""):
                    terms = TERM.findall(piece)
                    total += len(terms)
                    counts.update(map(ids.get, terms))
                counts.pop(None, None)
                totals.append(total)
                held.append(counts)
            lists = [pa.array([list(f(c)) for c in held], pa.list_(pa.int32())) for f in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return run


def _gain(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied with."""
    return (1_000_000_000 * times) // (1_000 * times + 12 * m)


class Search:
    """The best documents for each item among the trees that it is given.

    weights has a row for each term, rarest first, and a column for each item. All numbers are whole and below
    2**53, so the products of matrices are exact.
    """

    def __init__(self, weights: np.ndarray, best: int):
        self.weights, self.best = weights, best
        self.floor = np.ones(weights.shape[1])  # the least score that still counts
        self.found, self.waiting = [], 0

    def add(self, ids: list[int], paths: list[np.ndarray], times: list[np.ndarray], m: np.ndarray) -> None:
        """Search one tree. A document's path has its terms in order, times how often each occurs."""
        order = sorted(range(len(ids)), key=[p.astype(">i4").tobytes() for p in paths].__getitem__)
        self.ids, self.m = np.array(ids)[order], m[order]
        self.paths, self.times = [paths[k] for k in order], [times[k] for k in order]
        most = np.zeros(len(self.weights), np.int64)
        np.maximum.at(most, np.concatenate(paths), np.concatenate(times))
        gains = np.where(most > 0, _gain(np.maximum(most, 1), m.min()), 0)
        self.below = np.cumsum((self.weights * gains[:, None])[::-1], axis=0)[::-1]  # all from a term on
        branches = self._branches(0, len(ids), 0, np.zeros(len(self.floor)))
        while branches:
            branches += self._visit(*branches.pop())
        self._choose()

    def _branches(self, low: int, high: int, depth: int, bound: np.ndarray) -> list[tuple]:
        """The branches at a depth below which documents low to high lie, last one first."""
        nexts = np.array([p[depth] for p in self.paths[low:high]])
        edges = [0, *(np.nonzero(np.diff(nexts))[0] + 1).tolist(), len(nexts)]
        return [(low + a, low + b, depth, bound) for a, b in zip(edges[-2::-1], edges[:0:-1], strict=True)]

    def _visit(self, low: int, high: int, depth: int, bound: np.ndarray) -> list[tuple]:
        """Score the documents that end in a branch, and return the branches that go on. bound: of the terms above."""
        first, last = self.paths[low], self.paths[high - 1]
        if not (bound + self.below[first[depth]] >= self.floor).any():
            return []
        if low + 1 == high:
            self._score(low, high)
            return []
        both = min(len(first), len(last))
        other = np.nonzero(first[depth:both] != last[depth:both])[0]
        end = depth + int(other[0]) if len(other) else both
        stop = low
        while stop < high and len(self.paths[stop]) == end:
            stop += 1
        for at in range(low, stop, GROUP):
            self._score(at, min(stop, at + GROUP))
        if stop == high:
            return []
        times = np.maximum.reduce([t[depth:end] for t in self.times[stop:high]])
        return self._branches(stop, high, end, bound + _gain(times, self.m[stop:high].min()) @ self.weights[first[depth:end]])

    def _score(self, low: int, high: int) -> None:
        """Exact scores of documents with one path."""
        scores = _gain(np.stack(self.times[low:high]), self.m[low:high, None]) @ self.weights[self.paths[low]]
        row, item = np.nonzero(scores >= self.floor)
        self.found.append((item, self.ids[low + row], scores[row, item]))
        self.waiting += len(row)
        if self.waiting > FOUND:
            self._choose()

    def _choose(self) -> None:
        """Keep the best documents of each item; the last of them sets what others must reach."""
        item, doc, score = map(np.concatenate, zip(*self.found, strict=True)) if self.found else (np.zeros(0, int),) * 3
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept, last = rank < self.best, rank == self.best - 1
        self.floor[item[last]] = score[last]
        self.found, self.waiting = [(item[kept], doc[kept], score[kept])], 0


def _searched(weights: list[list[tuple[int, int]]], ranks: list[int], documents: int, length: int, best: int):
    """weights: for each item its terms' ranks and weights; ranks: of each term, the rarest first."""

    def run(batches):
        table, rank_of = np.zeros((len(ranks), len(weights))), np.array(ranks, np.int32)
        for item, row in enumerate(weights):
            for term, weight in row:
                table[term, item] = weight
        search, ids, paths, times, m = Search(table, best), [], [], [], []
        for batch in batches:
            for doc, n, held, counts in zip(*(batch.column(k) for k in range(4)), strict=True):
                path, often = rank_of[held.values.to_numpy()], counts.values.to_numpy().astype(np.int64)
                order = np.argsort(path)
                ids.append(doc.as_py())
                paths.append(path[order])
                times.append(often[order])
                m.append(75 + 25 * n.as_py() * documents // length)
                if len(ids) == TREE:
                    search.add(ids, paths, times, np.array(m))
                    ids, paths, times, m = [], [], [], []
        if ids:
            search.add(ids, paths, times, np.array(m))
        for item, doc, score in search.found:
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score.astype(np.int64))], names=["item", "doc_id", "score"])

    return run


def _blocks(items: DataFrame):
    """The items in blocks, each as (item_id, how often it holds each term)."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        terms = Counter(t for piece in _pieces((row["text"] or "").encode()) for t in TERM.findall(piece))
        if block and (len(block) == ITEMS or size + len(terms) > TERMS):
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms))
        size += len(terms)
    if block:
        yield block


def _rank_block(docs: DataFrame, block: list[tuple[object, Counter]], kind, best: int) -> DataFrame:
    names = sorted(set().union(*(terms for _, terms in block)))
    vectors = store(docs.mapInArrow(_vectors({t: k for k, t in enumerate(names)}), "doc_id long, n long, terms array<int>, counts array<int>"), "ranking-vectors")
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(map(tuple, vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    ranks = [0] * len(names)
    for place, k in enumerate(sorted(range(len(names)), key=lambda k: (holding.get(k, 0), k))):
        ranks[k] = place
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(k, 0) + 1))) for k, t in enumerate(names)}
    number = dict(zip(names, ranks, strict=True))
    weights = [[(number[t], weight[t] * times) for t, times in terms.items()] for _, terms in block]
    found = vectors.where(F.size("terms") > 0).mapInArrow(
        _searched(weights, ranks, documents, length, best), "item int, doc_id long, score long")
    found = store(found, "ranking-found")
    release(vectors)
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):  # many tasks share the rows of an item
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= best)
    ids = docs.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"item int, item_id {kind}")
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The documents that fit each item best.

    docs has doc_id (long) and text, items has item_id and text. Returns item_id, rank (from 1), doc_id and score, for each item its
    `best` documents with a score above 0; equal scores rank by doc_id.

    A document's score sums, over the item's terms with repeats, the term's weight (1000 times the logarithm of its rarity) times a
    gain that grows with its count in the document and falls with the document's length. All is in whole numbers.

    Null and empty texts have no terms and are never found. Documents without an id take no part. Repeated rows are
    documents and items of their own. Items are read in blocks, for each of which the documents are read once.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kind = items.schema["item_id"].dataType.simpleString()
    found = [_rank_block(docs, block, kind, best) for block in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
