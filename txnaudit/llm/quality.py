"""Text quality by a factorisation machine.

A text's features are its hashed words and its structure: how long it is, and which
shares of it are capitals, digits, blanks, signs and so on, each share as one of a few
steps. The machine weighs every feature and, through a short vector for each, every pair
of features. The sum over pairs is half the square of the vectors' sum less the sum of their
squares, so scoring takes time in proportion to the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.arrow import parts, utf8
from txnaudit.llm.shingles import Words
from txnaudit.llm.storage import fresh

#: Buckets of hashed words, and steps of each measure of structure.
BUCKETS, STEPS = 4096, 16
#: Labelled rows used for fitting at most, chosen by a hash of their ids.
SAMPLE = 10_000
FACTORS, ROUNDS, BATCH, RATE, DECAY = 6, 12, 64, 0.1, 1e-4
THRESHOLD = 0.3

#: Kinds of bytes: capitals, small letters, digits, blanks, line ends, full stops and commas, quotes and brackets, other signs, the rest.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\r\n", b".,", b"'\"()[]{}-:;?", b"!#$%&*+/<=>@\\^_`|~"]
KIND = np.full(256, len(KINDS), np.uint8)
for _k, _bytes in enumerate(KINDS):
    KIND[list(_bytes)] = _k


def _structure(kinds: np.ndarray, words: int, distinct: int, lines: int) -> np.ndarray:
    """Which step each measure is on: shares on a logarithmic scale, counts by their doublings."""
    size = max(1, int(kinds.sum()))
    shares = np.concatenate([kinds / size, [distinct / max(1, words), kinds[0] / max(1, kinds[0] + kinds[1])]])
    steps = np.where(shares > 0, STEPS - 1 + 2 * np.log2(np.maximum(shares, 1e-9)), 0)
    counts = np.log2([1 + size, 1 + words, 1 + size / max(1, words), 1 + size / max(1, lines)])
    return np.clip(np.concatenate([steps, counts]), 0, STEPS - 1).astype(np.int64)


MEASURES = len(KINDS) + 1 + 2 + 4
FEATURES = BUCKETS + MEASURES * STEPS


def features(words: Words, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts in a row, their values, and where each text's begin."""
    hashes, starts = words.hashes(data, offsets)
    found, values = [], []
    for row in range(len(offsets) - 1):
        kinds = np.bincount(KIND[data[offsets[row]:offsets[row + 1]]], minlength=len(KINDS) + 1)
        mine = hashes[starts[row]:starts[row + 1]]
        bucket = np.unique(mine & np.uint64(BUCKETS - 1)).astype(np.int64)
        steps = _structure(kinds, len(mine), len(bucket), int(kinds[4]) + 1)
        found += [bucket, BUCKETS + np.arange(MEASURES) * STEPS + steps]
        values += [np.full(len(bucket), 1 / np.sqrt(max(1, len(bucket)))), np.full(MEASURES, 1 / np.sqrt(MEASURES))]
    begins = np.cumsum([0, *(len(a) + MEASURES for a in found[::2])])
    return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*values, np.zeros(0)]), begins


@dataclass
class Machine:
    """Weights of a factorisation machine."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, found: np.ndarray, values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row its log odds; each feature's vector times its value; and their sums."""
        scaled = self.factors[found] * values[:, None]
        sums = np.add.reduceat(scaled, begins[:-1])
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, begins[:-1])).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[found] * values, begins[:-1]) + pairs, scaled, sums


def fit(found: np.ndarray, values: np.ndarray, begins: np.ndarray, labels: np.ndarray, seed: int = 1) -> Machine:
    """Fit by steps down the slope of the log loss, each weight's steps shrinking as it moves."""
    rng = np.random.default_rng(seed)
    machine = Machine(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS)))
    moved = [1e-6, np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)]
    for _ in range(ROUNDS if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            sizes = begins[rows + 1] - begins[rows]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            place = np.repeat(begins[rows] - starts[:-1], sizes) + np.arange(starts[-1])
            mine, x = found[place], values[place]
            logits, scaled, sums = machine.logits(mine, x, starts)
            error = (1 / (1 + np.exp(-logits)) - labels[rows]) / len(rows)
            each = np.repeat(error, sizes) * x
            used, where = np.unique(mine, return_inverse=True)
            slope = np.bincount(where, each, len(used)) + DECAY * machine.weights[used]
            pull = each[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            slopes = np.stack([np.bincount(where, pull[:, f], len(used)) for f in range(FACTORS)], axis=1) + DECAY * machine.factors[used]
            moved[0] += error.sum() ** 2
            moved[1][used] += slope ** 2
            moved[2][used] += slopes ** 2
            machine.bias -= RATE * error.sum() / np.sqrt(moved[0])
            machine.weights[used] -= RATE * slope / np.sqrt(moved[1][used])
            machine.factors[used] -= RATE * slopes / np.sqrt(moved[2][used])
    return machine


def _featured(batches):
    words = Words()
    for batch in parts(batches):
        found, values, begins = features(words, *utf8(batch.column(0)))
        begins = begins.astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(begins, pa.array(found)), pa.ListArray.from_arrays(begins, pa.array(values)), batch.column(1)], names=["found", "values", "label"])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on labelled documents that are not held out, at most 10,000 of them.

    labels has doc_id and quality, 0 or 1; other values are left out. Without labels every score is one half.
    """
    chosen = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    table = rows.mapInArrow(_featured, "found array<long>, values array<double>, label double").toArrow()
    found, values = (table.column(k).combine_chunks() for k in (0, 1))
    sizes = np.array(found.value_lengths().to_pylist(), np.int64)
    return fit(found.flatten().to_numpy(), values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), table.column(2).to_numpy())


def _scorer(machine: Machine):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words = Words()
        found = [machine.logits(*features(words, *utf8(texts.slice(at, 500))))[0] for at in range(0, len(texts), 500)]
        return pa.array(1 / (1 + np.exp(-np.concatenate([*found, np.zeros(0)]))))

    return score


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """Add `score`, from 0 to 1 and higher for better texts, and `predicted`, 1 if it is at least 0.3.

    A null text counts as empty.
    """
    score, predicted = fresh(docs, "score"), fresh(docs, "predicted")
    return docs.withColumn(score, _scorer(machine)("text")).withColumn(predicted, (F.col(score) >= THRESHOLD).cast("int"))
