"""Near duplicates by bottom-k sketches.

One hash function orders the word shingles of all documents. A document's sketch is
its `SKETCH` least ones. Inverted lists of these values bring together documents that may
be alike: two that share three quarters of their shingles share at least `SHARED` of the 64
least but for about one pair in a million, so each document needs to enter only its
rarest lists, and common passages make no long ones.

No list is turned into all of its pairs. Documents with equal sets count as one.
The others are first compared with the member of their lists that has the fewest values
of its own, most likely the original of its copies, and linked documents form groups. In lists
that still hold several groups, the members outside the largest one are compared with a few of its documents,
twice. So a large group of copies joins up before those that are still outside are
compared with all others: by a print of 1024 bits, by an estimate from the union of both sketches, and
above that by their full sets. What is counted by list is stored before it is joined
back, so that Spark can split the join of a long list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnaudit.llm.arrow import parts, utf8
from txnaudit.llm.shingles import Words
from txnaudit.llm.storage import divide, release, store
from txnaudit.operators.components import connected_components

WORDS, PERCENT = 5, 75
SKETCH, SHARED = 64, 31
#: Estimates this far below the threshold are given up: five standard errors of a sketch.
SLACK = 0.27
#: Documents of the largest group of a list that the others in it are compared with each turn, and turns.
HUBS, TURNS = 16, 2
#: A document's print has a bit for each of 1024 remainders of its hashes. Two prints differ in no more bits than the
#: sets have shingles that only one of them holds, so they rule pairs out without error.
PRINT = [f"print_{k}" for k in range(16)]
SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, " + ", ".join(f"{x} long" for x in PRINT)


def _print(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * len(PRINT), np.uint8)
    bits[(hashes % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _sketches(size: int):
    def run(batches):
        words = Words()
        for batch in parts(batches):
            sets = words.shingles(*utf8(batch.column(1)), size)
            whole = [(len(s), int(s.sum().view(np.int64)), int(np.bitwise_xor.reduce(s * (s | np.uint64(1))).view(np.int64)) if len(s) else 0) for s in sets]
            counts, one, two = zip(*whole, strict=True) if whole else ((), (), ())
            least = [s[:SKETCH].view(np.int64) for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in least])]).astype(np.int32)
            values = np.concatenate(least) if least else np.zeros(0, np.int64)
            prints = np.array([_print(s) for s in sets]).reshape(-1, len(PRINT))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(values)),
                 *(pa.array(np.ascontiguousarray(x)) for x in prints.T)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", *PRINT])

    return run


def _alike(size: int, percent: int):
    """Of pairs of texts, those whose full sets overlap enough."""

    def run(batches):
        words = Words()
        for batch in parts(batches):
            keep = []
            for a, b in zip(words.shingles(*utf8(batch.column(2)), size), words.shingles(*utf8(batch.column(3)), size), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough. The table of pairs is released."""
    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    near, _ = divide(docs, named, "doc_id")
    first = near.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = near.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    texts = pairs.hint("merge").join(first, "a").hint("merge").join(second, "b").select("a", "b", "text_a", "text_b")
    links = store(texts.mapInArrow(_alike(size, percent), "a long, b long"), "near-dups-links")
    release(pairs)
    return links


def _lists(sets: DataFrame) -> DataFrame:
    """(value, doc_id, alone): the lists that each document enters, those of its rarest values, and how many values only it has."""
    kept = F.least("n_shingles", F.lit(SKETCH)).cast("int")
    rows = sets.select("doc_id", kept.alias("kept"), F.explode("sketch").alias("value"))
    common = store(rows.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1"), "near-dups-common")
    mine = Window.partitionBy("doc_id")
    rows = rows.join(common, "value").withColumn("alone", F.col("kept") - F.count("*").over(mine)).withColumn(
        "rank", F.row_number().over(mine.orderBy("docs", "value")))
    need = F.least(F.lit(SHARED), F.ceil(F.col("kept") * PERCENT / 100))
    lists = store(rows.where(F.col("alone") + F.col("rank") <= F.col("kept") - need + 1).select("value", "doc_id", "alone"), "near-dups-lists")
    release(common)
    return lists


def _first_pairs(lists: DataFrame) -> DataFrame:
    """Each document with the one that it meets most often among members chosen from its lists, which have few values of their own."""
    order = F.shiftleft(F.col("alone").cast("long"), 40) + F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 40))
    chosen = store(lists.groupBy("value").agg(F.min_by("doc_id", order).alias("b")), "near-dups-chosen")
    met = lists.join(chosen, "value").where("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b").count()
    pairs = store(met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")), "near-dups-pairs")
    release(chosen)
    return pairs


def _mixed(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """(value, doc_id, component, largest): the lists that still hold several groups, and the largest of these in each."""
    rows = lists.select("value", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = store(rows.withColumn("component", F.coalesce("component", "doc_id")), "near-dups-members")
    largest = store(rows.groupBy("value", "component").count().groupBy("value").agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("value", "largest"), "near-dups-largest")
    mixed = store(rows.join(largest, "value"), "near-dups-mixed")
    release(rows, largest)
    return mixed


def _plausible() -> Column:
    """Whether the sizes and prints of two documents allow for enough overlap."""
    differ = sum((F.bit_count(F.col(f"{c}_of_a").bitwiseXOR(F.col(c))) for c in PRINT), F.lit(0))
    sizes = 100 * F.least("n_shingles_of_a", "n_shingles") >= PERCENT * F.greatest("n_shingles_of_a", "n_shingles")
    return sizes & (differ * (100 + PERCENT) <= (F.col("n_shingles_of_a") + F.col("n_shingles")) * (100 - PERCENT))


def _as_a(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"doc_id": "a"} | {c: f"{c}_of_a" for c in ("component", "n_shingles", "values", *PRINT)})


def _hub_pairs(mixed: DataFrame, sets: DataFrame, turn: int) -> DataFrame:
    """Each document outside the largest group of a list with a few documents of that group, other ones each turn."""
    order = F.xxhash64("doc_id", F.lit(turn))
    hubs = mixed.where("component = largest").groupBy("value", F.pmod(order, F.lit(HUBS))).agg(F.min_by("doc_id", order).alias("b"))
    pairs = mixed.where("component != largest").join(hubs, "value").select(F.col("doc_id").alias("a"), "b").distinct()
    facts = sets.select("doc_id", "n_shingles", *PRINT)
    return store(pairs.join(_as_a(facts), "a").join(facts.withColumnRenamed("doc_id", "b"), "b").where(_plausible()).select("a", "b"), "near-dups-pairs")


def _other_pairs(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different groups that share a list and whose sketches are enough alike."""
    entered = mixed.groupBy("doc_id").agg(F.sort_array(F.collect_list("value")).alias("values"))
    facts = store(sets.select("doc_id", "n_shingles", *PRINT).join(entered, "doc_id"), "near-dups-facts")
    rows = mixed.join(facts, "doc_id")
    a = _as_a(rows.where("component != largest").drop("largest"))
    new = (F.col("component_of_a") != F.col("component")) & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("doc_id")))
    once = F.array_min(F.array_intersect("values_of_a", "values")) == a["value"]
    candidates = store(a.join(rows, (a["value"] == rows["value"]) & new & _plausible() & once).select("a", F.col("doc_id").alias("b")), "near-dups-candidates")
    pairs = candidates
    for k in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"sketch_{k}")), k)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    pairs = store(pairs.where(F.size(both) >= (PERCENT / 100 - SLACK) * F.size(union)).select("a", "b"), "near-dups-pairs")
    release(facts, candidates)
    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by three quarters or more of their five-word shingles.

    Returns for each row of docs its doc_id, n_shingles (distinct ones), component_id (the
    least doc_id that it can reach over links) and kept (whether that is its own).
    A text with fewer words counts as one shingle; texts that are null or have no
    words link with nothing. Ids must be unique; equal rows count as one document.
    Rows without an id take no part and are kept.
    """
    docs = docs.select("doc_id", "text")
    sketches = store(docs.mapInArrow(_sketches(WORDS), SKETCHES), "near-dups-sketches")
    identity = ["n_shingles", "set_a", "set_b"]
    classes = store(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*identity).agg(F.min("doc_id").alias("first")), "near-dups-classes")
    sets = sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = store(sets, "near-dups-sets")
    lists = _lists(sets)
    links = _verified(_first_pairs(lists), docs, WORDS, PERCENT)
    for turn in range(TURNS + 1):
        mixed = _mixed(lists, connected_components(links))
        more = _verified(_hub_pairs(mixed, sets, turn) if turn < TURNS else _other_pairs(mixed, sets), docs, WORDS, PERCENT)
        release(mixed)
        links = links.unionByName(more)
    release(sets, lists)
    groups = connected_components(links).withColumnRenamed("node", "first")
    component = classes.join(groups, "first", "left").select(*identity, F.coalesce("component", "first").alias("component"))
    found = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return sketches.select("doc_id", *identity).join(component, identity, "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), found.eqNullSafe(F.col("doc_id")).alias("kept"))
