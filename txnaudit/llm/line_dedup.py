"""Removal of repeated runs of lines by winnowing.

Of every `run` neighbouring lines the one with the least hash is chosen as a
fingerprint, so any repeated run of that many lines has a chosen line in each of its
copies. Only chosen lines that occur again are followed up: each is extended
both ways to the runs that hold it, and a run that an earlier place has too is
deleted. Longer repeats are chains of such runs. A line of at least `alone` bytes is a
run by itself, whatever its neighbours are; its window is one line, so it is its own fingerprint.

Runs are compared with their first place alone, which a minimum finds, so a line
that very many documents share makes no pairs. First places are stored before they are
joined back, so that Spark can split that join.

Texts are shuffled once, and only those that lose lines, in the same way whatever the size of the table.
All work on a text grows with its length, so a text may have any number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.storage import divide, fresh, release, store

RUN = 2
#: Bytes from which a single line is a run.
ALONE = 40


def _lines(text: Column) -> Column:
    """Lines with their line ends; empty lines belong to the one before."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?=[^\n])")


def repeated_lines(docs: DataFrame, run: int = RUN, alone: int = ALONE) -> DataFrame:
    """(doc_id, gone): the numbers, from 1, of the lines in runs that occurred earlier.

    Places are ordered by doc_id, then by line. See `remove_repeated_lines`.
    """
    bare = lambda x: F.rtrim(x, F.lit("\n"))
    parts = docs.where("doc_id is not null").select("doc_id", _lines(F.col("text")).alias("parts"))
    hashes = F.transform("parts", lambda x: F.when(bare(x) == "", F.xxhash64("doc_id")).otherwise(F.xxhash64(bare(x))))
    long = F.filter(F.transform("parts", lambda x, i: F.when(F.octet_length(bare(x)) >= alone, F.struct(F.xxhash64(F.lit(1), bare(x)).alias("hash"), (i + 1).alias("at")))), lambda x: x.isNotNull())
    lines = parts.select("doc_id", hashes.alias("lines"), long.alias("long"))
    n_runs = F.size("lines") - run + 1
    starts = F.slice(F.sequence(F.lit(1), F.greatest(n_runs, F.lit(1))), F.lit(1), F.greatest(n_runs, F.lit(0)))
    least = lambda j: -F.array_min(F.transform(F.sequence(j, j + run - 1), lambda i: F.struct(F.element_at("lines", i).alias("hash"), (-i).alias("at"))))["at"]
    chosen = F.array_distinct(F.transform(starts, least))
    around = lambda at: F.slice("lines", F.greatest(F.lit(1), at - run + 1), F.least(at, F.lit(run)) + run - 1)
    mark = lambda line, at, held, size: F.struct(line.alias("hash"), at.alias("at"), held.alias("around"), F.lit(size).alias("size"))
    found = F.concat(F.transform(chosen, lambda at: mark(F.element_at("lines", at), at, around(at), run)), F.transform("long", lambda c: mark(c["hash"], c["at"], F.slice("lines", c["at"], 1), 1)))
    marks = store(lines.select("doc_id", F.explode(found).alias("mark"))
                  .select("doc_id", "mark.*"), "lines-marks")
    again = store(marks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "lines-again")
    first = F.greatest(F.lit(1), F.col("at") - run + 1)
    runs = F.transform(F.sequence(F.lit(1), F.size("around") - run + 1), lambda k: F.struct((first + k - 1).alias("line"), F.slice("around", k, run).alias("run")))
    single = F.array(F.struct(F.col("at").alias("line"), F.concat(F.array("hash"), "around").alias("run")))
    places = store(marks.join(again, "hash").select("doc_id", "size", F.explode(F.when(F.col("size") == 1, single).otherwise(runs)).alias("r"))
                   .select("doc_id", "size", "r.line", F.xxhash64("r.run").alias("a"), F.xxhash64(F.lit(1), "r.run").alias("b")), "lines-places")
    earliest = store(places.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line")).alias("first")), "lines-earliest")
    later = places.join(earliest, ["a", "b"]).where(F.struct("doc_id", "line") > F.col("first"))
    gone = store(later.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line")).groupBy("doc_id").agg(F.collect_set("line").alias("gone")), "lines-gone")
    release(marks, again, places, earliest)
    return gone


def remove_repeated_lines(docs: DataFrame, run: int = RUN, alone: int = ALONE) -> DataFrame:
    """Delete every run of at least `run` lines that occurred earlier, in a document of smaller id or further up,
    and every single line of at least `alone` bytes that did.

    The first place of any line stays. Empty lines make no run and go with the line before them.
    Returns the columns of docs, text without the deleted lines (a null stays null), and `n_lines` and
    `n_removed`. Ids must be unique; equal rows count as one document. Rows without an id stay as they are.
    """
    gone, n_lines, n_removed = fresh(docs, "_gone"), fresh(docs, "n_lines"), fresh(docs, "n_removed")
    found = repeated_lines(docs, run, alone).withColumnRenamed("gone", gone)
    near, far = divide(docs, found, "doc_id")
    rest = [c for c in docs.columns if c != "text"]
    parts = fresh(docs, "_parts")
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size(parts)), gone), lambda i: F.element_at(parts, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    near = near.join(found.hint("merge"), "doc_id", "left").withColumn(parts, _lines(F.col("text"))).select(*rest, text.alias("text"), F.size(parts).alias(n_lines), F.coalesce(F.size(gone), F.lit(0)).alias(n_removed))
    far = far.select(*rest, "text", F.size(_lines(F.col("text"))).alias(n_lines), F.lit(0).alias(n_removed))
    return near.unionByName(far).select(*docs.columns, n_lines, n_removed)
