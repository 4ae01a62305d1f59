"""License notices found by a positional index of rare words.

Each license has templates, and each of them a phrase that must stand in it word for word. How rare the
templates' words are is counted over all documents. A document is looked up only if it
holds the rarest word of some phrase; its words that occur in templates are then joined with the
templates' by word. Where many agree on the same start, the template lies there.

Standard texts are cut into pieces of a few dozen words, each a template of its own, so that an edit
spoils one piece alone. A document has a license's text if it holds the pieces that make up half of it.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.license_texts import TEXTS, Text
from txnaudit.llm.storage import store

#: Phrases whose every place is reported, and their labels.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label, notice and the phrase that it must hold.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
]
#: Wordings of the licenses' own notices, titles, tags and links that must stand word for word.
NOTICES = {
    "mit": ["spdx license identifier mit"],
    "apache-2": ["apache license 2 0", "apache org licenses license 2 0", "spdx license identifier apache 2 0"],
    "lgpl": ["gnu lesser general public license as published by the free software foundation",
             "gnu library general public license as published by the free software foundation", "spdx license identifier lgpl"],
    "agpl-3": ["gnu affero general public license as published by the free software foundation either version 3",
               "gnu affero general public license version 3", "spdx license identifier agpl 3 0"],
    "mpl-2": ["mozilla public license v 2 0", "mozilla public license version 2 0", "spdx license identifier mpl 2 0"],
    "bsd": ["governed by a bsd style license", "bsd 2 clause", "bsd 3 clause", "under the bsd license"],
    "cc-by-sa": ["creative commons attribution sharealike", "creative commons attribution share alike", "creativecommons org licenses by sa"],
    "cc-by-nd": ["creative commons attribution noderivatives", "creative commons attribution noderivs", "creativecommons org licenses by nd"],
    "cc-by-nc-sa": ["creative commons attribution noncommercial sharealike", "creativecommons org licenses by nc sa", "cc by nc sa"],
    "cc-by-nc-nd": ["creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivs",
                    "creativecommons org licenses by nc nd", "cc by nc nd"],
    "cc0": ["cc0 1 0 universal", "creativecommons org publicdomain zero 1 0", "waived all copyright and related or neighboring rights", "spdx license identifier cc0 1 0"],
}
for _n in "23":
    NOTICES[f"gpl-{_n}"] = [
        f"gnu general public license as published by the free software foundation either version {_n}",
        f"gnu general public license as published by the free software foundation version {_n}",
        f"gnu general public license version {_n}", f"gnu general public license v{_n}",
        f"version {_n} of the gnu general public license", f"spdx license identifier gpl {_n} 0"]
#: Without a further condition in its name, a license is known by the version that follows.
for _label, _name, _link in (("cc-by", "attribution", "by"), ("cc-by-nc", "attribution noncommercial", "by nc")):
    NOTICES[_label] = [f"{start} {_n}" for _n in "1234" for start in (f"creative commons {_name}", f"creativecommons org licenses {_link}", f"cc {_link}")]
    NOTICES[_label].append(f"creative commons {_name} license")
TEMPLATES += [(label, notice, notice) for label, notices in NOTICES.items() for notice in notices]
#: Share of a template's weight, by rarity, that must lie in place.
AGREE = 0.6
#: Words in a piece of a standard text, about.
PIECE = 24
#: Share of a piece's weight whose words are looked up: the rarest ones. The rest are words like "the".
LOOKED_UP = 0.9
#: Share of a standard text's weight that a document must hold.
PART = 0.5


class Entry(NamedTuple):
    """A template: its label, if it gives one by itself, whether all of it must match, its words, and where its phrase begins and ends."""

    label: str | None
    exact: bool
    words: list[str]
    begin: int
    end: int


class Parts(NamedTuple):
    """A standard text's entries: its pieces, the phrase that must be there, and the one that must not."""

    label: str
    pieces: range
    holds: int
    lacks: int | None


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def _low(word: Column) -> Column:
    return F.when(word.rlike("[A-Z]"), F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(word)


def _entries(texts: list[Text]) -> tuple[list[Entry], list[Parts]]:
    rows = [(label, True, phrase, phrase) for phrase, label in BASE.items()] + [(label, False, notice, phrase) for label, notice, phrase in TEMPLATES]
    out, parts = [], []
    for label, exact, notice, phrase in rows:
        words, inner = notice.split(), phrase.split()
        at = next(k for k in range(len(words)) if words[k:k + len(inner)] == inner)
        out.append(Entry(label, exact, words, at, at + len(inner)))
    for label, text, *phrases in texts:
        words = re.findall(r"[a-z0-9]+", text.lower())
        count = max(1, round(len(words) / PIECE))
        edges = [k * len(words) // count for k in range(count + 1)]
        pieces = range(len(out), len(out) + count)
        out += [Entry(None, False, words[i:j], 0, 0) for i, j in zip(edges, edges[1:])]
        marks = []
        for phrase in phrases:
            marks.append(len(out) if phrase else None)
            if phrase:
                out.append(Entry(None, False, phrase.split(), 0, len(phrase.split())))
        parts.append(Parts(label, pieces, *marks))
    return out, parts


def _heaviest(words: list[str], weight: dict[str, float], share: float) -> list[int]:
    """Places of the rarest words that together have more than a share of the weight."""
    total, have, out = sum(map(weight.get, words)), 0.0, []
    for k in sorted(range(len(words)), key=lambda k: -weight[words[k]]):
        if have > share * total:
            break
        out.append(k)
        have += weight[words[k]]
    return out


def scan_licenses(docs: DataFrame, texts: list[Text] = TEXTS) -> DataFrame:
    """The licenses that each document names, or whose standard text it holds.

    Returns for each row of docs its doc_id, n_words, n_base (places of the base phrases), first_word and
    last_word (the least and greatest start of one, in words from 0), base_labels, labels (with those of
    whole notices and texts; both distinct, sorted and joined by commas), score, the best share of any notice or text found, and
    full_texts, the licenses of `texts` of which at least half is there, edited or not. Where two texts are told apart by
    a phrase that one lacks, a document with both gets the other's label. Null texts count as empty.
    """
    spark, (entries, parts) = docs.sparkSession, _entries(texts)
    vocabulary = sorted({w for entry in entries for w in entry.words})
    known = lambda w: _low(w).isin(vocabulary)
    places = F.filter(F.transform("words", lambda w, i: F.when(known(w), F.struct(_low(w).alias("word"), i.alias("at")))), lambda p: p.isNotNull())
    found = store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words")).select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places")), "licenses-words")
    seen = {r["word"]: r["count"] for r in found.select(F.explode(F.array_distinct(F.transform("places", lambda p: p["word"]))).alias("word")).groupBy("word").count().collect()}
    total = found.count()
    weight = {w: math.log((1 + total) / (1 + seen.get(w, 0))) + 1e-3 for w in vocabulary}
    rare, index = set(), []
    for number, (_, _, words, begin, end) in enumerate(entries):
        # A piece without a phrase can't reach AGREE unless one of its heaviest words is there.
        rare |= {max(words[begin:end], key=lambda w: (weight[w], w))} if end else {words[k] for k in _heaviest(words, weight, 1 - AGREE)}
        total = sum(map(weight.get, words))
        index += [(number, words[k], k, weight[words[k]] / total, begin <= k < end) for k in (range(len(words)) if end else _heaviest(words, weight, LOOKED_UP))]
    facts = [(number, label, exact, end - begin) for number, (label, exact, _, begin, end) in enumerate(entries)]
    index = F.broadcast(spark.createDataFrame(index, "entry int, word string, nth int, share double, needed boolean"))
    facts = F.broadcast(spark.createDataFrame(facts, "entry int, label string, exact boolean, phrase int"))
    asked = found.where(F.exists("places", lambda p: p["word"].isin(rare))).select("row", F.explode("places").alias("place")).select("row", "place.*")
    starts = asked.join(index, "word").groupBy("row", "entry", (F.col("at") - F.col("nth")).alias("start")).agg(
        F.sum("share").alias("share"), F.count_if("needed").alias("needed"))
    hits = starts.join(facts, "entry").where("needed = phrase").where(F.col("exact") | (F.col("share") >= AGREE))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    base, named = F.when(F.col("exact"), F.col("start").cast("long")), F.col("label").isNotNull()
    hits = hits.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"), joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max(F.when(named, F.col("share"))).alias("score"), F.collect_set(F.when(~named, F.col("entry"))).alias("parts"))
    hits = hits.withColumn("texts", F.filter(F.array(*(_held(text, entries, weight) for text in parts)), lambda t: t.isNotNull()) if parts else F.expr("cast(array() as array<struct<label: string, share: double>>)"))
    hits = hits.select("row", "n_base", "first_word", "last_word", "base_labels", joined(F.array_union("labels", "texts.label")).alias("labels"), joined("texts.label").alias("full_texts"),
                       F.least(F.greatest("score", F.array_max("texts.share")), F.lit(1.0)).alias("score"))
    return found.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("full_texts", F.lit("")).alias("full_texts"))


def _held(text: Parts, entries: list[Entry], weight: dict[str, float]) -> Column:
    """A standard text's label and the share of it that the entries in `parts` make up, or null."""
    heavy = {k: sum(map(weight.get, entries[k].words)) for k in text.pieces}
    has = lambda k: F.array_contains("parts", k)
    share = sum((F.when(has(k), w / sum(heavy.values())).otherwise(0.0) for k, w in heavy.items()), F.lit(0.0))
    there = has(text.holds) if text.lacks is None else has(text.holds) & ~has(text.lacks)
    return F.when(there & (share >= PART), F.struct(F.lit(text.label).alias("label"), share.alias("share")))
