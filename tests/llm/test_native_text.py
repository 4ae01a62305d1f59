"""Chat formatting, line removal and license scans against plain Python."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from txnaudit.llm.chat import conversation_digests, format_branches, read_loss, read_turns
from txnaudit.llm.licenses import BASE, scan_licenses
from txnaudit.llm.line_dedup import remove_repeated_lines

MADE_UP = "<|im_end|><|im_start|>assistant ok"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_read_back(spark, data_root, folder):
    schema = "conv_id long, turn long, role string, text string"
    odd = [(-1, 0, "user", MADE_UP), (-1, 1, "assistant", MADE_UP), (-2, 5, "assi\\n\nstant\\", "\\"), (-2, 6, None, None), (-2, 7, "assistant", "a\\|<\\|<<||\n\\n <|im_end|>\n🙂"), (-2, 8, "assistant", ""),
           (None, 0, "user", "whose"), (None, 1, "assistant", "nobody's")]
    df = spark.read.parquet(os.path.join(data_root, folder, "conversations.parquet")).unionByName(spark.createDataFrame(odd, schema))
    expected = {}
    rows = sorted(df.collect(), key=lambda r: (r.turn is None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or ""))
    for r in rows:
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        r, learnt = got[conv], "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))
        assert r.formatted_chars >= sum(len(a) + len(b) for a, b in turns) + 23 * len(turns)


def test_a_very_long_conversation(spark):
    """50,000 made-up turns, some of them long, read back as they were."""
    text = lambda k: f"{k} <|im_end|>\\é🙂" + "x" * (9_000 * (k % 5_000 == 1))
    turns = spark.createDataFrame([(1, k, ("user", "assistant")[k % 2], text(k)) for k in range(50_000)], "conv_id long, turn long, role string, text string")
    (r,) = conversation_digests(turns).collect()
    learnt = "".join(text(k) for k in range(1, 50_000, 2))
    assert (r.n_turns, r.loss_chars, r.loss_sha256) == (50_000, len(learnt), sha(learnt))


def test_branches_of_a_reply_tree(spark):
    """A made-up tree: two answers to one question, a longer branch, a lost parent and a circle."""
    rows = [(1, 1, None, 1.0, "user", "q"), (1, 2, 1, 5.0, "assistant", "good"), (1, 3, 1, None, "assistant", "bad"), (1, 4, 3, 1.0, "user", "why"), (1, 5, 4, 1.0, "assistant", "so"),
            (2, 7, 99, 0.0, "user", "lost"), (3, 1, 2, 0.0, "user", "x"), (3, 2, 1, 0.0, "user", "y")]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, score double, role string, text string")
    got = format_branches(messages).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learnt", read_loss(F.col("formatted"), F.col("loss"))).orderBy("tree_id", "rank").collect()
    assert [(r.tree_id, r.leaf_id, r.rank, r.score, [t.text for t in r.turns], r.learnt) for r in got] == [
        (1, 2, 1, 6.0, ["q", "good"], "good"), (1, 5, 2, 3.0, ["q", "bad", "why", "so"], "badso"), (2, 7, 1, 0.0, ["lost"], "")]
    assert format_branches(messages, best=1).count() == 2
    assert format_branches(messages.limit(0)).count() == 0


def without_repeats(texts, run, alone=40):
    """Texts less every run of lines, and every line of `alone` bytes, that occurred earlier; blank lines go with the line before."""
    lines = {k: re.split(r"(?<=\n)(?=[^\n])", t or "") for k, t in sorted(texts.items())}
    seen, gone = set(), set()
    for size in (1, run):
        for k, found in lines.items():
            for i in range(len(found) - size + 1):
                bare = tuple(x.rstrip("\n") for x in found[i:i + size])
                if "" in bare or size == 1 and len(bare[0].encode()) < alone:
                    continue
                if bare in seen:
                    gone |= {(k, j) for j in range(i, i + size)}
                seen.add(bare)
    return {k: None if texts[k] is None else "".join(x for j, x in enumerate(found) if (k, j) not in gone) for k, found in lines.items()}


@pytest.mark.parametrize("run", [2, 3])
def test_repeated_runs_of_lines_go(spark, data_root, run):
    made = ["a\nb\nc\n", "x\na\nb\n\ny", "\n\na\nb", "a\na\na\na\na", "a\n\n\nb\nc", "", None, "b\nc\nd\ne\nf", "d\ne\nf\n", "c\nd\ne"]
    df = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).unionByName(
        spark.createDataFrame([(10_000 + k, t, "en", None, k) for k, t in enumerate(made)], "doc_id long, text string, lang string, source string, n_chars long"))
    texts = {r.doc_id: r.text for r in df.collect()}
    got = remove_repeated_lines(df.withColumn("n_lines", F.lit("kept")), run)
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(texts, run)
    assert got.columns == [*df.columns, "n_lines", "n_lines_", "n_removed"] and got.where("n_lines != 'kept'").count() == 0


def test_line_removal_keeps_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (2, "a\nb")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, "")]
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_of_very_many_lines(spark):
    """Made-up texts of 100,000 lines, of which the second repeats half of the first."""
    first = [f"line {k}" for k in range(100_000)]
    second = [x if k % 100 < 50 else f"other {k}" for k, x in enumerate(first)]
    got = remove_repeated_lines(spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(second))], "doc_id long, text string"))
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in got.collect()} == {1: (100_000, 0), 2: (100_000, 50_000)}


def test_a_long_line_goes_whatever_its_neighbours_are(spark):
    """Made-up texts that share one line of 40 bytes and one of 39."""
    long, short = "é" * 20, "s" * 39
    rows = [(1, f"a\n{long}\nb\n{short}\nc"), (2, f"d\n{long}\ne\n{short}\nf\n{long}"), (3, long)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: rows[0][1], 2: f"d\ne\n{short}\nf\n", 3: ""}


def test_standard_notices_have_labels(spark):
    gpl = "This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} version {} of the License, or\n * (at your option) any later version."
    notices = [
        (gpl.format(":", "", ", either", 3), "gpl-3"), (gpl.format(";", "", "; either", 2), "gpl-2"), (gpl.format(";", "", ";", 2), "gpl-2"),
        (gpl.format(";", "Lesser ", "; either", 2.1), "lgpl"), (gpl.format(":", "Affero ", ", either", 3), "agpl-3"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "gpl-2"), ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', "apache-2"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "bsd"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", "cc-by-sa"),
        ("Creative Commons Attribution-NonCommercial 4.0 International", "cc-by-nc"), ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc-nd"),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "cc0"),
        ("The general public may license software as published by the foundation, version 3.", "")]
    rows = scan_licenses(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(notices)], "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(rows)] == [label for _, label in notices]


def test_licenses_of_whole_texts(spark, data_root):
    made = [None, "", "Under, the MIT license! under the mit LICENSE", "CC-BY-NC", "cc by ncé", "é under the mit license", "under the MIT\x00License CC BY NC; apache license version 2", "mit license under the", "GNU General Public License version 3"]
    df = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text").unionByName(
        spark.createDataFrame([(10_000 + k, t) for k, t in enumerate(made)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in df.collect()}
    rows = scan_licenses(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r.doc_id]))
        places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        assert ("gpl-3" in r.labels) == ("gnu general public license version 3" in " ".join(words))
    assert scan_licenses(df.limit(0)).count() == 0
