"""Standard license texts, whole, edited and in part, against a plain search."""

import math
import re

from txnaudit.llm import licenses
from txnaudit.llm.license_texts import TEXTS
from txnaudit.llm.licenses import scan_licenses

WHOLE = {t.label: t.text for t in TEXTS}


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def plain_search(texts):
    """Labels of the standard texts of which half is there, in pieces, found by trying every start."""
    docs = [split(t) for t in texts]
    entries, parts = licenses._entries(TEXTS)
    weight = {w: math.log((1 + len(docs)) / (1 + sum(w in d for d in docs))) + 1e-3 for e in entries for w in e.words}
    total = lambda words: sum(weight[w] for w in words)
    out = []
    for doc in docs:
        labels, joined = [], f" {' '.join(doc)} "
        for text, part in zip(TEXTS, parts, strict=True):
            have = 0
            for k in part.pieces:
                words = entries[k].words
                looked_up = licenses._heaviest(words, weight, licenses.LOOKED_UP)
                best = max((sum(weight[words[i]] for i in looked_up if 0 <= at + i < len(doc) and doc[at + i] == words[i])
                            for at in range(-len(words), len(doc))), default=0)
                have += total(words) * (best >= licenses.AGREE * total(words))
            all_words = total(w for k in part.pieces for w in entries[k].words)
            if have >= licenses.PART * all_words and f" {text.holds} " in joined and not (text.lacks and f" {text.lacks} " in joined):
                labels.append(text.label)
        out.append(",".join(sorted(labels)))
    return out


def test_whole_edited_and_partial_copies(spark):
    """Made-up files: texts with comment signs, other names, left-out and added words, halves and short quotations."""
    prose = [f"Plain made-up words {k} about the use of a program, and of any copy or part of it." for k in range(30)]
    changed = WHOLE["bsd-3"].replace("the copyright holder nor", "Example Institute nor").replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE INSTITUTE")
    cases = [*((f"Copyright 2020 Nobody\n{text}\nint main;", label) for label, text in WHOLE.items()),
             ("# " + WHOLE["mit"].replace("\n", "\n# "), "mit"), (changed, "bsd-3"), (re.sub(r"\bthe\b", "this", WHOLE["isc"]), "isc"),
             (" ".join(WHOLE["zlib"].split()[30:]), "zlib"), (" ".join(WHOLE["mit"].split()[:110]), "mit"), (" ".join(WHOLE["mit"].split()[:20]), ""),
             (" ".join(reversed(WHOLE["mit"].split())), ""), (WHOLE["mit"] + WHOLE["zlib"], "mit,zlib"), (None, ""), ("", ""), ("word " * 50_000 + WHOLE["isc"], "isc")]
    texts = [text for text, _ in cases] + prose
    rows = sorted(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [r.full_texts for r in rows] == [label for _, label in cases] + [""] * len(prose)
    short = [k for k, t in enumerate(texts) if len(t or "") < 10_000]
    assert all(set(r.full_texts.split(",")) <= {"", *r.labels.split(",")} and (r.score > 0) == bool(r.labels) for r in rows)
    assert [r.full_texts for r in sorted(scan_licenses(spark.createDataFrame([(k, texts[k]) for k in short], "doc_id long, text string")).collect())] == plain_search([texts[k] for k in short])


def test_notices_alone(spark):
    docs = spark.createDataFrame([(1, "under the mit license"), (2, WHOLE["isc"])], "doc_id long, text string")
    assert [(r.labels, r.full_texts) for r in sorted(scan_licenses(docs, texts=[]).collect())] == [("mit", ""), ("", "")]
