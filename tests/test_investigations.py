"""Control back-tests and vendor ranks against plain versions."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnaudit.operators import investigations as IV
from txnaudit.operators import rules as R
from txnaudit.plans import queries as Q
from txnaudit.schemas import VALIDATED_TRANSACTIONS

REVIEWS = "review_id string, transaction_id string, rule_name string, decision string, reviewed_at timestamp"


def typed_rows(spark, rows):
    """Rows given as (transaction, vendor, invoice, cost center)."""
    day = dt.date(2026, 1, 1)
    return spark.createDataFrame([(t, None, v, Decimal(1), None, c, None, i, None, None, None, day) for t, v, i, c in rows],
                                 VALIDATED_TRANSACTIONS)


def plain_rank(rows, confirmed, steps=400):
    """The walk followed vendor by vendor."""
    codes, members = defaultdict(set), defaultdict(set)
    vendors = {v for _, v, _, _ in rows if v is not None}
    for _, v, i, c in rows:
        for code in (("i", i), ("c", c)):
            if v is not None and code[1] is not None:
                codes[v].add(code)
                members[code].add(v)
    total = sum(confirmed.get(v, 0) for v in vendors)
    jump = {v: confirmed.get(v, 0) / total if total else 1 / len(vendors) for v in vendors}
    score = dict(jump)
    for _ in range(steps):
        new = dict.fromkeys(vendors, 0.0)
        for v, s in score.items():
            leave = 0.15 if codes[v] else 1
            for w in vendors:
                new[w] += s * leave * jump[w]
            for code in codes[v]:
                for w in members[code]:
                    new[w] += 0.85 * s / len(codes[v]) / len(members[code])
        score = new
    return score


ROWS = [("t1", "A", "x", "c1"), ("t1", "A", "x", "c1"), ("t2", "B", "x", "c2"), ("t3", "C", "y", "c2"), ("t4", "D", "z", None),
        ("t5", "E", None, None), ("t6", "F", "c1", None), (None, "C", "q", None), ("t7", None, "x", "c1"), ("t8", "G", "z", None)]


@pytest.mark.parametrize("decided, confirmed", [
    ([("t1", "P", "CONFIRMED"), ("t1", "Q", "CONFIRMED"), ("t5", "P", "CONFIRMED"), ("t4", "P", "DISMISSED"), (None, "P", "CONFIRMED")], {"A": 2, "E": 1}),
    ([], {})])
def test_vendor_ranks_equal_the_plain_walk(spark, decided, confirmed):
    reviews = spark.createDataFrame([(str(n), *d, dt.datetime(2026, 1, 2)) for n, d in enumerate(decided)], REVIEWS)
    got = {r["vendor_id"]: r for r in IV.vendor_risk_rank(typed_rows(spark, ROWS), reviews).collect()}
    want = plain_rank(ROWS, confirmed)
    assert set(got) == set(want) and sum(r["score"] for r in got.values()) == pytest.approx(1)
    for v, score in want.items():
        assert got[v]["confirmed"] == confirmed.get(v, 0)
        assert got[v]["score"] == pytest.approx(score, rel=0.01) and (got[v]["score"] == 0) == (score == 0)
    if confirmed:
        assert got["D"]["score"] == got["F"]["score"] == got["G"]["score"] == 0


def test_no_vendors_have_no_ranks(spark):
    assert IV.vendor_risk_rank(typed_rows(spark, []), spark.createDataFrame([], REVIEWS)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_back_tests_equal_one_query_per_control(spark, data_root, scale):
    inp = Q.Inputs(spark, os.path.join(data_root, scale))
    flagged = inp.flagged().cache()
    decided = {d: {r[0] for r in inp.reviews.where(F.col("decision") == d).select("transaction_id").collect()} - {None}
               for d in ("CONFIRMED", "DISMISSED")}
    want = []
    for c in R.check_rules(inp.control_rules):
        figures = [None] * 5
        if c["severity_ok"] and c["predicate_ok"]:
            rows = flagged.where(c["predicate"]).select("ingested_date", "transaction_id", F.size(R.VIOLATIONS).alias("broken")).collect()
            days, ids = defaultdict(int), {r["transaction_id"] for r in rows}
            for r in rows:
                days[r["ingested_date"]] += 1
            figures = [len(rows), sum(r["broken"] == 0 for r in rows), max(days.values(), default=0),
                       len(ids & decided["CONFIRMED"]), len(ids & decided["DISMISSED"] - decided["CONFIRMED"])]
        want.append((c["rule_name"], c["status"], *figures))
    got = [tuple(r) for r in Q.control_backtest(spark, inp.dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(r[2] for r in got)


def test_back_test_without_controls_that_run(spark, data_root):
    inp = Q.Inputs(spark, os.path.join(data_root, "sf0.001"))
    broken = [{"rule_name": "X", "status": "ACTIVE", "predicate": "nothing", "severity_ok": True, "predicate_ok": False}]
    assert [tuple(r) for r in IV.control_backtest(inp.flagged(), broken, inp.reviews).collect()] == [("X", "ACTIVE", *[None] * 5)]
