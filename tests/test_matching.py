"""Fuzzy and graph matching checked against brute force on rows built here."""

import itertools
import os
from decimal import Decimal

from txnaudit.functions.text import name_key_text
from txnaudit.operators import matching as M
from txnaudit.operators.normalize import normalize
from txnaudit.plans import queries as Q
from txnaudit.schemas import RAW_TRANSACTIONS


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _typed(spark, rows):
    full = [(t, "2026-01-01", v, a, "CAD", "CC1", "600100", i, "APPROVED", "SAP",
             "2026-01-01T00:00:00", d) for t, v, i, a, d in rows]
    return normalize(spark.createDataFrame(full, RAW_TRANSACTIONS))


def test_edit_distance_pairs_match_brute_force(spark):
    invoices = ["INV-1", "INV-2", "INV-12", "INV-21", "IN-1", "INV-1", "NV-1", "", "é", "e",
                "ab", "ba", "INV-XYZ", "INV-XYQ", "INV-XY"]
    rows = [(f"T{k}", "V1", inv, 1.0, "2026-01-01") for k, inv in enumerate(invoices)]
    rows += [("S1", "V2", "INV-1", 1.0, "2026-01-01"), ("S2", "V1", "INV-3", 1.0, "2026-01-02")]
    got = {(str(r.run_date), r.vendor_id, r.invoice_a, r.invoice_b, r.rows_a, r.rows_b)
           for r in M.edit_distance_pairs(_typed(spark, rows)).collect()}
    counts = {}
    for _, v, inv, _, d in rows:
        counts[(d, v, inv)] = counts.get((d, v, inv), 0) + 1
    want = set()
    for (d1, v1, a), (d2, v2, b) in itertools.combinations(sorted(counts), 2):
        if (d1, v1) == (d2, v2) and a != b and _lev(a, b) == 1:
            lo, hi = sorted([a, b])
            want.add((d1, v1, lo, hi, counts[(d1, v1, lo)], counts[(d1, v1, hi)]))
    assert got == want


def test_edit_distance_pairs_of_repeated_characters_and_odd_rows(spark):
    texts = ["".join(x) for n in range(5) for x in itertools.product("a\U0001d4b3", repeat=n)]
    rows = [(f"T{k}", "V1", text, 1.0, "2026-01-01") for k, text in enumerate(texts + ["a", None])]
    rows += [("N1", None, "a", 1.0, "2026-01-01"), ("N2", None, "b", 1.0, "2026-01-01"), ("N3", "", "b", 1.0, "2026-01-01"),
             ("N4", "V1", "b", 1.0, "no day")]
    got = M.edit_distance_pairs(_typed(spark, rows)).collect()
    want = {(a, b, 1 + (a == "a"), 1 + (b == "a")) for a, b in itertools.combinations(sorted(texts), 2) if _lev(a, b) == 1}
    assert len(got) == len(want) and {(r.invoice_a, r.invoice_b, r.rows_a, r.rows_b) for r in got} == want


def test_edit_distance_pairs_deal_out_the_keys_once(spark):
    plan = M.edit_distance_pairs(_typed(spark, [("T1", "V1", "I1", 1.0, "2026-01-01")]))._jdf.queryExecution().executedPlan().toString()
    # the spellings, their keys and the pairs found
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_vendor_clusters_match_union_find(spark):
    links = [("A", "I1"), ("B", "I1"), ("B", "I2"), ("C", "I2"), ("D", "I3"), ("E", "I3"),
             ("F", "I4"), ("G", "P"), ("H", "P"), ("I", "P")]
    rows = [(f"T{k}", v, inv, 1.0, "2026-01-01") for k, (v, inv) in enumerate(links)]
    got = {r.vendor_id: (r.cluster_id, r.cluster_size)
           for r in M.vendor_clusters(_typed(spark, rows), max_vendors=2).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}


def test_name_key_rules():
    assert name_key_text("  Acme, Inc. ") == name_key_text("ACME INC")
    assert name_key_text("Smith & Sons") == "smith sons"
    assert name_key_text("Straße") == name_key_text("STRASSE")
    assert name_key_text("Café") != name_key_text("Cafe")
    assert name_key_text("ＡＢＣ") == "abc"


def test_vendor_name_collisions(spark):
    vendors = spark.createDataFrame(
        [("V1", "Acme, Inc."), ("V2", "ACME  INC"), ("V3", "Café"), ("V4", "Cafe"),
         ("V1", "acme inc"), (None, "Acme Inc"), ("V5", None)],
        "vendor_id string, vendor_name string").withColumn("status", __import__(
            "pyspark.sql.functions", fromlist=["lit"]).lit("ACTIVE"))
    got = {r.name_key: (list(r.codes), r.code_count)
           for r in M.vendor_name_collisions(vendors).collect()}
    assert got == {"acme inc": (["V1", "V2"], 2)}


def test_amount_outliers_match_exact_median_and_mad(spark):
    amounts = [100.0 + i for i in range(20)] + [100.0, 10000.0, 0.0, -5.0]
    rows = [(f"T{k}", "V1", f"I{k}", a, "2026-01-01") for k, a in enumerate(amounts)]
    rows += [(f"U{k}", "V2", f"J{k}", 50.0, "2026-01-01") for k in range(25)]
    got = [(r.transaction_id, r.vendor_median, r.vendor_mad)
           for r in M.amount_outliers(_typed(spark, rows)).collect()]
    pos = sorted(a for a in amounts if a > 0)
    med = (pos[10] + pos[11]) / 2 if len(pos) % 2 == 0 else pos[len(pos) // 2]
    dev = sorted(abs(a - med) for a in pos)
    mad = (dev[10] + dev[11]) / 2 if len(dev) % 2 == 0 else dev[len(dev) // 2]
    assert got == [("T21", med, mad)]
    assert Decimal(str(med)) > 0


def test_matching_jobs_on_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert Q.vendor_invoice_clusters(spark, folder).where("cluster_size < 2").count() == 0
    assert Q.invoice_edit_distance_pairs(spark, folder).where(
        "invoice_a >= invoice_b").count() == 0


def test_exact_median_with_a_coarse_bracket(spark):
    import random

    import numpy as np

    rng = random.Random(5)
    rows = []
    for g, n in (("hot", 5001), ("even", 400), ("tiny", 1), ("two", 2)):
        rows += [(g, float(rng.randint(0, 300))) for _ in range(n)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in M.exact_median(df, "k", "v", accuracy=50).collect()}
    for g in ("hot", "even", "tiny", "two"):
        vals = [v for k, v in rows if k == g]
        assert got[g] == (len(vals), float(np.median(vals)))


def test_vendor_anomaly_scores_flag_a_spike(spark):
    from txnaudit.operators.anomaly import vendor_anomaly_scores

    rows = []
    for d in range(1, 11):
        amount = 100000.0 if d == 7 else 1000.0 + 10 * d
        rows.append((f"T{d}", "V1", f"I{d}", amount, f"2026-01-{d:02d}"))
    rows += [("S1", "V2", "J1", 5.0, "2026-01-01"), ("S2", "V2", "J2", 6.0, "2026-01-02")]
    out = {(r.vendor_id, str(r.run_date)): r for r in
           vendor_anomaly_scores(_typed(spark, rows)).collect()}
    assert out[("V1", "2026-01-07")].anomalous is True
    assert not any(r.anomalous for k, r in out.items() if k != ("V1", "2026-01-07"))
    assert out[("V2", "2026-01-01")].score is None


def test_a_long_chain_of_vendors_is_one_cluster(spark):
    rows = [(f"T{k}-{j}", f"V{k + j:04d}", f"I{k}", 1.0, "2026-01-01") for k in range(200) for j in (0, 1)]
    got = M.vendor_clusters(_typed(spark, rows)).collect()
    assert len(got) == 201 and {(r.cluster_id, r.cluster_size) for r in got} == {("V0000", 201)}


def test_outliers_keep_all_nine_decimals(spark):
    amounts = [Decimal("100.000000001") + Decimal(k % 5) / 10 ** 9 for k in range(24)] + [Decimal("100.000001"), Decimal("1e27")]
    rows = [(f"T{k}", "V1", a) for k, a in enumerate(amounts)]
    typed = spark.createDataFrame(rows, "transaction_id string, vendor_id string, amount decimal(38,9)").selectExpr(
        "*", "date'2026-01-01' as ingested_date")
    got = {r.transaction_id: (r.vendor_median, r.vendor_mad) for r in M.amount_outliers(typed).collect()}
    assert got == {"T24": (100.000000003, 1e-9), "T25": (100.000000003, 1e-9)}
