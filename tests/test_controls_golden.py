"""Hand-worked edge cases of every control, the summary, the gate and the ranking.

The rows are made up for the test; expectations were worked out by hand from
the control definitions.
"""

import pytest
from pyspark.sql import functions as F

from txnaudit.operators import alerts as A
from txnaudit.operators import rules as R
from txnaudit.operators import summary as S
from txnaudit.operators.normalize import normalize
from txnaudit.plans.validation import validate_run_dates
from txnaudit.schemas import RAW_TRANSACTIONS
from txnaudit.sources.warehouse import Warehouse

# transaction_id, vendor_id, amount, cost_center, invoice_id, approval_status, expected rules
GOLDEN = [
    ("T01", "V00001", 100.0, "CC0100", "I01", "APPROVED", ""),
    ("T02", None, 100.0, "CC0100", "I02", "APPROVED", "REQUIRED_FIELDS"),
    ("T03", "V00001", 100.0, "CC0100", None, "APPROVED", "REQUIRED_FIELDS"),
    ("T04", "V00001", 100.0, "CC0100", None, "APPROVED", "REQUIRED_FIELDS"),
    (None, "V00001", 100.0, "CC0100", "I05", "APPROVED", "REQUIRED_FIELDS"),
    ("T06", "V00001", None, "CC0100", "I06", "PENDING", "REQUIRED_FIELDS"),
    ("T07", "V00001", 100.0, None, "I07", "APPROVED", "REQUIRED_FIELDS"),
    ("T08", "V00001", 0.0, "CC0100", "I08", "APPROVED", "POSITIVE_AMOUNT"),
    ("T09", "V00001", -6000.0, "CC0100", "I09", "PENDING", "POSITIVE_AMOUNT"),
    ("T10", "V00002", 100.0, "CC0100", "DUP", "APPROVED", "DUPLICATE_INVOICE"),
    ("T11", "V00002", 250.0, "CC0101", "DUP", "APPROVED", "DUPLICATE_INVOICE"),
    ("T12", "V00003", 100.0, "CC0100", "DUP", "APPROVED", ""),
    ("T13", "V00099", 100.0, "CC0100", "I13", "APPROVED", "VALID_VENDOR"),
    ("T14", "V00001", 100.0, "CC9999", "I14", "APPROVED", "VALID_COST_CENTER"),
    ("T15", "V00001", 5000.0, "CC0100", "I15", "PENDING", "APPROVAL_REQUIRED"),
    ("T16", "V00001", 4999.99, "CC0100", "I16", "PENDING", ""),
    ("T17", "V00001", 9000.0, "CC0100", "I17", None, ""),
    ("T18", "V00001", 9000.0, "CC0100", "I18", "approved", "APPROVAL_REQUIRED"),
    ("T19", "V00001", 100.0, "CC0100", "I19", "APPROVED", ""),
    ("T20", "V00005", 100.0, "CC0100", "I20", "APPROVED", ""),
    ("T21", "V00099", 7000.0, "CC9999", None, "PENDING",
     "REQUIRED_FIELDS+VALID_VENDOR+VALID_COST_CENTER+APPROVAL_REQUIRED"),
    ("T22", "V00001", 1e30, "CC0100", "I22", "APPROVED", "REQUIRED_FIELDS"),
    ("T23", "V00001", 4e-10, "CC0100", "I23", "APPROVED", "POSITIVE_AMOUNT"),
]


def _raw_row(tid, vendor, amount, cc, invoice, status, day="2026-01-20", currency="CAD",
             posting="2026-01-20", created="2026-01-20T08:00:00.123456"):
    return (tid, posting, vendor, amount, currency, cc, "600100", invoice, status, "MANUAL",
            created, day)


def _golden_raw(spark):
    rows = []
    for tid, vendor, amount, cc, invoice, status, _ in GOLDEN:
        if tid == "T19":
            rows.append(_raw_row(tid, vendor, amount, cc, invoice, status, currency="USD",
                                 posting="2026-02-30", created="junk"))
        else:
            rows.append(_raw_row(tid, vendor, amount, cc, invoice, status))
    # 2026-01-21: one clean row reusing (V00002, DUP)
    rows.append(_raw_row("U01", "V00002", 100.0, "CC0100", "DUP", "APPROVED", day="2026-01-21"))
    # 2026-01-22: 20 rows, one unknown cost center (exactly 5.0 percent)
    for i in range(20):
        rows.append(_raw_row(f"W{i:02d}", "V00001", 100.0, "CC9999" if i == 0 else "CC0100",
                             f"W{i:02d}", "APPROVED", day="2026-01-22"))
    # 2026-01-23: 21 rows, one unknown cost center (4.76 percent)
    for i in range(21):
        rows.append(_raw_row(f"X{i:02d}", "V00001", 100.0, "CC9999" if i == 0 else "CC0100",
                             f"X{i:02d}", "APPROVED", day="2026-01-23"))
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def _masters(spark):
    vendors = spark.createDataFrame(
        [("V00001", "Vendor One", "ACTIVE"), ("V00002", "Vendor Two", "ACTIVE"),
         ("V00003", "Vendor Three", "ACTIVE"), ("V00004", "Vendor Four", "ACTIVE"),
         ("V00005", "Vendor Five", "INACTIVE"), (None, "No code", "ACTIVE"),
         ("V00001", "Vendor One again", "ACTIVE")],
        "vendor_id string, vendor_name string, status string")
    ccs = spark.createDataFrame(
        [("CC0100", "Operations", "ACTIVE"), ("CC0101", "Procurement", "ACTIVE"),
         ("CC0102", "Finance", "ACTIVE"), ("CC0103", "IT", "ACTIVE")],
        "cost_center string, department string, status string")
    return vendors, ccs


@pytest.fixture(scope="module")
def golden(spark):
    raw = _golden_raw(spark)
    vendors, ccs = _masters(spark)
    typed = normalize(raw)
    stamp = R.run_timestamp()
    exceptions = R.validate(typed, R.builtin_rules(5000), vendors, ccs, stamp)
    return raw, typed, vendors, ccs, exceptions, stamp


def test_each_row_breaks_exactly_the_expected_rules(golden):
    _, _, _, _, exceptions, _ = golden
    got = {}
    for r in exceptions.where(F.col("run_date") == "2026-01-20").collect():
        got.setdefault(r.transaction_id if r.transaction_id is not None else "(null)", []).append(
            r.rule_name)
    want = {}
    for tid, *_, expect in GOLDEN:
        if expect:
            want[tid if tid is not None else "(null)"] = expect.split("+")
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_fused_suite_equals_union_of_single_rules(golden):
    _, typed, vendors, ccs, exceptions, stamp = golden
    singles = None
    for rule in R.builtin_rules(5000):
        one = R.validate(typed, [rule], vendors, ccs, stamp)
        singles = one if singles is None else singles.unionByName(one)
    cols = ["run_date", "transaction_id", "rule_name", "severity", "amount", "vendor_id",
            "invoice_id"]
    assert sorted(map(tuple, exceptions.select(cols).collect()), key=str) == \
        sorted(map(tuple, singles.select(cols).collect()), key=str)


def test_summary_and_gate(golden):
    _, typed, _, _, exceptions, stamp = golden
    summary = S.daily_summary(typed, exceptions, stamp)
    rows = {str(r.run_date): r for r in summary.collect()}
    d = rows["2026-01-20"]
    assert (d.total_transactions, d.flagged_transactions, d.high_severity_count,
            d.medium_severity_count, d.low_severity_count) == (23, 16, 8, 12, 0)
    assert round(d.flagged_percent, 6) == 69.565217
    assert (rows["2026-01-21"].total_transactions, rows["2026-01-21"].flagged_transactions,
            rows["2026-01-21"].high_severity_count) == (1, 0, 0)
    assert rows["2026-01-22"].flagged_percent == 5.0
    assert round(rows["2026-01-23"].flagged_percent, 6) == 4.761905
    gate = {str(r.run_date): (r.alert, r.reason) for r in A.alert_gate(summary).collect()}
    assert gate == {"2026-01-20": (True, "HIGH_SEVERITY"), "2026-01-21": (False, None),
                    "2026-01-22": (True, "FLAG_RATE"), "2026-01-23": (False, None)}


def test_fused_summary_equals_summary_from_exceptions(golden):
    _, typed, vendors, ccs, exceptions, stamp = golden
    a = S.daily_summary(typed, exceptions, stamp)
    b = S.summary_from_flags(R.flag_rows(typed, R.builtin_rules(5000), vendors, ccs), stamp)
    assert sorted(a.collect()) == sorted(b.collect())


def test_top_issues_ranked_and_text_order(golden):
    _, _, _, _, exceptions, _ = golden
    counts = S.issue_counts(exceptions.where(F.col("run_date") == "2026-01-20"))
    top3 = [(r.rank, r.rule_name, r.cnt) for r in
            S.top_issues(counts, 3).orderBy("rank").collect()]
    assert top3 == [(1, "APPROVAL_REQUIRED", 3), (2, "POSITIVE_AMOUNT", 3),
                    (3, "DUPLICATE_INVOICE", 2)]
    text = [(r.rule_name, r.cnt) for r in
            S.top_issues(counts, 8, order="text").orderBy("rank").collect()]
    assert text == [("REQUIRED_FIELDS", 8), ("VALID_COST_CENTER", 2), ("VALID_VENDOR", 2),
                    ("APPROVAL_REQUIRED", 3), ("POSITIVE_AMOUNT", 3), ("DUPLICATE_INVOICE", 2)]


def test_messages_and_reports(golden):
    _, typed, _, _, exceptions, stamp = golden
    summary = S.daily_summary(typed, exceptions, stamp)
    gate = A.alert_gate(summary)
    top = S.top_issues(S.issue_counts(exceptions), 8)
    msg = {str(r.run_date): r for r in A.alert_messages(summary, gate, top).collect()}
    assert set(msg) == {"2026-01-20", "2026-01-22"}
    body = msg["2026-01-20"].body
    assert msg["2026-01-20"].subject == "Exceptions detected for 2026-01-20"
    assert "23" in body and "16 (69.57%)" in body
    assert "APPROVAL_REQUIRED (HIGH): 3\nPOSITIVE_AMOUNT (HIGH): 3" in body
    html = A.alert_report_html(summary, gate, top).where(
        F.col("run_date") == "2026-01-20").first().html
    assert "<li>REQUIRED_FIELDS (MEDIUM): 8</li>" in html and "{{" not in html
    text = A.alert_report_text(summary, gate, top).where(
        F.col("run_date") == "2026-01-22").first().report
    assert text.startswith("Subject: Exceptions detected for 2026-01-22\n\n")
    assert "5.00%" in text and "{{" not in text


def test_requested_day_without_rows_is_no_data(spark, golden, scratch):
    raw, _, vendors, ccs, _, _ = golden
    wh = Warehouse(spark, scratch)
    out = validate_run_dates(wh, raw, vendors, ccs, ["2026-01-20", "2026-01-24"])
    rows = {str(r.run_date): r for r in out.collect()}
    assert rows["2026-01-24"].total_transactions == 0
    assert rows["2026-01-24"].flagged_percent is None
    gate = {str(r.run_date): r.reason for r in A.alert_gate(out).collect()}
    assert gate["2026-01-24"] == "NO_DATA"


def test_null_is_unapproved_option(golden):
    _, typed, _, _, _, _ = golden
    strict = R.validate(typed, [R.approval(5000, null_is_unapproved=True)])
    ids = {r.transaction_id for r in strict.collect()}
    assert "T17" in ids and "T15" in ids


def test_control_rule_check(spark):
    # made-up control rows for the test
    rules = spark.createDataFrame([
        ("OK_RULE", "LOW", "d", "currency <> 'CAD'", "ACTIVE"),
        ("INACTIVE_RULE", "HIGH", "d", "amount > 0", "INACTIVE"),
        ("BAD_SEVERITY", "CRITICAL", "d", "amount > 0", "ACTIVE"),
        ("LOWER_SEVERITY", "low", "d", "amount > 0", "ACTIVE"),
        ("NOT_BOOLEAN", "LOW", "d", "amount + 1", "ACTIVE"),
        ("UNKNOWN_COLUMN", "LOW", "d", "vendor_name = 'x'", "ACTIVE"),
        ("SYNTAX", "LOW", "d", "amount >>> 3 AND", "ACTIVE"),
        ("AGGREGATE", "LOW", "d", "count(*) > 1", "ACTIVE"),
        ("DATES", "MEDIUM", "d", "posting_date < date_sub(ingested_date, 45)", "ACTIVE"),
    ], "rule_name string, severity string, description string, predicate string, status string")
    got = {r["rule_name"]: (r["severity_ok"], r["predicate_ok"], r["runs"])
           for r in R.check_rules(rules)}
    assert got == {
        "OK_RULE": (True, True, True), "INACTIVE_RULE": (True, True, False),
        "BAD_SEVERITY": (False, True, False), "LOWER_SEVERITY": (False, True, False),
        "NOT_BOOLEAN": (True, False, False), "UNKNOWN_COLUMN": (True, False, False),
        "SYNTAX": (True, False, False), "AGGREGATE": (True, False, False),
        "DATES": (True, True, True)}
    assert [r.name for r in R.rules_from_table(rules)] == ["OK_RULE", "DATES"]
