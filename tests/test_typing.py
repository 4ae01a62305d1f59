from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from txnaudit.functions.typing import (html_escape, percent_text, safe_amount, safe_date,
                                       safe_double, safe_timestamp)


def test_safe_date(spark):
    cases = [("2026-01-05", date(2026, 1, 5)), ("2026-1-5", date(2026, 1, 5)),
             (" 2026-03-09 ", date(2026, 3, 9)), ("2026-02-30", None), ("05/01/2026", None),
             ("2026", None), ("", None), (None, None), ("20260-01-05", None),
             ("2026-001-05", None), ("\t2024-02-29\t", date(2024, 2, 29))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(safe_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_safe_timestamp(spark):
    cases = [
        ("2026-01-05T08:30:00.123456", datetime(2026, 1, 5, 8, 30, 0, 123456)),
        ("2026-01-05 08:30:00", datetime(2026, 1, 5, 8, 30)),
        ("2026-01-05T08:30:00Z", datetime(2026, 1, 5, 8, 30)),
        ("2026-01-05T08:30:00+02:00", datetime(2026, 1, 5, 6, 30)),
        ("2026-01-05T08:30:00.5-01:30", datetime(2026, 1, 5, 10, 0, 0, 500000)),
        ("2026-1-5", datetime(2026, 1, 5)),
        ("junk", None), ("12:00:00", None), ("2026", None), (None, None),
        ("2026-01-05T25:00:00", None), ("2026-02-30T01:00:00", None),
        ("2026-01-05T08:30:00.1234567", None),
    ]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(safe_timestamp("s")).collect()]
    assert got == [e for _, e in cases]


def test_safe_amount_rounds_half_away_and_rejects_non_finite(spark):
    vals = [100.0, 0.125, 1.0000000005, -1.0000000005, 4e-10, 1e30, float("nan"), float("inf"),
            None, 123456789.12345679]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    got = [r[0] for r in df.select(safe_amount("a")).collect()]
    assert got == [Decimal("100.000000000"), Decimal("0.125000000"), Decimal("1.000000001"),
                   Decimal("-1.000000001"), Decimal("0E-9"), None, None, None, None,
                   Decimal("123456789.123456790")]


def test_safe_double(spark):
    cases = [("391.76", 391.76), (" 12.5 ", 12.5), ("-3e2", -300.0), ("N/A", None),
             ("1,234.50", None), ("$12.5", None), ("", None), ("INF", float("inf")),
             ("-infinity", float("-inf")), (".5", 0.5)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(safe_double("s")).collect()]
    assert got == [e for _, e in cases]
    nan = spark.createDataFrame([("NaN",)], "s string").select(F.isnan(safe_double("s"))).first()
    assert nan[0] is True


def test_percent_text_rounds_half_up(spark):
    cases = [(1, 32, "3.13"), (16, 23, "69.57"), (1, 20, "5.00"), (0, 5, "0.00"),
             (1, 8, "12.50"), (0, 0, "n/a"), (None, 3, "n/a"), (2, 3, "66.67")]
    df = spark.createDataFrame([(f, t) for f, t, _ in cases], "f bigint, t bigint")
    got = [r[0] for r in df.select(percent_text("f", "t")).collect()]
    assert got == [e for _, _, e in cases]


def test_html_escape(spark):
    df = spark.createDataFrame([("<b>&\"x'</b>",)], "s string")
    assert df.select(html_escape("s")).first()[0] == "&lt;b&gt;&amp;&quot;x&#39;&lt;/b&gt;"
