"""Alert decisions, issue digests and rendered alert reports, one row per day."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnaudit.functions.typing import html_escape, percent_text

NO_DATA, HIGH_SEVERITY, FLAG_RATE = "NO_DATA", "HIGH_SEVERITY", "FLAG_RATE"

SUBJECT_PREFIX = "Exceptions detected for "

NEXT_STEPS = [
    "Review the day's rows in the exception log",
    "Handle HIGH severity exceptions first",
    "Confirm duplicates, approvals and master entries",
]

TEXT_TEMPLATE = """Subject: {{SUBJECT}}

{{RUN_DATE}}: {{FLAGGED}} of {{TOTAL}} transactions break a control ({{FLAGGED_PERCENT}}%).
Exceptions: {{HIGH}} HIGH, {{MEDIUM}} MEDIUM, {{LOW}} LOW.

{{TOP_ISSUES}}

What to do now
  a. {{STEP_1}}
  b. {{STEP_2}}
  c. {{STEP_3}}"""

HTML_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>{{SUBJECT}}</title></head>
<body>
<h1>{{SUBJECT}}</h1>
<table>
<tr><th>Day</th><th>Checked</th><th>Breaking a control</th><th>Share</th><th>HIGH</th><th>MEDIUM</th><th>LOW</th></tr>
<tr><td>{{RUN_DATE}}</td><td>{{TOTAL}}</td><td>{{FLAGGED}}</td><td>{{FLAGGED_PERCENT}}%</td><td>{{HIGH}}</td><td>{{MEDIUM}}</td><td>{{LOW}}</td></tr>
</table>
<ul>{{TOP_ISSUES}}</ul>
<p>{{STEP_1}}.<br>{{STEP_2}}.<br>{{STEP_3}}.</p>
</body>
</html>"""


def alert_gate(summary: DataFrame, percent: float = 5.0) -> DataFrame:
    """(run_date, alert, reason, high_severity_count, flagged_percent) per summary day.

    A day is quiet only when its HIGH count is 0 and its percent is below the
    bound; a NULL in either alerts. reason: NO_DATA (NULL percent), else
    HIGH_SEVERITY (HIGH count above 0), else FLAG_RATE; NULL when quiet.
    """
    high, pct = F.col("high_severity_count"), F.col("flagged_percent")
    quiet = F.coalesce((high == 0) & (pct < F.lit(float(percent))), F.lit(False))
    reason = (F.when(~quiet & pct.isNull(), F.lit(NO_DATA))
              .when(~quiet & (high > 0), F.lit(HIGH_SEVERITY))
              .when(~quiet, F.lit(FLAG_RATE)))
    return summary.select("run_date", (~quiet).alias("alert"), reason.alias("reason"),
                          "high_severity_count", "flagged_percent")


def issue_lines(top: DataFrame) -> DataFrame:
    """(run_date, lines): each day's 'RULE (SEVERITY): cnt' lines in rank order.

    A day holds at most k ranked issues, so the collected list is bounded.
    """
    line = F.format_string("%s (%s): %d", F.col("rule_name"), F.col("severity"), F.col("cnt"))
    collected = top.groupBy("run_date").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("_l"))
    return collected.select("run_date", F.transform("_l", lambda x: x["line"]).alias("lines"))


def issue_digest(gate: DataFrame, top: DataFrame) -> DataFrame:
    """(run_date, digest) for each alerting day; empty text when it has no issues."""
    alerting = gate.where(F.col("alert")).select("run_date")
    joined = alerting.join(issue_lines(top), "run_date", "left")
    return joined.select("run_date", F.coalesce(F.array_join("lines", "\n"),
                                                F.lit("")).alias("digest"))


def _alert_frame(summary: DataFrame, gate: DataFrame, top: DataFrame) -> DataFrame:
    alerting = gate.where(F.col("alert")).select("run_date", "reason")
    return (alerting.join(summary.drop("created_at"), "run_date", "left")
            .join(issue_lines(top), "run_date", "left")
            .withColumn("lines", F.coalesce("lines", F.array().cast("array<string>")))
            .withColumn("pct_text", percent_text("flagged_transactions", "total_transactions"))
            .withColumn("subject", F.concat(F.lit(SUBJECT_PREFIX),
                                            F.date_format("run_date", "yyyy-MM-dd"))))


def alert_messages(summary: DataFrame, gate: DataFrame, top: DataFrame) -> DataFrame:
    """(run_date, reason, subject, body) for each alerting day."""
    df = _alert_frame(summary, gate, top)
    body = F.concat_ws(
        "\n",
        F.concat(F.col("total_transactions").cast("string"), F.lit(" transactions checked")),
        F.concat(F.col("flagged_transactions").cast("string"), F.lit(" ("),
                 F.col("pct_text"), F.lit("%) break a control")),
        *(F.concat(F.col(f"{level.lower()}_severity_count").cast("string"),
                   F.lit(f" exceptions of {level} severity")) for level in ("HIGH", "MEDIUM", "LOW")),
        F.array_join("lines", "\n"),
    )
    return df.select("run_date", "reason", "subject", F.regexp_replace(body, r"\n$", "").alias(
        "body"))


def _render(template: str, values: dict[str, Column]) -> Column:
    """Fill {{NAME}} placeholders: the template is split on the driver and
    the pieces concatenated with value columns, so every row renders in the
    JVM and no placeholder is left behind."""
    parts = re.split(r"(\{\{[A-Z_0-9]+\}\})", template)
    cols = []
    for part in parts:
        m = re.fullmatch(r"\{\{([A-Z_0-9]+)\}\}", part)
        if m:
            cols.append(F.coalesce(values[m.group(1)], F.lit("")))
        elif part:
            cols.append(F.lit(part))
    return F.concat(*cols)


def _report_values(df: DataFrame, escape: bool) -> dict[str, Column]:
    esc = html_escape if escape else (lambda c: c)
    values = {
        "SUBJECT": esc(F.col("subject")),
        "RUN_DATE": esc(F.date_format("run_date", "yyyy-MM-dd")),
        "TOTAL": esc(F.col("total_transactions").cast("string")),
        "FLAGGED": esc(F.col("flagged_transactions").cast("string")),
        "FLAGGED_PERCENT": esc(F.col("pct_text")),
        "HIGH": esc(F.col("high_severity_count").cast("string")),
        "MEDIUM": esc(F.col("medium_severity_count").cast("string")),
        "LOW": esc(F.col("low_severity_count").cast("string")),
    }
    for i, step in enumerate(NEXT_STEPS, 1):
        values[f"STEP_{i}"] = esc(F.lit(step))
    if escape:
        values["TOP_ISSUES"] = F.array_join(
            F.transform("lines", lambda x: F.concat(F.lit("<li>"), html_escape(x),
                                                    F.lit("</li>"))), "")
    else:
        values["TOP_ISSUES"] = F.array_join("lines", "\n")
    return values


def alert_report_text(summary: DataFrame, gate: DataFrame, top: DataFrame,
                      template: str = TEXT_TEMPLATE) -> DataFrame:
    """(run_date, report): the plain-text report of each alerting day."""
    df = _alert_frame(summary, gate, top)
    return df.select("run_date", _render(template, _report_values(df, False)).alias("report"))


def alert_report_html(summary: DataFrame, gate: DataFrame, top: DataFrame,
                      template: str = HTML_TEMPLATE) -> DataFrame:
    """(run_date, html): the HTML report of each alerting day, values escaped."""
    df = _alert_frame(summary, gate, top)
    return df.select("run_date", _render(template, _report_values(df, True)).alias("html"))
