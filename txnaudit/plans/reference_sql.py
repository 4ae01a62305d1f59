"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

Each constant is a complete query over the input tables registered as views
under their own names. The tests run these on DuckDB and compare them with the
Spark jobs of the same name. They are written independently of the Spark
plans: every control is its own UNION ALL branch here, where the Spark suite
evaluates all controls in one fused pass. Run-time stamps (detected_at,
created_at) are not comparable and are filled with the current time.
"""

_DATE = r"'^\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*$'"
_TS = (r"'^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?"
       r"(Z|[+-]\d{2}:\d{2})?\s*$'")


def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_DATE}) THEN TRY_CAST("
            f"regexp_extract({c}, {_DATE}, 1) || '-' || lpad(regexp_extract({c}, {_DATE}, 2), 2, '0')"
            f" || '-' || lpad(regexp_extract({c}, {_DATE}, 3), 2, '0') AS DATE) END")


def _ts_sql(c: str) -> str:
    def g(i):
        return f"regexp_extract({c}, {_TS}, {i})"
    local = (f"TRY_CAST({g(1)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0')"
             f" || ' ' || coalesce(nullif({g(4)}, ''), '00') || ':' || coalesce(nullif({g(5)}, ''), '00')"
             f" || ':' || coalesce(nullif({g(6)}, ''), '00') || '.' || rpad({g(7)}, 6, '0') AS TIMESTAMP)")
    zone = g(8)
    offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
              f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END")
    return (f"CASE WHEN regexp_matches({c}, {_TS}) THEN "
            f"{local} - to_minutes(CAST({offset} AS BIGINT)) END")


# Typed transactions: the raw rows with dates, amount and creation time typed.
TYPED_CTE = f"""typed AS (
  SELECT * FROM (
    SELECT transaction_id,
           {_date_sql('posting_date')} AS posting_date,
           vendor_id,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,9)) AS amount,
           currency, cost_center, gl_account, invoice_id, approval_status, source_system,
           {_ts_sql('created_at')} AS created_at,
           {_date_sql('ingested_date')} AS ingested_date
    FROM raw_transactions) r
  WHERE ingested_date IS NOT NULL
)"""

# The six built-in controls, one UNION ALL branch per control.
EXCEPTIONS_CTE = """dup_pairs AS (
  SELECT ingested_date, vendor_id, invoice_id FROM typed
  WHERE vendor_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY ingested_date, vendor_id, invoice_id HAVING count(*) > 1
),
exceptions AS (
  SELECT ingested_date AS run_date, transaction_id, 'REQUIRED_FIELDS' AS rule_name,
         'MEDIUM' AS severity, 'Missing one or more required fields' AS description,
         amount, vendor_id, invoice_id, cost_center, source_system
  FROM typed
  WHERE transaction_id IS NULL OR vendor_id IS NULL OR amount IS NULL OR invoice_id IS NULL
     OR cost_center IS NULL
  UNION ALL
  SELECT ingested_date, transaction_id, 'POSITIVE_AMOUNT', 'HIGH', 'Amount must be positive',
         amount, vendor_id, invoice_id, cost_center, source_system
  FROM typed WHERE amount <= 0
  UNION ALL
  SELECT t.ingested_date, t.transaction_id, 'DUPLICATE_INVOICE', 'HIGH',
         'Duplicate invoice_id for same vendor detected', t.amount, t.vendor_id, t.invoice_id,
         t.cost_center, t.source_system
  FROM typed t JOIN dup_pairs d
    ON t.ingested_date = d.ingested_date AND t.vendor_id = d.vendor_id
   AND t.invoice_id = d.invoice_id
  UNION ALL
  SELECT ingested_date, transaction_id, 'VALID_VENDOR', 'MEDIUM',
         'Vendor does not exist in vendor master list', amount, vendor_id, invoice_id,
         cost_center, source_system
  FROM typed t
  WHERE vendor_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM vendor_master m WHERE m.vendor_id = t.vendor_id)
  UNION ALL
  SELECT ingested_date, transaction_id, 'VALID_COST_CENTER', 'MEDIUM',
         'Cost center not recognized', amount, vendor_id, invoice_id, cost_center, source_system
  FROM typed t
  WHERE cost_center IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cost_center_master m WHERE m.cost_center = t.cost_center)
  UNION ALL
  SELECT ingested_date, transaction_id, 'APPROVAL_REQUIRED', 'HIGH',
         'High-value transaction is not approved', amount, vendor_id, invoice_id,
         cost_center, source_system
  FROM typed WHERE amount >= CAST(5000 AS DECIMAL(38,9)) AND approval_status <> 'APPROVED'
)"""

_EXC = "WITH " + TYPED_CTE + ",\n" + EXCEPTIONS_CTE + "\n"
_EXC_COLS = ("run_date, transaction_id, rule_name, severity, description, amount, vendor_id, "
             "invoice_id, CAST(now() AS TIMESTAMP) AS detected_at")

SUMMARY_CTE = """summary AS (
  SELECT t.run_date, t.total_transactions,
         CAST(coalesce(e.flagged, 0) AS BIGINT) AS flagged_transactions,
         CAST(coalesce(e.high, 0) AS BIGINT) AS high_severity_count,
         CAST(coalesce(e.medium, 0) AS BIGINT) AS medium_severity_count,
         CAST(coalesce(e.low, 0) AS BIGINT) AS low_severity_count,
         CAST(coalesce(e.flagged, 0) AS DOUBLE) / t.total_transactions * 100 AS flagged_percent,
         CAST(now() AS TIMESTAMP) AS created_at
  FROM (SELECT ingested_date AS run_date, count(*) AS total_transactions FROM typed
        GROUP BY ingested_date) t
  LEFT JOIN (SELECT run_date, count(DISTINCT transaction_id) AS flagged,
                    count(*) FILTER (WHERE severity = 'HIGH') AS high,
                    count(*) FILTER (WHERE severity = 'MEDIUM') AS medium,
                    count(*) FILTER (WHERE severity = 'LOW') AS low
             FROM exceptions GROUP BY run_date) e ON t.run_date = e.run_date
)"""

_SUM = _EXC.rstrip("\n") + ",\n" + SUMMARY_CTE + "\n"

GATE_CTE = """gate AS (
  SELECT run_date,
         NOT coalesce(high_severity_count = 0 AND flagged_percent < 5.0, false) AS alert,
         CASE WHEN coalesce(high_severity_count = 0 AND flagged_percent < 5.0, false) THEN NULL
              WHEN flagged_percent IS NULL THEN 'NO_DATA'
              WHEN high_severity_count > 0 THEN 'HIGH_SEVERITY'
              ELSE 'FLAG_RATE' END AS reason,
         high_severity_count, flagged_percent
  FROM summary
)"""

ISSUES_CTE = """issues AS (
  SELECT run_date, rule_name, severity, count(*) AS cnt FROM exceptions
  GROUP BY run_date, rule_name, severity
),
ranked AS (
  SELECT run_date,
         CAST(row_number() OVER (PARTITION BY run_date ORDER BY
              CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END,
              cnt DESC, rule_name) AS INTEGER) AS rank,
         rule_name, severity, CAST(cnt AS BIGINT) AS cnt
  FROM issues
)"""

_ALERT = _SUM.rstrip("\n") + ",\n" + GATE_CTE + ",\n" + ISSUES_CTE + "\n"

NORMALIZE_TRANSACTIONS = "WITH " + TYPED_CTE + "\nSELECT * FROM typed"

DAY_SCAN = ("WITH " + TYPED_CTE + "\nSELECT * FROM typed WHERE ingested_date IN "
            "(DATE '2026-01-05', DATE '2026-02-14')")

DUPLICATE_GROUPS = ("WITH " + TYPED_CTE + """
SELECT ingested_date AS run_date, vendor_id, invoice_id, CAST(count(*) AS BIGINT) AS cnt
FROM typed WHERE vendor_id IS NOT NULL AND invoice_id IS NOT NULL
GROUP BY ingested_date, vendor_id, invoice_id HAVING count(*) > 1""")


def _rule_sql(rule: str) -> str:
    return _EXC + f"SELECT {_EXC_COLS} FROM exceptions WHERE rule_name = '{rule}'"


REQUIRED_FIELDS = _rule_sql("REQUIRED_FIELDS")
POSITIVE_AMOUNT = _rule_sql("POSITIVE_AMOUNT")
DUPLICATE_INVOICE = _rule_sql("DUPLICATE_INVOICE")
VALID_VENDOR = _rule_sql("VALID_VENDOR")
VALID_COST_CENTER = _rule_sql("VALID_COST_CENTER")
APPROVAL_REQUIRED = _rule_sql("APPROVAL_REQUIRED")
ALL_EXCEPTIONS = _EXC + f"SELECT {_EXC_COLS} FROM exceptions"

CURRENCY_MISMATCH = ("WITH " + TYPED_CTE + """
SELECT ingested_date AS run_date, transaction_id, 'CURRENCY_MISMATCH' AS rule_name,
       'LOW' AS severity, 'Currency differs from the default currency' AS description,
       amount, vendor_id, invoice_id, CAST(now() AS TIMESTAMP) AS detected_at
FROM typed WHERE currency <> 'CAD'""")

DAILY_SUMMARY = _SUM + "SELECT * FROM summary"

SUMMARY_LOOKUP = _SUM + "SELECT * FROM summary WHERE run_date = DATE '2026-03-02'"

ISSUE_COUNTS = (_EXC + """SELECT run_date, rule_name, severity, CAST(count(*) AS BIGINT) AS cnt
FROM exceptions GROUP BY run_date, rule_name, severity""")

TOP_ISSUES = (_EXC.rstrip("\n") + ",\n" + ISSUES_CTE
              + "\nSELECT run_date, rank, rule_name, severity, cnt FROM ranked WHERE rank <= 8")

ALERT_GATE = _SUM.rstrip("\n") + ",\n" + GATE_CTE + "\nSELECT * FROM gate"

ISSUE_DIGEST = (_ALERT + """SELECT g.run_date,
       coalesce(string_agg(r.rule_name || ' (' || r.severity || '): ' || CAST(r.cnt AS VARCHAR),
                           chr(10) ORDER BY r.rank), '') AS digest
FROM gate g LEFT JOIN ranked r ON g.run_date = r.run_date
WHERE g.alert
GROUP BY g.run_date""")


# ------------------------------------------------------------------ reports

EXCEPTIONS_BY_VENDOR = (_EXC + """SELECT vendor_id, rule_name, count(*) AS exception_rows,
       count(DISTINCT transaction_id) AS flagged, CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total
FROM exceptions GROUP BY vendor_id, rule_name""")

EXCEPTIONS_BY_COST_CENTER = (_EXC + """SELECT e.cost_center, e.severity,
       (SELECT min(m.department) FROM cost_center_master m
         WHERE m.cost_center = e.cost_center) AS department,
       count(*) AS exception_rows, count(DISTINCT transaction_id) AS flagged
FROM exceptions e GROUP BY e.cost_center, e.severity""")

TOP_VENDORS_BY_EXCEPTIONS = (_EXC + """SELECT run_date, rank, vendor_id, exception_rows, flagged FROM (
  SELECT run_date, vendor_id, count(*) AS exception_rows,
         count(DISTINCT transaction_id) AS flagged,
         CAST(row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, vendor_id)
              AS INTEGER) AS rank
  FROM exceptions WHERE vendor_id IS NOT NULL GROUP BY run_date, vendor_id) v
WHERE rank <= 5""")

_FLAGS_CTE = """flags AS (
  SELECT t.*,
    (transaction_id IS NULL OR vendor_id IS NULL OR amount IS NULL OR invoice_id IS NULL
      OR cost_center IS NULL) AS f_required_fields,
    coalesce(amount <= 0, false) AS f_positive_amount,
    EXISTS (SELECT 1 FROM dup_pairs d WHERE d.ingested_date = t.ingested_date
            AND d.vendor_id = t.vendor_id AND d.invoice_id = t.invoice_id) AS f_duplicate_invoice,
    (vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendor_master m
       WHERE m.vendor_id = t.vendor_id)) AS f_valid_vendor,
    (cost_center IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cost_center_master m
       WHERE m.cost_center = t.cost_center)) AS f_valid_cost_center,
    coalesce(amount >= CAST(5000 AS DECIMAL(38,9)) AND approval_status <> 'APPROVED', false)
      AS f_approval_required
  FROM typed t
)"""

_RULES = ["REQUIRED_FIELDS", "POSITIVE_AMOUNT", "DUPLICATE_INVOICE", "VALID_VENDOR",
          "VALID_COST_CENTER", "APPROVAL_REQUIRED"]
_PAIRS = sorted((min(a, b), max(a, b)) for i, a in enumerate(_RULES) for b in _RULES[i + 1:])

RULE_OVERLAP = (_EXC.rstrip("\n") + ",\n" + _FLAGS_CTE + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS rule_a, '{b}' AS rule_b, count(*) FILTER (WHERE f_{a.lower()} AND "
    f"f_{b.lower()}) AS rows FROM flags" for a, b in _PAIRS) + "\n) p WHERE rows > 0")

EXCEPTION_CUBE = (_EXC + """SELECT rule_name, source_system, grouping(rule_name) = 0 AS by_rule,
       grouping(source_system) = 0 AS by_source, count(*) AS exception_rows,
       count(DISTINCT transaction_id) AS flagged
FROM exceptions GROUP BY CUBE (rule_name, source_system)""")

SOURCE_SYSTEM_QUALITY = (_EXC + """SELECT t.ingested_date, t.source_system, t.total,
       CAST(coalesce(e.exception_rows, 0) AS BIGINT) AS exception_rows,
       CAST(coalesce(e.flagged, 0) AS BIGINT) AS flagged,
       CAST(coalesce(e.flagged, 0) AS DOUBLE) / t.total * 100 AS flagged_percent
FROM (SELECT ingested_date, source_system, count(*) AS total FROM typed
      GROUP BY ingested_date, source_system) t
LEFT JOIN (SELECT run_date, source_system, count(*) AS exception_rows,
                  count(DISTINCT transaction_id) AS flagged
           FROM exceptions GROUP BY run_date, source_system) e
  ON t.ingested_date = e.run_date AND t.source_system IS NOT DISTINCT FROM e.source_system""")

WEEKLY_RULE_PIVOT = (_EXC + """SELECT w.week_start, w.total,
""" + ",\n".join(
    f"  CAST(coalesce((SELECT count(*) FROM exceptions e WHERE e.rule_name = '{r}' AND "
    f"CAST(date_trunc('week', e.run_date) AS DATE) = w.week_start), 0) AS BIGINT) AS {r.lower()}"
    for r in _RULES) + """
FROM (SELECT CAST(date_trunc('week', ingested_date) AS DATE) AS week_start, count(*) AS total
      FROM typed GROUP BY 1) w""")

FLAGGED_RATE_TREND = (_SUM + """SELECT s.run_date, CAST(count(*) AS INTEGER) AS days_7d,
       CAST(sum(p.total_transactions) AS BIGINT) AS total_7d,
       CAST(sum(p.flagged_transactions) AS BIGINT) AS flagged_7d,
       CAST(sum(p.flagged_transactions) AS DOUBLE) / sum(p.total_transactions) * 100 AS percent_7d
FROM summary s JOIN summary p ON p.run_date BETWEEN s.run_date - 6 AND s.run_date
GROUP BY s.run_date""")

PENDING_HIGH_VALUE_BACKLOG = ("WITH " + TYPED_CTE + """
SELECT vendor_id, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total,
       count(*) FILTER (WHERE approval_status IS NULL) AS null_status,
       min(posting_date) AS oldest_posting, max(ingested_date) AS last_day
FROM typed
WHERE amount >= CAST(5000 AS DECIMAL(38,9))
  AND (approval_status IS NULL OR approval_status <> 'APPROVED')
GROUP BY vendor_id""")

SPEND_ROLLUP = ("WITH " + TYPED_CTE + """
SELECT CASE grouping(cost_center, gl_account) WHEN 0 THEN 'detail' WHEN 1 THEN 'cost_center'
            ELSE 'total' END AS level,
       cost_center, gl_account, count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total
FROM typed GROUP BY ROLLUP (cost_center, gl_account)""")

LATE_POSTINGS = ("WITH " + TYPED_CTE + """
SELECT ingested_date, count(*) AS total,
       count(*) FILTER (WHERE posting_date < ingested_date) AS late,
       count(*) FILTER (WHERE ingested_date - posting_date > 30) AS late_over_30,
       CAST(max(ingested_date - posting_date) FILTER (WHERE posting_date < ingested_date)
            AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE posting_date > ingested_date) AS ahead,
       count(*) FILTER (WHERE posting_date IS NULL) AS unparsed
FROM typed GROUP BY ingested_date""")

UNKNOWN_VENDOR_SPEND = ("WITH " + TYPED_CTE + """
SELECT vendor_id, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total,
       count(DISTINCT ingested_date) AS days, min(ingested_date) AS first_day,
       max(ingested_date) AS last_day
FROM typed t
WHERE vendor_id IS NOT NULL
  AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL)
GROUP BY vendor_id""")

INACTIVE_VENDOR_SPEND = ("WITH " + TYPED_CTE + """
SELECT vendor_id, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total,
       min(ingested_date) AS first_day, max(ingested_date) AS last_day
FROM typed
WHERE vendor_id IN (SELECT vendor_id FROM vendor_master WHERE status = 'INACTIVE')
  AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master
                        WHERE status = 'ACTIVE' AND vendor_id IS NOT NULL)
GROUP BY vendor_id""")

SPLIT_PURCHASE_CANDIDATES = ("WITH " + TYPED_CTE + """
SELECT ingested_date AS run_date, vendor_id, count(*) AS parts,
       CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total, max(amount) AS max_amount
FROM typed
WHERE vendor_id IS NOT NULL AND amount > 0 AND amount < CAST(5000 AS DECIMAL(38,9))
GROUP BY ingested_date, vendor_id
HAVING count(*) >= 2 AND sum(amount) >= 5000""")

CROSS_DAY_DUPLICATE_INVOICES = ("WITH " + TYPED_CTE + """
SELECT vendor_id, invoice_id, count(DISTINCT ingested_date) AS days, count(*) AS rows,
       min(ingested_date) AS first_day, max(ingested_date) AS last_day,
       CAST(sum(amount) AS DECIMAL(38,9)) AS amount_total
FROM typed WHERE vendor_id IS NOT NULL AND invoice_id IS NOT NULL
GROUP BY vendor_id, invoice_id HAVING count(DISTINCT ingested_date) >= 2""")

VENDOR_DAILY_SPEND_RUNNING = ("WITH " + TYPED_CTE + """
SELECT vendor_id, run_date, day_rows, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY vendor_id ORDER BY run_date) AS DECIMAL(38,9))
         AS running_amount
FROM (SELECT vendor_id, ingested_date AS run_date, count(*) AS day_rows,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,9)) AS day_amount
      FROM typed WHERE vendor_id IS NOT NULL GROUP BY vendor_id, ingested_date) d""")

BENFORD_FIRST_DIGIT = ("WITH " + TYPED_CTE + """,
d AS (SELECT source_system,
             CAST(regexp_extract(CAST(abs(amount) AS VARCHAR), '([1-9])', 1) AS INTEGER) AS digit
      FROM typed WHERE amount IS NOT NULL AND amount <> 0),
g AS (SELECT DISTINCT source_system FROM d),
c AS (SELECT g.source_system, x.digit,
             (SELECT count(*) FROM d WHERE d.source_system IS NOT DISTINCT FROM g.source_system
                AND d.digit = x.digit) AS rows
      FROM g, range(1, 10) x(digit))
SELECT source_system, CAST(digit AS INTEGER) AS digit, rows,
       CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY source_system) AS share,
       log10(1 + 1.0 / digit) AS expected
FROM c""")

NEAR_DUPLICATE_INVOICES = ("WITH " + TYPED_CTE + """
SELECT ingested_date AS run_date,
       upper(regexp_replace(vendor_id, '[\\s-]', '', 'g')) AS vendor_key,
       upper(regexp_replace(invoice_id, '[\\s-]', '', 'g')) AS invoice_key,
       count(*) AS rows, count(DISTINCT (vendor_id, invoice_id)) AS spellings
FROM typed WHERE vendor_id IS NOT NULL AND invoice_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1 AND count(DISTINCT (vendor_id, invoice_id)) >= 2""")

NORMALIZATION_FAILURES = f"""SELECT ingested_date, field, failures FROM (
  SELECT ingested_date,
    count(*) FILTER (WHERE posting_date IS NOT NULL AND ({_date_sql('posting_date')}) IS NULL) AS posting_date,
    count(*) FILTER (WHERE amount IS NOT NULL
                     AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,9)) IS NULL) AS amount,
    count(*) FILTER (WHERE created_at IS NOT NULL AND ({_ts_sql('created_at')}) IS NULL) AS created_at,
    count(*) FILTER (WHERE ingested_date IS NOT NULL AND ({_date_sql('ingested_date')}) IS NULL)
      AS ingested_date_failures
  FROM raw_transactions GROUP BY ingested_date
) UNPIVOT (failures FOR field IN (posting_date, amount, created_at,
                                  ingested_date_failures AS 'ingested_date'))
WHERE failures > 0"""

_COPIES = """copies AS (
  SELECT transaction_id, posting_date, vendor_id, amount, currency, cost_center, gl_account,
         invoice_id, approval_status, source_system, created_at, ingested_date, count(*) AS n
  FROM raw_transactions
  GROUP BY ALL
)"""

RAW_REPEATED_LOADS = ("WITH " + _COPIES + """
SELECT ingested_date, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM copies GROUP BY ingested_date HAVING sum(n) > count(*)""")

REUSED_TRANSACTION_IDS = ("WITH " + _COPIES + """
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(DISTINCT ingested_date) AS days
FROM copies WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2""")

MASTER_KEY_CONFLICTS = """WITH entries AS (
  SELECT 'VENDOR' AS kind, vendor_id AS code, vendor_name AS name, status FROM vendor_master
  UNION ALL
  SELECT 'COST_CENTER', cost_center, department, status FROM cost_center_master
)
SELECT kind, code, count(*) AS rows, count(DISTINCT (name, status)) AS versions,
       count(DISTINCT (name, status)) > 1 AS conflicting
FROM entries WHERE code IS NOT NULL GROUP BY kind, code HAVING count(*) > 1"""

_DECISIONS = """decisions AS (
  SELECT transaction_id, rule_name, decision, reviewed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, rule_name
                                 ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS rn
    FROM exception_reviews WHERE decision IS NOT NULL) r
  WHERE rn = 1
)"""

REVIEW_COVERAGE = (_EXC.rstrip("\n") + ",\n" + _DECISIONS + """
SELECT e.rule_name, count(*) AS exception_rows,
       count(*) FILTER (WHERE d.decision IS NOT NULL) AS decided,
       count(*) FILTER (WHERE d.decision = 'CONFIRMED') AS confirmed,
       count(*) FILTER (WHERE d.decision = 'DISMISSED') AS dismissed
FROM exceptions e LEFT JOIN decisions d
  ON e.transaction_id = d.transaction_id AND e.rule_name = d.rule_name
GROUP BY e.rule_name""")

RULE_PRECISION_FROM_REVIEWS = ("WITH " + _DECISIONS + """
SELECT rule_name,
       CAST(date_trunc('month', CAST(timezone('UTC', reviewed_at) AS DATE)) AS DATE) AS month,
       count(*) FILTER (WHERE decision = 'CONFIRMED') AS confirmed,
       count(*) FILTER (WHERE decision = 'DISMISSED') AS dismissed,
       CAST(count(*) FILTER (WHERE decision = 'CONFIRMED') AS DOUBLE) / count(*) AS precision
FROM decisions GROUP BY 1, 2""")

THRESHOLD_PROXIMITY = ("WITH " + TYPED_CTE + """
SELECT ingested_date AS run_date, vendor_id,
       count(*) FILTER (WHERE amount >= 4750 AND amount < 5000) AS near_rows,
       count(*) AS positive_rows,
       CAST(count(*) FILTER (WHERE amount >= 4750 AND amount < 5000) AS DOUBLE) / count(*)
         AS near_share,
       CAST(sum(amount) FILTER (WHERE amount >= 4750 AND amount < 5000) AS DECIMAL(38,9))
         AS near_amount
FROM typed WHERE vendor_id IS NOT NULL AND amount > 0
GROUP BY ingested_date, vendor_id
HAVING count(*) FILTER (WHERE amount >= 4750 AND amount < 5000) > 0""")

DUPLICATE_AMOUNT_PAYMENTS = ("WITH " + TYPED_CTE + """,
r AS (SELECT vendor_id, amount, ingested_date AS day, invoice_id FROM typed
      WHERE vendor_id IS NOT NULL AND invoice_id IS NOT NULL AND amount > 0),
days AS (SELECT DISTINCT vendor_id, amount, day FROM r),
hits AS (
  SELECT d.vendor_id, d.amount, d.day FROM days d
  WHERE (SELECT count(DISTINCT x.invoice_id) FROM r x
         WHERE x.vendor_id = d.vendor_id AND x.amount = d.amount
           AND x.day BETWEEN d.day - 2 AND d.day) >= 2)
SELECT g.vendor_id, g.amount, coalesce(h.windows, 0) AS windows, g.rows, g.first_day, g.last_day
FROM (SELECT vendor_id, amount, count(*) AS rows, min(day) AS first_day, max(day) AS last_day
      FROM r GROUP BY vendor_id, amount) g
JOIN (SELECT vendor_id, amount, count(*) AS windows FROM hits GROUP BY vendor_id, amount) h
  ON g.vendor_id = h.vendor_id AND g.amount = h.amount""")

WEEKEND_POSTINGS = ("WITH " + TYPED_CTE + """
SELECT ingested_date, source_system, count(*) AS rows,
       count(*) FILTER (WHERE dayofweek(posting_date) IN (0, 6)) AS weekend_posted,
       count(*) FILTER (WHERE dayofweek(CAST(created_at AS DATE)) IN (0, 6)) AS weekend_created
FROM typed GROUP BY ingested_date, source_system
HAVING count(*) FILTER (WHERE dayofweek(posting_date) IN (0, 6)) > 0
    OR count(*) FILTER (WHERE dayofweek(CAST(created_at AS DATE)) IN (0, 6)) > 0""")

EXCEPTION_AGING = (_EXC.rstrip("\n") + ",\n" + _DECISIONS + """
SELECT e.transaction_id, e.rule_name, min(e.run_date) AS first_day, max(e.run_date) AS last_day,
       count(DISTINCT e.run_date) AS days_raised, count(DISTINCT e.run_date) > 1 AS recurring
FROM exceptions e
WHERE e.transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM decisions d WHERE d.transaction_id = e.transaction_id
                  AND d.rule_name = e.rule_name)
GROUP BY e.transaction_id, e.rule_name""")

VENDOR_MASTER_DRIFT = """WITH loads AS (
  SELECT loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_load
  FROM (SELECT DISTINCT loaded_at FROM vendor_master_loads)
), state AS (
  SELECT loaded_at, vendor_id,
         coalesce(list_sort(list(DISTINCT vendor_name) FILTER (WHERE vendor_name IS NOT NULL)), []) AS names,
         coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses
  FROM vendor_master_loads WHERE vendor_id IS NOT NULL GROUP BY ALL
), before AS (
  SELECT l.next_load AS loaded_at, s.vendor_id, s.names, s.statuses
  FROM state s JOIN loads l USING (loaded_at) WHERE l.next_load IS NOT NULL
), later AS (
  SELECT * FROM state WHERE loaded_at > (SELECT min(loaded_at) FROM vendor_master_loads)
)
SELECT coalesce(a.loaded_at, b.loaded_at) AS loaded_at, coalesce(a.vendor_id, b.vendor_id) AS vendor_id,
       CASE WHEN b.vendor_id IS NULL THEN 'ADDED' WHEN a.vendor_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       coalesce(b.names, []) AS names_before, coalesce(a.names, []) AS names_after,
       coalesce(b.statuses, []) AS statuses_before, coalesce(a.statuses, []) AS statuses_after
FROM later a FULL JOIN before b ON a.loaded_at = b.loaded_at AND a.vendor_id = b.vendor_id
WHERE a.vendor_id IS NULL OR b.vendor_id IS NULL OR a.names <> b.names OR a.statuses <> b.statuses"""

VENDOR_CHECK_AS_OF = f"""WITH {TYPED_CTE}, spend AS (
  SELECT ingested_date AS run_date, vendor_id, count(*) AS rows, sum(amount) AS amount_total,
         (SELECT max(loaded_at) FROM vendor_master_loads
          WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= ingested_date) AS load
  FROM typed WHERE vendor_id IS NOT NULL GROUP BY ingested_date, vendor_id
), held AS (
  SELECT loaded_at, vendor_id, CASE WHEN count(*) FILTER (WHERE status = 'INACTIVE') > 0
         AND count(*) FILTER (WHERE status = 'ACTIVE') = 0 THEN 'INACTIVE' ELSE 'GOOD' END AS standing
  FROM vendor_master_loads GROUP BY ALL
)
SELECT s.run_date, s.vendor_id, coalesce(h.standing, 'UNKNOWN') AS standing,
       coalesce(n.standing, 'UNKNOWN') AS standing_now, s.rows, s.amount_total
FROM spend s LEFT JOIN held h ON h.loaded_at = s.load AND h.vendor_id = s.vendor_id
LEFT JOIN held n ON n.loaded_at = (SELECT max(loaded_at) FROM vendor_master_loads) AND n.vendor_id = s.vendor_id
WHERE s.load IS NOT NULL AND coalesce(h.standing, 'UNKNOWN') <> 'GOOD'"""

MASTER_CODE_SUGGESTIONS = f"""WITH {TYPED_CTE}, known AS (
  SELECT DISTINCT 'VENDOR' AS kind, vendor_id AS code FROM vendor_master WHERE vendor_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'COST_CENTER', cost_center FROM cost_center_master WHERE cost_center IS NOT NULL
), used AS (
  SELECT 'VENDOR' AS kind, vendor_id AS code, amount FROM typed WHERE vendor_id IS NOT NULL
  UNION ALL
  SELECT 'COST_CENTER', cost_center, amount FROM typed WHERE cost_center IS NOT NULL
), unknown AS (
  SELECT kind, code, count(*) AS rows, sum(amount) AS amount_total,
         upper(regexp_replace(code, '[\\s\\pZ]', '', 'g')) AS key
  FROM used ANTI JOIN known USING (kind, code) GROUP BY kind, code
)
SELECT u.kind, u.code, CASE WHEN count(*) = 1 THEN min(k.code) END AS suggestion, count(*) AS candidates,
       any_value(u.rows) AS rows, any_value(u.amount_total) AS amount_total
FROM unknown u JOIN known k ON k.kind = u.kind AND upper(regexp_replace(k.code, '[\\s\\pZ]', '', 'g')) = u.key
WHERE u.key <> '' GROUP BY u.kind, u.code"""

VENDOR_MASTER_HISTORY = f"""WITH {TYPED_CTE}, loads AS (
  SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS load FROM (SELECT DISTINCT loaded_at FROM vendor_master_loads)
), state AS (
  SELECT load, vendor_id,
         coalesce(list_sort(list(DISTINCT vendor_name) FILTER (WHERE vendor_name IS NOT NULL)), []) AS names,
         coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses
  FROM vendor_master_loads JOIN loads USING (loaded_at) WHERE vendor_id IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, load - row_number() OVER (PARTITION BY vendor_id, names, statuses ORDER BY load) AS run FROM state
), intervals AS (
  SELECT vendor_id, names, statuses, min(load) AS first_load, max(load) AS last_load FROM runs GROUP BY vendor_id, names, statuses, run
), spend AS (
  SELECT vendor_id, amount, (SELECT count(*) FROM loads WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= ingested_date) AS load FROM typed
)
SELECT i.vendor_id, (SELECT loaded_at FROM loads WHERE load = first_load) AS valid_from,
       (SELECT loaded_at FROM loads WHERE load = last_load + 1) AS valid_to, names, statuses,
       count(s.load) AS rows, sum(s.amount) AS amount_total
FROM intervals i LEFT JOIN spend s ON s.vendor_id = i.vendor_id AND s.load BETWEEN first_load AND last_load
GROUP BY i.vendor_id, names, statuses, first_load, last_load"""

UNUSUAL_CODE_COMBINATIONS = f"""WITH {TYPED_CTE}, r AS (
  SELECT vendor_id, gl_account, cost_center FROM typed
  WHERE vendor_id IS NOT NULL AND gl_account IS NOT NULL AND cost_center IS NOT NULL
), n AS (SELECT count(*) AS n FROM r),
v AS (SELECT vendor_id, count(*) AS c FROM r GROUP BY ALL), g AS (SELECT gl_account, count(*) AS c FROM r GROUP BY ALL),
k AS (SELECT cost_center, count(*) AS c FROM r GROUP BY ALL),
together AS (
  SELECT vendor_id, gl_account, cost_center, count(*) AS rows FROM r
  GROUP BY GROUPING SETS ((vendor_id, gl_account), (vendor_id, cost_center), (gl_account, cost_center), (vendor_id, gl_account, cost_center))
), expected AS (
  SELECT t.*, CAST(n AS DOUBLE) * coalesce(v.c / n, 1) * coalesce(g.c / n, 1) * coalesce(k.c / n, 1) AS expected_rows
  FROM together t CROSS JOIN n LEFT JOIN v USING (vendor_id) LEFT JOIN g USING (gl_account) LEFT JOIN k USING (cost_center)
)
SELECT vendor_id, gl_account, cost_center, rows, expected_rows FROM expected
WHERE expected_rows >= 5 - 1e-9 AND rows <= 0.25 * expected_rows + 1e-9"""

SMALL_THEN_LARGE_PAYMENTS = f"""WITH {TYPED_CTE}, r AS (
  SELECT DISTINCT vendor_id, transaction_id, created_at, amount FROM typed
  WHERE vendor_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
), larges AS (
  SELECT l.*, (SELECT max(o.created_at) FROM r o WHERE o.vendor_id = l.vendor_id AND o.created_at < l.created_at AND o.amount >= 500) AS since
  FROM r l WHERE amount >= 5000
)
SELECT l.vendor_id, l.transaction_id, l.created_at, l.amount, count(*) AS small_rows, sum(s.amount) AS small_total,
       min(s.created_at) AS run_start
FROM larges l JOIN r s ON s.vendor_id = l.vendor_id AND s.amount < 500 AND s.created_at < l.created_at
  AND (l.since IS NULL OR s.created_at > l.since)
GROUP BY l.vendor_id, l.transaction_id, l.created_at, l.amount HAVING count(*) >= 3"""

EXCEPTION_CASE_FILES = (_EXC.rstrip("\n") + ",\n" + _DECISIONS + """, cases AS (
  SELECT e.run_date, e.transaction_id, e.vendor_id, e.invoice_id, e.amount,
         list_sort(list(DISTINCT e.rule_name)) AS rules,
         coalesce(list_sort(list(DISTINCT e.rule_name) FILTER (WHERE d.decision = 'CONFIRMED')), []) AS confirmed,
         coalesce(list_sort(list(DISTINCT e.rule_name) FILTER (WHERE d.decision = 'DISMISSED')), []) AS dismissed,
         coalesce(list_sort(list(DISTINCT e.rule_name) FILTER (
           WHERE d.decision IS NULL OR d.decision NOT IN ('CONFIRMED', 'DISMISSED'))), []) AS open,
         (SELECT max(loaded_at) FROM vendor_master_loads
          WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= e.run_date) AS load
  FROM exceptions e LEFT JOIN decisions d ON d.transaction_id = e.transaction_id AND d.rule_name = e.rule_name
  GROUP BY e.run_date, e.transaction_id, e.vendor_id, e.invoice_id, e.amount
), bills AS (
  SELECT vendor_id, invoice_id, ingested_date, count(*) AS n FROM typed GROUP BY ALL
), standings AS (
  SELECT loaded_at, vendor_id, CASE WHEN count(*) FILTER (WHERE status = 'INACTIVE') > 0
         AND count(*) FILTER (WHERE status = 'ACTIVE') = 0 THEN 'INACTIVE' ELSE 'GOOD' END AS standing
  FROM vendor_master_loads GROUP BY ALL
)
SELECT c.run_date, c.transaction_id, c.vendor_id, c.invoice_id, c.amount, c.rules, c.confirmed, c.dismissed, c.open,
       CAST(coalesce((SELECT sum(b.n) FROM bills b WHERE b.vendor_id = c.vendor_id AND b.invoice_id = c.invoice_id
                      AND b.ingested_date = c.run_date), 0) AS BIGINT) AS same_day_rows,
       (SELECT count(*) FROM bills b WHERE b.vendor_id = c.vendor_id AND b.invoice_id = c.invoice_id
        AND b.ingested_date < c.run_date) AS earlier_days,
       CASE WHEN c.vendor_id IS NOT NULL AND c.load IS NOT NULL THEN coalesce(s.standing, 'UNKNOWN') END AS vendor_standing
FROM cases c LEFT JOIN standings s ON s.loaded_at = c.load AND s.vendor_id = c.vendor_id""")
