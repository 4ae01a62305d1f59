"""Safe typing of raw text into dates, timestamps and decimals.

All functions build JVM-side Column expressions (no Python UDF), so they stay
inside whole-stage code generation. Each returns NULL instead of failing, as
ANSI mode would otherwise raise on dirty input.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnaudit.schemas import AMOUNT_TYPE

# A calendar date written year-month-day: four-digit year, one- or two-digit
# month and day, surrounded by optional white space.
DATE_PATTERN = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*$"

# A date, optionally followed by 'T' or one space and hh:mm:ss with up to six
# fraction digits, then optionally 'Z' or a +hh:mm / -hh:mm offset.
TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?"
    r"(Z|[+-]\d{2}:\d{2})?\s*$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space that a valid value may carry around it (the characters \s matches).
_SPACE = " \t\n\r\f\u000b"


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_SPACE))


def safe_date(c: Column | str) -> Column:
    """Text -> DATE, or NULL unless it is a real year-month-day date.

    One validating regular expression pins the exact shape; the cast then
    accepts one- or two-digit month and day and rejects impossible days.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), _trimmed(c).try_cast("date"))


def safe_timestamp(c: Column | str) -> Column:
    """Text -> TIMESTAMP, or NULL. A value without a zone is read as UTC.

    The shape is checked by one regular expression (so the cast's leniency,
    such as a bare year or a bare time of day, never applies); a missing zone
    becomes 'Z' so the session time zone plays no part.
    """
    c = _col(c)
    t = _trimmed(c)
    n = F.length(t)
    zulu = t.endswith("Z")
    offset = (F.substring(t, -3, 1) == ":") & F.substring(t, -6, 1).isin("+", "-") & (n > 10)
    zone = F.when(zulu, F.lit("Z")).when(offset, F.substring(t, -6, 6)).otherwise(F.lit("Z"))
    body = (F.when(zulu, t.substr(F.lit(1), n - 1)).when(offset, t.substr(F.lit(1), n - 6))
            .otherwise(t))
    has_time = (F.locate("T", body) > 0) | (F.locate(" ", body) > 0)
    body = F.when(has_time, body).otherwise(F.concat(body, F.lit("T00:00:00")))
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.concat(body, zone).try_cast("timestamp"))


def safe_amount(c: Column | str) -> Column:
    """DOUBLE -> DECIMAL(38,9), halves away from zero; NaN, infinity and
    values beyond 29 integer digits become NULL."""
    return _col(c).try_cast(AMOUNT_TYPE)


def decimal_literal(value) -> Column:
    """A threshold as an exact DECIMAL(38,9) literal (fails loudly if it does not fit)."""
    return F.lit(Decimal(str(value))).cast(AMOUNT_TYPE)


def date_literal(value) -> Column:
    """An ISO date string or date object as a DATE literal."""
    return F.lit(str(value)).cast("date")


def safe_double(c: Column | str) -> Column:
    """Trimmed text -> DOUBLE: an optional sign then digits with an optional
    point and exponent, or nan / inf / infinity in any case; else NULL."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    numeric = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    special = F.regexp_extract(F.lower(t), r"^([+-]?)(nan|inf|infinity)$", 2)
    negative = F.regexp_extract(F.lower(t), r"^([+-]?)(nan|inf|infinity)$", 1) == "-"
    return (F.when(numeric, t.try_cast("double"))
            .when(special == "nan", F.lit(float("nan")))
            .when((special != "") & negative, F.lit(float("-inf")))
            .when(special != "", F.lit(float("inf"))))


def percent_text(flagged: Column | str, total: Column | str) -> Column:
    """flagged / total * 100 as text with two decimals, halves rounded up,
    computed exactly in integer arithmetic; 'n/a' when undefined."""
    f, t = _col(flagged).cast("bigint"), _col(total).cast("bigint")
    hundredths = F.floor((f * 20000 + t).cast("decimal(38,0)")
                         / (t * 2).cast("decimal(38,0)")).cast("bigint")
    text = F.concat(F.floor(hundredths / 100).cast("string"), F.lit("."),
                    F.lpad((hundredths % 100).cast("string"), 2, "0"))
    return F.when(t.isNull() | (t == 0) | f.isNull(), F.lit("n/a")).otherwise(text)


def html_escape(c: Column | str) -> Column:
    """Escape &, <, >, double and single quotes so a value cannot add markup."""
    c = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c
