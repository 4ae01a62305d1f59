"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal

import pandas as pd

RUN_TIME_COLUMNS = {"detected_at", "created_at"}


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2 ** 53:
            return str(int(v))
        return repr(round(v, 9))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    return str(v)


def canonical(df: pd.DataFrame, drop=RUN_TIME_COLUMNS) -> list[tuple]:
    """Rows as sorted tuples of normalized values (a bag, order-insensitive)."""
    cols = [c for c in df.columns if c not in drop]
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def columns(df: pd.DataFrame, drop=RUN_TIME_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in drop]
