"""Reversals, level changes, earlier bills and vendor alerts against plain versions."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from txnaudit.functions.levels import change_points
from txnaudit.operators import patterns as PA
from txnaudit.operators import payments as PY
from txnaudit.operators import rules as R
from txnaudit.operators.normalize import normalize
from txnaudit.schemas import RAW_TRANSACTIONS, VALIDATED_TRANSACTIONS
from txnaudit.streaming import jobs as SJ

DAY = dt.date(2026, 1, 1)


def typed_rows(spark, rows):
    """Rows given as (vendor, id, amount, day number)."""
    full = [(i, None, v, None if a is None else Decimal(a), None, None, None, None, None, None, None, DAY + dt.timedelta(d)) for v, i, a, d in rows]
    return spark.createDataFrame(full, VALIDATED_TRANSACTIONS)


def plain_reversals(rows):
    """Credits one by one, each taking the last unused payment."""
    order = lambda r: (r[3], r[1] is not None, r[1] or "")
    free, out = defaultdict(list), []
    for v, i, a, d in sorted((r for r in rows if r[0] and r[2]), key=lambda r: (r[3], r[2] < 0, *order(r)[1:])):
        if a > 0:
            free[v, a].append((DAY + dt.timedelta(d), i))
        else:
            out.append((DAY + dt.timedelta(d), i, v, Decimal(a), *(free[v, -a].pop() if free[v, -a] else (None, None))))
    return Counter(out)


@pytest.mark.parametrize("seed", range(3))
def test_credits_take_the_last_unused_payment(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["V1", "V2", None]), rng.choice([None, *map(str, range(30))]), rng.choice([5, 5, 7, -5, -5, -7, 0, None]), rng.randrange(12)) for _ in range(900)]
    got = Counter(map(tuple, PY.match_reversals(typed_rows(spark, rows)).collect()))
    assert got == plain_reversals(rows) and any(k[4] for k in got) and any(k[4] is None for k in got)


def test_a_series_splits_where_its_level_moves():
    assert change_points([0] * 30 + [10] * 30) == [30]
    assert change_points([1, 2] * 30 + [50, 51] * 20 + [1, 2] * 30) == [60, 100]
    assert change_points([7] * 50) == change_points([]) == change_points([3]) == []
    assert change_points([0, 10 ** 30] * 20) == []


def test_spend_changes_follow_their_series(spark):
    # One made-up vendor moves from 10 to 40 a day, one stays, one is paid on a single day.
    rows = [("V1", "a", 10 if d < 20 else 40, d) for d in range(50)] + [("V2", "b", 3, d) for d in range(50)] + [("V3", "c", 9, 25), (None, "d", 1, 59)]
    got = {r.vendor_id: tuple(r)[1:] for r in PA.vendor_spend_changes(typed_rows(spark, rows)).where("vendor_id = 'V1'").orderBy("change_date").limit(1).collect()}
    assert got == {"V1": (DAY + dt.timedelta(20), 10.0, 40.0)}
    assert {r.vendor_id for r in PA.vendor_spend_changes(typed_rows(spark, rows)).collect()} == {"V1", "V2"}
    assert PA.vendor_spend_changes(typed_rows(spark, [])).count() == 0


def test_vendor_alerts_open_once_and_survive_a_restart(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_transactions.parquet")).where("ingested_date < '2026-01-20'")
    os.makedirs(f"{scratch}/watch")

    def start():
        stream = spark.readStream.schema(RAW_TRANSACTIONS).parquet(f"{scratch}/watch/*")
        return SJ.start_vendor_alerts(spark, stream, f"{scratch}/days", f"{scratch}/alerts", f"{scratch}/landed", f"{scratch}/ck", 2)

    for k, part in enumerate(raw.randomSplit([0.4, 0.3, 0.3], seed=5)):
        part.coalesce(1).write.parquet(f"{scratch}/watch/p{k}")
        query = start()
        query.processAllAvailable()
        query.stop()
    severe = R.validate(normalize(raw), [R.positive(), R.unique_pair(), R.approval(5000)])
    days = defaultdict(Counter)
    for r in severe.collect():
        days[r.vendor_id, r.rule_name][r.run_date] += 1
    expected = []
    for key, counts in days.items():
        for day in sorted(counts):
            if not expected or expected[-1][:2] != key or (day - expected[-1][3]).days > 2:
                expected.append((*key, day, day, 0))
            expected[-1] = (*expected[-1][:3], day, expected[-1][4] + counts[day])
    got = SJ.vendor_episodes(SJ.read_vendor_days(spark, f"{scratch}/days"), 2).collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    alerts = SJ.read_vendor_alerts(spark, f"{scratch}/alerts").collect()
    assert len({a.batch for a in alerts}) == 3
    for v, rule, first, last, _ in expected:  # at least one alert each; more only where episodes have merged since
        mine = [a for a in alerts if (a.vendor_id, a.rule_name) == (v, rule) and first <= a.alerted_day <= last]
        assert mine and all((b.first_day - a.alerted_day).days > 2 or (a.first_day - b.alerted_day).days > 2 for a in mine for b in mine if a is not b)
