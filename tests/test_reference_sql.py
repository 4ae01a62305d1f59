"""Each job with reference SQL must equal it, as a bag of rows, on DuckDB.

Run on the smallest scale and on the odd-rows copy (NULLs, repeated rows and
repeated keys). Run-time stamps are left out of the comparison.
"""

import os

import duckdb
import pytest

from tests.helpers import canonical, columns
from txnaudit.plans import queries as Q
from txnaudit.plans import reference_sql as RS

TABLES = ["raw_transactions", "vendor_master", "cost_center_master", "control_rules",
          "exception_reviews", "master_feed", "landing_lines", "vendor_master_loads"]

NAMES = sorted(n.lower() for n, v in vars(RS).items()
               if n.isupper() and isinstance(v, str) and not n.endswith("_CTE")
               and hasattr(Q, n.lower()))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_equals_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    expected = _duck(folder).execute(getattr(RS, name.upper())).fetchdf()
    got = getattr(Q, name)(spark, folder).toPandas()
    assert columns(got) == columns(expected)
    assert canonical(got) == canonical(expected)
