"""Languages per source before and after filtering, against DuckDB."""

import os

import duckdb
import pytest

from tests.helpers import canonical, columns
from txnaudit.llm.jobs import corpus_language_mix
from txnaudit.llm.mix import LANGUAGE_MIX, language_mix


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_language_mix_equals_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected, got = con.execute(LANGUAGE_MIX).fetchdf(), corpus_language_mix(spark, folder).toPandas()
    assert columns(got) == columns(expected)
    assert canonical(got) == canonical(expected)


def test_labels_that_repeat_or_say_nothing(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", None), (None, "a", None), (3, None, "en"), (4, "b", "de")], "doc_id long, source string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (2, None, None), (None, 0, 1), (4, 0, None), (9, 0, 0)], "doc_id long, quality int, toxic int")
    got = {(r.source, r.lang): tuple(r)[2:] for r in language_mix(docs, labels).collect()}
    assert got == {("a", "en"): (2, 2, 2, 1.0, 0.5, 0.0), ("a", None): (2, 1, 0, 0.0, 0.5, 1.0),
                   (None, "en"): (1, 0, 0, None, 1.0, 1.0), ("b", "de"): (1, 1, 1, 1.0, 1.0, None)}
    assert language_mix(docs.limit(0), labels).count() == 0
