"""Intermediate tables in the folder that all executors share, and bounded filters."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnaudit.session import new_work_dir

#: Rows that the list of buckets of `divide` can hold at most.
BUCKETS = 2 ** 18


#: Folders that `store` made in this process, by the tables that it returned.
_FOLDERS: WeakKeyDictionary = WeakKeyDictionary()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[stored] = path
    return stored


def release(*stored: DataFrame) -> None:
    """Delete tables that `store` returned, once nothing will read them any more."""
    for df in stored:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(df))
        path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def divide(df: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of df that may have a key of ids, and those that surely have none.

    Keys are compared by one of 2**18 buckets, so what is broadcast has a fixed
    bound. A join on the key decides about the first part; the second needs no
    shuffle.
    """
    buckets = F.broadcast(ids.select(_bucket(F.col(key)).alias("_bucket")).distinct())
    mine = _bucket(df[key]) == buckets["_bucket"]
    return df.join(buckets, mine, "left_semi"), df.join(buckets, mine, "left_anti")


def fresh(df: DataFrame, name: str) -> str:
    """A column name that df does not use yet, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
