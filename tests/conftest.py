import os
import tempfile

import pytest

from txnaudit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", "txnaudit-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
               "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
