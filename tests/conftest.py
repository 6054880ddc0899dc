import os
import tempfile

import pytest

from rivulet.session import build_session, use_checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    use_checkpoint_root(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def topic(spark, payloads, partition=0):
    """A topic log made of the given payloads, seq numbered from 1 in arrival order."""
    import datetime as dt

    from rivulet.schemas import TOPIC_LOG

    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i + 1, partition, base + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_LOG)
