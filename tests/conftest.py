import os
import tempfile

import pytest

from kpiforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("kpiforge-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiforge-test-ckpt-"))
    if not session.conf.get("kpiforge.output.dir", None):
        session.conf.set("kpiforge.output.dir", tempfile.mkdtemp(prefix="kpiforge-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
