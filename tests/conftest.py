import os
import tempfile

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="starloom-tests", conf={"spark.sql.shuffle.partitions": "8"})
    if not session.sparkContext.getCheckpointDir():
        # Only where the environment names no shared folder: tests run on one machine.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
