import os
import tempfile

import pytest

from ripplog.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", 8)
    if not s.sparkContext.getConf().get("spark.checkpoint.dir", None) and \
            not s.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ripplog-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
