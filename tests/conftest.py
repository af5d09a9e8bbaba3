import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from leadfunnel.session import build_session
    stage_dir = tempfile.mkdtemp(prefix="leadfunnel-test-")
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "leadfunnel.stage.dir": stage_dir})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
