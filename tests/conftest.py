import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    s = build_session("local[*]", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
