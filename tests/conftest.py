import os
import shutil
import tempfile

import pytest

from crossrate.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crossrate-test-")
    s = build_session("local[4]", 4, app_name="crossrate-tests",
                      extra_conf={"spark.checkpoint.dir": f"{scratch}/shared",
                                  "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
