import os
import tempfile

import pytest

from tickvault.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", app_name="tickvault-tests", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                  "spark.driver.memory": "4g"})
    yield s
    s.stop()
