import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from foodflow.session import build_session

    s = build_session("local[4]", app_name="foodflow-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    sc = s.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foodflow-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return str(data_dir / "sf0.001")
