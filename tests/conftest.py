import os
import time
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from loomwork.session import build_session
    s = build_session("local[8]", shuffle_partitions=8, extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt")))
    yield s


@pytest.fixture(scope="session")
def sf01():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck01(sf01):
    from tests.compare import duck
    return duck(sf01)


@pytest.fixture(scope="session")
def snap01(spark, sf01):
    from loomwork.tables import Snapshot
    return Snapshot(spark, sf01)
