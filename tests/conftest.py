import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from evalspark.config import build_session

    conf = {}
    if not _checkpoint_dir_configured():
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="evalspark-test-")
    session = build_session("evalspark-tests", master="local[*]", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _checkpoint_dir_configured() -> bool:
    from pyspark import SparkConf

    return SparkConf().get("spark.checkpoint.dir", None) is not None


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
