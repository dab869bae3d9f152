import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def build_session(*args, **kwargs):
    from postlens.session import build_session as build

    return build(*args, **kwargs)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="postlens-tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        "postlens-tests",
        shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.postlens.outputDir": f"{scratch}/out",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="postlens-case-", dir="/tmp")
