import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """A folder of source tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from tallyhouse.session import build_session

    scratch = tempfile.mkdtemp(prefix="tallyhouse-tests-", dir="/tmp")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = repo + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = build_session(
        "tallyhouse-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.tallyhouse.warehouse.dir": scratch + "/warehouse",
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.executorEnv.PYTHONPATH": repo,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
