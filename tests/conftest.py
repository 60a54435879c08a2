import os
from pathlib import Path

import pytest

from studytrail.session import build_session

# The test tables are too small to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose unintended time zone dependencies.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _DataDirs(dict):
    def __missing__(self, name):
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")


@pytest.fixture(scope="session")
def sample_dirs():
    """Map scale factors to sample data directories. Looking up a missing one skips the test."""
    data_root = os.environ.get("TEST_DATA_DIR")
    names = ("sf0.001", "sf0.01", "sf0.1") if data_root else ()
    return _DataDirs({name: str(Path(data_root, name)) for name in names})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
