import os
from pathlib import Path

import pytest

from flowlens.operators.side_tables import SMALL_BYTES_SETTING
from flowlens.session import create_session, temporary_conf


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("flowlens tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the path to a small edge-case dataset with nulls, duplicate rows and duplicate keys."""
    path = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not path.is_dir():
        pytest.skip(f"there is no {path}")
    return str(path)


@pytest.fixture(params=["small side tables", "large side tables"])
def either_join(request, spark):
    """Run a test twice: with side tables broadcast, and with them treated as too large to broadcast."""
    with temporary_conf(
        spark, SMALL_BYTES_SETTING, -1 if request.param.startswith("large") else 2**25
    ):
        yield
