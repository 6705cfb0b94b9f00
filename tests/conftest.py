import os
from pathlib import Path

import pytest

from usage_ledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a non-UTC time zone, so every test also checks time zone independence."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # Disable AQE coalescing so small shuffles still exercise cross-partition logic, as they would at scale.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("usage-ledger-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")
