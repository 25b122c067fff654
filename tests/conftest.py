from __future__ import annotations

import os
from pathlib import Path

import pytest

from kickstand import build_session
from tests import parallel

pytest.register_assert_rewrite("tests.comparing")


def pytest_configure(config):
    parallel.register(config)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Skip the optimising JIT compiler, which costs more than it saves on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            # Disable artifact isolation so that test sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample warehouses.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
