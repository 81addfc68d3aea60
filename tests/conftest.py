import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from accountlens.session import build_session
from tests.messy import generate_messy_tables
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Fail on accidental Cartesian products.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("accountlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples: str) -> str:
    """Path to realistic extracts with about 1,500 accounts."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample(samples: str) -> str:
    """Path to realistic extracts large enough to evaluate models and estimates."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small extracts with many nulls, ties, duplicates and hot keys."""
    return write_extracts(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def extracts_of(tmp_path) -> Callable[[dict[str, list[dict]]], str]:
    """Factory that writes rows, keyed by table name, to a new extracts directory and returns its path."""
    extract_dirs = (tmp_path / f"extracts-{i}" for i in count())
    return lambda tables: write_extracts(next(extract_dirs), tables)


@pytest.fixture
def output(tmp_path) -> str:
    """Output directory for a job's tables."""
    return str(tmp_path / "output")
