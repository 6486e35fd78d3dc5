import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chargebook import build_session
from tests.conditions import configured, override_split_threshold
from tests.ledgers import generate_edge_case_tables, make_example_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: group splitting and shuffle joins."""
    with override_split_threshold(spark, 20):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_ledger(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_ledger(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_ledger(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hand_worked_ledger(tmp_path: Path) -> str:
    return write_tables(tmp_path / "ledger", **make_example_tables())


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
