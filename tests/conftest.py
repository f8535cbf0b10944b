import os
from dataclasses import replace
from pathlib import Path

import pytest

from ebbwatch.learning import settings
from ebbwatch.learning.training_data import TrainingData
from ebbwatch.plans.classifiers import load_training_data
from ebbwatch.runtime import start_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # Keep small tables in multiple partitions to expose bugs in merging per-partition results.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_data(spark, odd) -> TrainingData:
    return load_training_data(spark, odd)


@pytest.fixture
def few_trees(monkeypatch) -> None:
    """Reduce ensemble sizes for tests that check model construction rather than predictive performance."""
    for name, value in list(vars(settings).items()):
        if isinstance(value, settings.BoostSettings):
            monkeypatch.setattr(settings, name, replace(value, tree_count=8, rate=0.3))
    monkeypatch.setattr(settings, "ADABOOST_STUMPS", 8)


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
