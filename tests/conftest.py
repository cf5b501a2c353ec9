import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from casetide.models.forecaster import random_forest
from casetide.plans.training import train_forecaster
from casetide.session import create_local_session
from tests import awkward
from tests.support import write_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST transitions at midnight to expose time zone dependencies.
    session = create_local_session(
        8, **{"spark.sql.session.timeZone": "America/Santiago"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def trained(spark, sample_data, tmp_path_factory) -> Path:
    """Train once on the sample data and return the output folder."""
    folder = tmp_path_factory.mktemp("trained")
    train_forecaster(spark, sample_data, str(folder))
    return folder


@pytest.fixture(scope="session")
def model_dir(trained) -> str:
    return str(trained / "model")


@pytest.fixture
def few_trees(spark):
    """Return a random forest with a tenth of the default tree count, for jobs that fit many models."""
    return random_forest(trees=10)


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
