"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from scopecast.session import CHECKPOINT_SETTING, build_session
from tests import made_up
from tests.support import DataSet

SYNTHETIC_DATASETS = {"awkward": made_up.awkward_tables, "bare": made_up.bare_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="data sets to run every job on: 'awkward', 'bare' or folders in TEST_DATA_DIR, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Far from UTC, so that a job which depends on the session's time zone fails.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def open_data(spark, tmp_path_factory):
    """Return a function that loads a dataset by name: a synthetic one, or a directory in ``TEST_DATA_DIR``."""
    cache = {}

    def load_dataset(name: str) -> DataSet:
        if name not in cache:
            if name in SYNTHETIC_DATASETS:
                data_dir = made_up.write_tables(
                    SYNTHETIC_DATASETS[name](), tmp_path_factory.mktemp(name)
                )
            else:
                data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
            cache[name] = DataSet(spark, data_dir)
        return cache[name]

    return load_dataset


@pytest.fixture
def data(request, open_data):
    """Provide each dataset listed in ``--tables`` in turn."""
    return open_data(request.param)


@pytest.fixture
def awkward(open_data):
    return open_data("awkward")


@pytest.fixture
def generated(open_data):
    return open_data("sf0.001")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for one test. Teardown resets it to its default."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure):
    """Disable adaptive partition coalescing, so that small test data is spread across tasks like a large dataset."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
