"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from feedmart.session import build_session
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(shared_folder),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated dataset with about 5,000 posts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, str]):
        original = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original.items():
                spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    with settings(LARGE_DATA_SETTINGS):
        yield
