import os
from pathlib import Path

import pytest

from callscope.session import build_session
from tests import hostile
from tests.builders import write_source


def pytest_addoption(parser):
    parser.addoption(
        "--sources",
        default="hostile",
        help="the sources that whole jobs are checked on: hostile, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "any_source" in metafunc.fixturenames:
        metafunc.parametrize(
            "any_source", metafunc.config.getoption("sources").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("hostile"), **hostile.generate_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def any_source(request) -> str:
    if request.param in ("hostile", "empty"):
        return request.getfixturevalue(f"{request.param}_source")
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
