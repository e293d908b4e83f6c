import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from liveboard.session import start_session
from liveboard.sources.files import SharedPath
from tests.messy import make_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose time-zone-dependent expressions.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run faster with the C2 JIT compiler disabled.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return make_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    """Return a target folder that does not exist yet."""
    return SharedPath(spark, str(tmp_path / "target"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
