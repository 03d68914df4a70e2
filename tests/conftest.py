import os
from pathlib import Path

import pytest

from forecourt.session import session_builder
from tests.awkward import EdgeCaseGenerator
from tests.building import write_corrupted_sources, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("forecourt-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of the medium-scale tables with injected nulls, duplicate rows and duplicate keys."""
    return write_corrupted_sources(
        data_dir / "sf0.01", tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(tmp_path_factory):
    """Return a factory that writes rows to a new source directory, leaving omitted tables empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
