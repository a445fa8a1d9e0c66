import os
from contextlib import ExitStack, nullcontext
from pathlib import Path

import pytest

from farelake.session import build_session, configured
from tests.awkward_data import (
    write_edge_case_tables,
    write_empty_tables,
    write_extreme_tables,
)
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("farelake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def extreme_data(tmp_path_factory) -> str:
    return write_extreme_tables(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, key, value))


@pytest.fixture(params=["as_small", "as_large"])
def any_scale(request, spark):
    """Run a test twice: once with the defaults and once forcing the large-input code paths."""
    with as_if_large(spark) if request.param == "as_large" else nullcontext():
        yield
