import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.frames import literal_rows
from starloom.plans.normalise.job import normalise
from starloom.runtime.session import build_session, session_settings
from starloom.sources.store import Store, Version
from tests import awkward, hall
from tests.events import recorded_work

Frame = Callable[[Iterable[Sequence], str | StructType], DataFrame]

# Test jobs are too short to benefit from the optimising (C2) JIT compiler.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with DST, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, awkward.make_tables(seed=1))
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def frame(spark) -> Frame:
    return lambda rows, schema: literal_rows(spark, rows, schema)


@pytest.fixture(scope="session")
def record(spark, tmp_path_factory):
    """Capture read, shuffle and write metrics and all query plans for a ``with`` block."""
    return lambda: recorded_work(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def hall_tables(spark) -> Version:
    """Return the normalised tables for the small pool hall dataset."""
    return normalise(hall.export(spark), Store.fresh(spark, "hall"), hall.LOADED_AT)
