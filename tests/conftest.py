import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from airtally.session import build_session
from airtally.sinks.redis_hashes import RedisHashes
from airtally.sinks.warehouse import ParquetWarehouse
from airtally.sources.files import load_provinces
from airtally.streaming.job import StreamSettings
from tests.odd_data import write_edge_case_dataset
from tests.support import PROVINCE_LINES, TopicProducer, FileBackedRedis, write_lines

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a DST gap in the logs' time range, which must not affect results."""
    # Hundreds of tiny jobs run faster without the JVM's optimising compiler.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _FAST_STARTUP_JVM_OPTIONS)
    session = build_session(
        "airtally-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def province_file(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lines(
        tmp_path_factory.mktemp("provinces") / "provinces.txt", PROVINCE_LINES
    )


@pytest.fixture(scope="session")
def provinces(spark: SparkSession, province_file: str) -> DataFrame:
    return load_provinces(spark, province_file)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def hashes(tmp_path: Path) -> RedisHashes:
    return RedisHashes(str(tmp_path / "redis"), connect=FileBackedRedis)


@pytest.fixture
def feed(tmp_path: Path) -> TopicProducer:
    return TopicProducer(tmp_path / "topic")


@pytest.fixture
def settings(tmp_path: Path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "output"))
