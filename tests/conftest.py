import os

import pytest

from comeback.queries.tables import SCHEMAS
from comeback.session import build_session
from tests import growing_logs, odd_tables
from tests.builders import write_parquet
from tests.usage import recorded

pytest.register_assert_rewrite("tests.compare")

# The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
LOW_OVERHEAD_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "comeback tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            **LOW_OVERHEAD_CONF,
            # Use a large UTC offset so that time-zone-dependent results fail the tests.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def growing_dirs(spark, tmp_path_factory) -> list[str]:
    sizes = growing_logs.LOG_SIZES
    return [
        growing_logs.write(spark, tmp_path_factory.mktemp("log"), num_rows)
        for num_rows in sizes
    ]


@pytest.fixture
def memory_growth(spark, growing_dirs, settings, monkeypatch):
    """Return a function that measures a query's peak task memory ratio for an 8x larger log.

    Input is partitioned as if on one core, with size targets low enough that the smaller log
    already fills its partitions.
    """
    monkeypatch.setattr("comeback.session.TASK_INPUT_BYTES", 2**19, raising=False)
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    )

    def measure_peak_task_memory(query, data_dir: str) -> int:
        # Update the mtime so the log is stored again, even if an earlier test published it.
        os.utime(f"{data_dir}/attribution.parquet")
        with recorded(spark) as usage:
            query(spark, data_dir).count()
        return usage.task_memory

    def measure_growth(query) -> float:
        small_peak, large_peak = (
            measure_peak_task_memory(query, data_dir) for data_dir in growing_dirs
        )
        return large_peak / small_peak

    return measure_growth
