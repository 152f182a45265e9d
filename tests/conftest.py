"""Shared Spark session and test data fixtures."""

import json
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offertrail import Store, local_session
from offertrail.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import Record, write_tables


@pytest.fixture(scope="session")
def event_log(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, event_log: Path
) -> Iterator[SparkSession]:
    plan_events = ("ExecutionStart", "AdaptiveExecutionUpdate")
    session = local_session(
        cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            # The tables are tiny, so JVM startup time matters more than JIT optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
            ),
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.log.level": "ERROR",
            # The event log is only needed for task metrics.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(
                f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
                for name in plan_events
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rows_read(spark: SparkSession, event_log: Path) -> Callable[[Callable], int]:
    """Return a function that counts an action's input rows. No other jobs may run concurrently."""

    def count_input_rows(action: Callable) -> int:
        flush, (log_path,) = (
            spark._jsc.sc().listenerBus().waitUntilEmpty,
            event_log.glob("local*"),
        )
        flush()
        with log_path.open() as log_file:
            log_file.seek(0, os.SEEK_END)
            action()
            flush()
            tasks = [
                json.loads(line)
                for line in log_file
                if '"SparkListenerTaskEnd"' in line
            ]
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in tasks
            if "Task Metrics" in task
        )

    return count_input_rows


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session configured to plan kilobyte-sized inputs as if they were gigabytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: Path) -> Store:
    return Store(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark: SparkSession, data_root: Path) -> Store:
    """Return a dataset large enough to evaluate model accuracy."""
    return Store(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, awkward_rows, tmp_path_factory: pytest.TempPathFactory
) -> Store:
    return Store(spark, write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Store:
    return Store(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a named table from records. Omitted columns are null."""

    def create_df(name: str, *rows: Record) -> DataFrame:
        schema = SCHEMAS[name]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="module")
def start_all(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Yield a function that submits a task per ``name`` parameter of the module's selected tests.

    Small Spark jobs mostly wait, so running them concurrently makes the suite several times faster.
    """
    tests = [item for item in request.session.items if item.path == request.path]
    names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield lambda func: {name: pool.submit(func, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
