import json
import os
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from plotsift.jvm.loader import install
from tests.support.brute import ReferenceModel
from tests.support.tables import write_tables
from tests.support.town import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        # A time zone with daylight saving time exposes code that treats local timestamps as instants.
        .config("spark.sql.session.timeZone", "Europe/Brussels")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    install(session)
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values for one test. They are unset on teardown."""
    overrides = {}

    def set_conf(values):
        overrides.update(values)
        for key, value in values.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that a test checkpoints or writes."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(original):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return captured_plans


@pytest.fixture
def work(spark, tmp_path_factory):
    """Return a context manager that aggregates task metrics from the event log of its ``with`` block.

    ``read_rows``, ``shuffled_rows`` and ``shuffled_bytes`` are totals across all tasks.
    ``fullest_task`` is the maximum number of shuffle records read by a single task.
    """
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def collect_metrics():
        metrics = SimpleNamespace()
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        metrics.read_rows = sum(task["Input Metrics"]["Records Read"] for task in tasks)
        metrics.shuffled_rows = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        metrics.shuffled_bytes = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )
        metrics.fullest_task = max(
            (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
            default=0,
        )

    return collect_metrics


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory. Set TEST_SCALE to compare against brute force on a larger dataset."""
    return Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.001")


@pytest.fixture(scope="session")
def data(sample_dir, tmp_path_factory):
    """Write the sample tables plus hand-written edge-case rows to a temporary directory."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), EDGE_CASE_TABLES, on_top_of=sample_dir
    )


@pytest.fixture(scope="session")
def world(spark, data):
    return ReferenceModel(data)
