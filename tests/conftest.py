"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from hoopcast.scratch import SHARED_DIR_CONF
from hoopcast.session import build_session
from hoopcast.streaming.job import FeedJob
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        SHARED_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        # Thousands of tiny jobs do not benefit from the optimizing JIT compiler or large buffers.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms2g"
        ),
        "spark.broadcast.blockSize": "256k",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash_once(monkeypatch, configure):
    """Inject a failure after a job writes its second batch, before Spark commits that batch."""
    configure({"spark.sql.shuffle.partitions": 2})
    original_catch_up = FeedJob.catch_up
    stored_batch_ids = []

    def catch_up_with_failure(job, *sources):
        def store_and_fail_once(batch, batch_id):
            type(job).store(job, batch, batch_id)
            stored_batch_ids.append(batch_id)
            if stored_batch_ids == [0, 1]:
                raise OSError("a stop that is made up for the test")

        job.store = store_and_fail_once
        if stored_batch_ids == [0]:
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                original_catch_up(job, *sources)
        original_catch_up(job, *sources)

    monkeypatch.setattr(FeedJob, "catch_up", catch_up_with_failure)
    yield
    assert stored_batch_ids == [0, 1, 1, 2]
