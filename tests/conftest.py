"""Shared fixtures for the Spark session and sample archives."""

import os

import pytest

from emotally.operators.dictionary import InlineDictionary
from emotally.session import create_session
from tests import odd_archive
from tests.samples import CODES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "emotally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Hadoop spawns a process for every local file it creates; vfork is the cheapest launch mechanism.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC",
            # Prevent RocksDB from preallocating megabytes of disk for every small state store.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            # A UTC+05:45 offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sample archive of about 12,000 chat messages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to a sample archive large enough to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write a synthetic archive of edge-case rows and return its path."""
    return odd_archive.write_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write an archive that is empty except for the emote dictionary and return its path."""
    return odd_archive.write_archive(
        tmp_path_factory.mktemp("empty"), [odd_archive.emote_set_responses]
    )


@pytest.fixture
def dictionary(spark):
    return InlineDictionary(spark, CODES)


@pytest.fixture(params=["broadcast", "shuffle"])
def each_join_strategy(request, spark):
    """Run a test once with default settings and once with automatic broadcast joins disabled."""
    if request.param == "shuffle":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
