import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake.session import build_session
from meterlake.sources.folders import Folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a DST time zone, since results must be time zone independent."""
    session = build_session(
        "meterlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcast(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and ANSI mode disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes a table's nth write fail after staging, before publishing."""

    def inject_failure(table: str, nth: int = 1) -> None:
        original_move_to = Folder.move_to
        publish_attempts = []

        def move_or_fail(folder: Folder, path: str, name: str = "") -> None:
            is_publish = "/_drafts/" in folder.path and "/_drafts/" not in path
            if is_publish and f"/{table}/" in f"{path}/":
                publish_attempts.append(path)
                if len(publish_attempts) == nth:
                    raise InterruptedError(f"stopped while writing {table}")
            original_move_to(folder, path, name)

        monkeypatch.setattr(Folder, "move_to", move_or_fail)

    return inject_failure
