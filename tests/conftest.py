"""Shared fixtures: a local SparkSession and the source datasets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapmart.session import build_session
from tapmart.sources.storage import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import sample_dir, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with daylight saving time to verify that it does not affect wall-clock timestamps.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "4g",
        # The inputs are small, so the JVM's optimizing JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Without Hadoop's native library, every checksum file and checkpoint file rename spawns a subprocess.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "sample": sample_dir("sf0.01"),
        "odd": write_sources(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_sources(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def sample(data_dirs: dict[str, str]) -> str:
    return data_dirs["sample"]


@pytest.fixture
def sources(tmp_path: Path) -> Callable[..., str]:
    return partial(write_sources, tmp_path / "sources")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
