"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatlake.plans.lake import Lake
from beatlake.session import build_session
from beatlake.storage.warehouse import Warehouse


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="the data folders to run every query on: awkward, empty, or any in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "chosen_folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "chosen_folder", metafunc.config.getoption("--tables").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes unintended conversions of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Jobs on small inputs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))
