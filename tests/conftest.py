"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tests.builders import LandingFolder
from tests.mutation import land_mutated_tables
from yardledger.runtime import build_session, session_settings
from yardledger.sinks.warehouse import Warehouse
from yardledger.sources.landing import Landing

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Retry a failed task once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            # Short runs on small tables are faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Let all streaming queries share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_tables(spark, small_tables, tmp_path_factory) -> str:
    """Return the path to a copy of the small tables with edge-case values injected."""
    landing = LandingFolder(spark, str(tmp_path_factory.mktemp("rough")))
    land_mutated_tables(Landing(spark, small_tables), landing)
    return landing.folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder.empty(spark, tmp_path / "landing")


@pytest.fixture
def many_tasks(spark):
    """Keep small inputs spread across many shuffle partitions to mimic large inputs."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        yield
