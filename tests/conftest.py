"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from primaledger.operators.components import connected_components
from primaledger.operators.joins import lookup
from primaledger.operators.ranking import with_place
from primaledger.session import session_builder
from tests.awkward_tables import write_edge_case_tables, write_tables

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("primaledger-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # Tests run thousands of tiny jobs, so full JIT optimisation costs more than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def empty_cache(spark):
    """Clear the Spark cache after each test so cached views do not leak into the next."""
    yield
    spark.catalog.clearCache()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_config = {}

    def override_config(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_config
    for key, value in original_config.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def nothing_is_small(many_tasks, settings, monkeypatch):
    """Force large-input paths: no broadcast, key salting, block-wise ranking, graph contraction."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        lookup, "__kwdefaults__", {"broadcast_bytes": 0, "rows_per_lane": 5}
    )
    monkeypatch.setattr(with_place, "__kwdefaults__", {"rows_per_task": 5})
    monkeypatch.setattr(connected_components, "__defaults__", (0,))


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> Path:
    """Parametrize a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")
