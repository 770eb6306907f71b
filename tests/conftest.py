"""Shared fixtures for Spark sessions and input folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rateloom.session import MIN_SPLIT_ROWS, build_session
from rateloom.sources.stored import StoredTable
from tests.made_up import generate_edge_case_tables, write_tables


class Stopped(Exception):
    """Raised to simulate a killed job."""


def remote(path: Path) -> str:
    """Return the path's URI on a filesystem that Python cannot open and that lacks file concat."""
    return f"viewfs://store/disk{path}"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # Fail any test that plans an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Mount the local disk as a filesystem that only Hadoop can access; see ``remote``.
            "spark.hadoop.fs.viewfs.mounttable.store.link./disk": "file:///",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast, and hot keys are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set(MIN_SPLIT_ROWS, "20")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def stop_once(monkeypatch: pytest.MonkeyPatch):
    """Inject a single job failure after a table's files are written but before they are committed."""

    def inject_failure(table_name: str, after_writes: int = 0) -> None:
        original_mark, calls = StoredTable._mark, []

        def mark_or_fail(table: StoredTable, *args) -> None:
            if table.path.endswith(f"/{table_name}") and "quarantine" not in table.path:
                calls.append(args)
                if len(calls) == after_writes + 1:
                    raise Stopped
            original_mark(table, *args)

        monkeypatch.setattr(StoredTable, "_mark", mark_or_fail)

    return inject_failure
