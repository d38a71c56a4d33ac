from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.samples import Stop, make_edge_case_tables, write_tables
from tillguard.session import build_session
from tillguard.sources.tables import Table, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST transition within the sample dates, which checks that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_tables(),
        later=make_edge_case_tables(seed=8),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that takes a table spec and makes the next commit to that table fail."""
    original_commit = Table.commit
    tables_to_fail = set()

    def commit_or_fail(table, *args):
        if table.spec.name in tables_to_fail:
            tables_to_fail.remove(table.spec.name)
            raise Stop(table.spec.name)
        original_commit(table, *args)

    monkeypatch.setattr(Table, "commit", commit_or_fail)
    return lambda spec: tables_to_fail.add(spec.name)
