"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is read from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _library():
    from aevault import schemas
    from aevault.session import local_session

    return schemas, local_session


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    _, local_session = _library()
    session = local_session(
        cores=4,
        shuffle_partitions=8,
        warehouse_dir=str(base / "warehouse"),
        checkpoint_dir=str(base / "checkpoints"),
        app_name="aevault-tests",
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


def duck_views(path: str):
    import duckdb

    schemas, _ = _library()
    con = duckdb.connect()
    for t in schemas.RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con
