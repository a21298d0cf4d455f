"""Shared fixtures: one local Spark session, the test-data folders and DuckDB
views over the same Parquet tables for reference SQL."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from cardpulse.session import local_session

TABLES = ["card_tx", "model_scores", "run_records", "word_vectors", "anchor_words",
          "holiday_dates", "feature_importance"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str = "sf0.01") -> str:
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="cardpulse-test-")
    s = local_session(cores=4, shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ck})
    s.sparkContext.setCheckpointDir(ck + "/rdd")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return scale_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
