"""Shared fixtures: one local Spark session, the test tables and a DuckDB twin."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session
from shoplens.sources.tables import LOG_SCHEMAS, TABLE_FILES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "shoplens.output.dir": os.path.join(scratch, "output"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for stem in list(TABLE_FILES.values()) + list(LOG_SCHEMAS):
        con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{sf_dir}/{stem}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    return value


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, duck_rows, key=None, rel=1e-9):
    """Compare a Spark result with DuckDB rows as sorted lists of tuples."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in duck_rows]
    sort_key = (lambda r: tuple((v is None, v) for v in (r if key is None else [r[i] for i in key])))
    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not rows_equal(g, e, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
