"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from roadlens.session import ensure_checkpoint_dir, local_session

TABLES = ("crash_records", "weather_hours", "traffic_counts", "weather_stations",
          "report_selections")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Each test session writes its outputs to a folder of its own.
    session = local_session("roadlens-tests", cpus=4, shuffle_partitions=4,
                            extra={"spark.roadlens.output.dir": f"{scratch}/out"})
    session.conf.set("spark.roadlens.output.dir", f"{scratch}/out")
    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = data_root() / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows test tables")
    return str(folder)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    """Comparable form of a cell: floats to 6 places (integral floats as ints, since pandas
    widens nullable integer columns), dates and timestamps as naive datetimes."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return int(value) if value.is_integer() else round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False) -> None:
    """The Spark result and the DuckDB result hold the same rows (as a multiset unless
    ``ordered``), floats compared to 6 places."""
    columns = spark_df.columns
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_pdf, columns)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
