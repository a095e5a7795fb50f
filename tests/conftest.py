import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from vintage.schemas import BY_NAME
from vintage.session import build_session

TABLES = ["fx_transactions", "fx_rates", "accounts", "currencies", "events"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="vintage-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def write_tables(spark, folder, **tables: list[dict]) -> str:
    """Write tables with their declared schemas; fields that a row lacks are null."""
    for name, rows in tables.items():
        values = [tuple(r.get(f.name) for f in BY_NAME[name]) for r in rows]
        spark.createDataFrame(values, BY_NAME[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return v


def multiset(df: pd.DataFrame) -> list:
    rows = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(
        (x is None, str(type(x)), (round(x, 6) if isinstance(x, float) else x) if x is not None else 0)
        for x in r))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = multiset(got), multiset(want)
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diff, diff[:5]


def _close(x: tuple, y: tuple) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) or isinstance(v, float):
            if u is None or v is None or not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
