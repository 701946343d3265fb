"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["song_log", "song_catalog", "landing_lines", "customer_landing", "accelerometer_landing",
          "step_trainer_landing", "bike_trips", "lineitem", "orders", "customer", "supplier", "part",
          "nation", "region", "films", "languages"]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    numeric = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (a, b))
    if isinstance(a, float) or isinstance(b, float) or (numeric and rel >= 0.01):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9):
    """Rows of ``spark_df`` equal the rows of ``sql`` (as a bag, or in order)."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
