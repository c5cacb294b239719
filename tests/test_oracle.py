"""Every job with a DuckDB statement of its result is compared with DuckDB over the same tables."""

import collections
import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb
import pytest

from outagelink import jobs
from outagelink.streaming import jobs as stream_jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
TABLES = ["addresses", "premise_responses", "status_responses", "account_cache", "scan_progress", "focus_cities"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement(spark, tables, name):
    folder, con = tables
    df = _job(name)(spark, folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute((SQL_DIR / f"{name}.sql").read_text())
    assert [c[0] for c in res.description] == df.columns
    want = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want
