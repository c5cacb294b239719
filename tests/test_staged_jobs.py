"""Jobs of several runs, compared with the single runs' DuckDB statements over what each run may see."""

import datetime as dt
import os
from pathlib import Path

import duckdb
import pytest

from outagelink import jobs
from outagelink.sources.rounds import collect_replies, live_service, stored_service
from outagelink.sources.sinks import TableStore

from helpers import premise_body, responses_df

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
TABLES = ["addresses", "premise_responses", "status_responses", "account_cache", "scan_progress", "focus_cities"]
USABLE = {"premise": "json_type(try_cast(body AS JSON), '$.body.Items') = 'ARRAY'", "status": "try_cast(body AS JSON) IS NOT NULL"}


class Statements:
    """The statements over the tables of one folder, any of which may be replaced by a query."""

    def __init__(self, folder):
        self.folder, self.con = folder, duckdb.connect()
        for t in TABLES:
            self.con.execute(f"CREATE VIEW {t} AS FROM read_parquet('{folder}/{t}.parquet')")

    def replace(self, table, query):
        self.con.execute(f"CREATE TABLE new_{table} AS {query}")
        self.con.execute(f"CREATE OR REPLACE VIEW {table} AS FROM new_{table}")

    def only_before(self, moment):
        for service in USABLE:
            self.con.execute(f"CREATE OR REPLACE VIEW {service}_responses AS FROM '{self.folder}/{service}_responses.parquet' WHERE fetched_at < '{moment}'")

    def rows(self, name):
        return self.con.execute((SQL_DIR / f"{name}.sql").read_text())


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return Statements(os.path.join(data_dir, request.param))


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rounds_end_when_all_is_answered_or_the_service_stops(spark, scratch_dir):
    good, bad = premise_body(("p1", "ALAMO", "94507")), "<html>busy</html>"
    # the newest reply for "a" differs from its first usable one, which counts
    stored = [("a", 2, bad), ("a", 5, good), ("a", 5, good), ("a", 9, '{"body":{"Items":[]}}'), ("b", 1, None), ("b", 2, bad), ("c", 1, good)]
    requests = spark.createDataFrame([(k, k) for k in "abd"], "lookup_key string, url string")
    store = TableStore(spark, scratch_dir)
    replies = collect_replies(store, "replies", requests, stored_service(responses_df(spark, stored)), "premise")
    assert sorted((r["lookup_key"], r["attempt"], r["body"]) for r in replies.select("lookup_key", "attempt", "body").fillna("none").collect()) == [
        ("a", 1, bad), ("a", 2, good), ("b", 1, "none"), ("b", 2, bad)]


def test_rounds_with_a_live_service(spark, scratch_dir):
    def fetch(url, attempt):  # made-up service: "b" answers at the second try, "c" never does
        if url == "c":
            raise ConnectionError("no answer")
        return "{}" if url == "a" or attempt > 1 else "busy"

    requests = spark.createDataFrame([(k, k) for k in "abc"], "lookup_key string, url string")
    service = live_service(fetch, parallelism=2, with_attempt=True)
    replies = collect_replies(TableStore(spark, scratch_dir), "replies", requests, service, "status", max_rounds=3)
    assert sorted((r["lookup_key"], r["attempt"], r["body"] or "") for r in replies.collect()) == [
        ("a", 1, "{}"), ("b", 1, "busy"), ("b", 2, "{}"), ("c", 1, ""), ("c", 2, ""), ("c", 3, "")]


def test_jobs_share_one_account_and_seed_table(spark, data_dir, scratch_dir):
    """Discovery, two appends, updates, refresh and a resumed scan in one warehouse lose no row."""
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("outagelink.warehouse", scratch_dir)
    try:
        count = jobs.discover_accounts(spark, folder).count()
        added = jobs.append_discovered_accounts(spark, folder).count() - count
        assert added > 0
        assert jobs.append_discovered_accounts(spark, folder).count() == count + 2 * added
        assert jobs.update_account_status(spark, folder).count() == count + 2 * added
        refreshed = jobs.refresh_accounts(spark, folder)
        assert refreshed.count() == count + 2 * added == refreshed.select("account_id").distinct().count()
        assert jobs.dedupe_accounts(spark, folder).count() == refreshed.select("premise_id").distinct().count()
        scanned = {r.seed_id: r.status for r in jobs.scan_seed_status(spark, folder, cities="Port Calder").collect()}
        resumed = {r.seed_id: r.status for r in jobs.resume_seed_scan(spark, folder).collect()}
        assert any(scanned.values()) and all(resumed[i] == s for i, s in scanned.items() if s) and resumed.keys() == scanned.keys()
    finally:
        spark.conf.unset("outagelink.warehouse")
