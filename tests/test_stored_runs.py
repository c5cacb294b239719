"""Runs that find the tables of earlier runs under one warehouse folder."""

import os

import pytest

from outagelink import jobs
from outagelink.streaming import jobs as stream_jobs


@pytest.fixture()
def warehouse(spark, scratch_dir):
    spark.conf.set("outagelink.warehouse", scratch_dir)
    yield scratch_dir
    spark.conf.unset("outagelink.warehouse")


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_refresh_and_append_use_the_discovered_accounts(spark, data_dir, warehouse):
    tables = os.path.join(data_dir, "sf0.001")
    found = {r.account_id: r.premise_id for r in jobs.discover_accounts(spark, tables).collect()}
    refreshed = {r.account_id: r.premise_id for r in jobs.refresh_accounts(spark, tables).collect()}
    assert refreshed == found
    before = files(warehouse + "/accounts")
    grown = jobs.append_discovered_accounts(spark, tables).collect()
    after = files(warehouse + "/accounts")
    assert before.items() <= after.items()
    assert min(r.account_id for r in grown if r.account_id not in found) == max(found) + 1


def test_a_stream_job_resumes_after_a_stop(spark, data_dir, warehouse):
    tables = os.path.join(data_dir, "sf0.001")
    first = sorted(stream_jobs.stream_latest_status(spark, tables).collect())
    before = files(warehouse)
    assert sorted(stream_jobs.stream_latest_status(spark, tables).collect()) == first
    assert files(warehouse) == before  # nothing was read or written again


def test_counts_of_each_day_add_up(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = jobs.incident_by_city_and_day(spark, tables).collect()
    assert rows and all(r.premises == r.with_message + r.no_update + r.retrieval_error + r.not_polled for r in rows)
    last = max(r.day for r in rows)
    polled = {r.premise_id for r in jobs.parse_status(spark, tables).collect()}
    from outagelink.functions.keys import city_key

    cached = jobs.read_table(spark, tables, "account_cache").where("premise_id IS NOT NULL").select(city_key("city"), "premise_id").distinct().collect()
    assert sum(r.not_polled for r in rows if r.day == last) == sum(r[1] not in polled for r in cached)


def test_history_ends_with_the_current_text(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    last = {r.premise_id: r.status_text for r in jobs.premise_status_history(spark, tables).where("valid_to IS NULL").collect()}
    assert last == {r.premise_id: r.status_text for r in jobs.status_text(spark, tables).collect()}
