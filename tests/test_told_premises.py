import os

import pytest
from pyspark.sql import functions as F

from outagelink import staged_jobs
from outagelink.functions.replies import parsed, with_status_outcome
from outagelink.plans.told_premises import summarize_new_days, told_by_period
from outagelink.sources.sinks import TableStore
from outagelink.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_estimates_are_close_to_exact_counts(spark, folder):
    docs = read_table(spark, folder, "status_responses").withColumn("_doc", parsed("body")).where("_doc IS NOT NULL")
    polls = with_status_outcome(docs, "_doc").select("lookup_key", F.to_date("fetched_at"), "_s.kind").collect()
    days = sorted({day for _, day, _ in polls})
    told = {day: {p for p, d, kind in polls if d == day and kind == "ok"} for day in days}
    cities = {}
    for r in read_table(spark, folder, "account_cache").collect():
        if (r.city or "").rstrip(" "):
            cities.setdefault(r.city.rstrip(" ").upper(), set()).add(r.premise_id)
    rows = staged_jobs.premises_told_by_period(spark, folder).collect()
    assert {(r.city, r.from_day, r.to_day) for r in rows} == {(c, a, b) for c in cities for a in days for b in days if a <= b}
    assert len(rows) == len(cities) * len(days) * (len(days) + 1) // 2
    for r in rows:
        exact = len(cities[r.city] & set().union(*(told[d] for d in days if r.from_day <= d <= r.to_day)))
        assert abs(r.premises - exact) <= 0.05 * exact


def test_a_new_day_adds_its_own_summaries(spark, folder, scratch_dir):
    store = TableStore(spark, scratch_dir)
    accounts, replies = read_table(spark, folder, "account_cache"), read_table(spark, folder, "status_responses")
    summarize_new_days(store, accounts, replies.where("fetched_at < '2026-09-04'"))
    before = store.read("told_premises").count()
    # replies of days already stored are not read again, so they may be gone
    summarize_new_days(store, accounts, replies.where("fetched_at >= '2026-09-04'"))
    assert 0 < before < store.read("told_premises").count()
    whole = sorted(map(tuple, staged_jobs.premises_told_by_period(spark, folder).collect()))
    assert sorted(map(tuple, told_by_period(store.read("told_premises")).collect())) == whole
