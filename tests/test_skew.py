"""A third of the rows on one key: the joins are split by adaptive skew handling."""

import datetime as dt
import decimal
from contextlib import contextmanager

from pyspark.sql import functions as F

from outagelink.operators.seeds import build_seeds
from outagelink.operators.skew import lookup_join
from outagelink.plans.discovery import city_matches
from outagelink.plans.refresh import refresh_accounts
from outagelink.schemas import ACCOUNTS, ADDRESSES, RESPONSES

from helpers import RUN_TS

# Small thresholds so that a few hundred kilobytes count as skew.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _final_plan(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_hot_lookup_key_join_is_split(spark):
    # Made-up address master: every third seed is in one building (one lookup key).
    n = 30000
    rows = [(i, "", "", "Oak" if i % 3 == 0 else f"S{i}", "St", "", str(i), "Alamo", "CA", "94507", "12",
             f"12 Oak St #{i}", decimal.Decimal("1"), decimal.Decimal("2")) for i in range(n)]
    body = '{"body":{"Items":[{"pId":"1","city":"Alamo"},{"pId":"2","city":"ALAMO"}]}}'
    keys = ["12 Oak St"] + [f"12 S{i} St" for i in range(n) if i % 3]
    replies = spark.createDataFrame([(k, 1, dt.datetime(2026, 9, 1), body) for k in keys], RESPONSES)
    with settings(spark, SKEW_CONF):
        seeds = build_seeds(spark.createDataFrame(rows, ADDRESSES), RUN_TS)
        got, plan = _final_plan(city_matches(seeds, replies))
    assert len(got) == 2 * n
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_premise_refresh_join_is_split(spark):
    # Made-up accounts: a third of them share one premise id.
    n = 30000
    accounts = spark.createDataFrame(
        [(i, "1 OAK ST", "1", "Alamo", "94507", "hot" if i % 3 == 0 else f"p{i}", "E", "old", dt.datetime(2026, 8, 1))
         for i in range(n)], ACCOUNTS)
    replies = spark.createDataFrame(
        [("hot", 1, dt.datetime(2026, 9, 1), '{"Items":[{"message":"new"}]}'),
         ("p1", 1, dt.datetime(2026, 9, 1), '{"Items":[]}')], RESPONSES)
    with settings(spark, SKEW_CONF):
        out = refresh_accounts(accounts, replies, RUN_TS)
        spread = out.where("premise_id = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        got = {r["account_id"]: r["status"] for r in out.collect()}
    assert sum(1 for v in got.values() if v == "new") == n // 3
    assert len(spread) >= 4 and max(r["count"] for r in spread) < n // 3


def test_lookup_join_keeps_rows_without_a_match(spark):
    many = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, key string")
    one = spark.createDataFrame([("a", "v"), (None, "w")], "_k string, value string")
    got = {r["id"]: r["value"] for r in lookup_join(many, one, "key", "_k").collect()}
    assert got == {1: "v", 2: None, 3: None}
