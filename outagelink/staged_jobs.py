"""Jobs made of several runs that share their stored tables.

Each run reads what the one before has stored, as runs on different days would.
The functions take a SparkSession and the folder of input tables, like those of
:mod:`outagelink.jobs`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.keys import city_key
from .jobs import PREMISE_BASE_URL, STATUS_BASE_URL, Cities, report_totals
from .operators.accounts import dedupe_accounts
from .operators.seeds import build_seeds, focus_keys
from .plans.collection import collect_accounts
from .plans.discovery import discover_accounts
from .plans.refresh import refresh_accounts
from .plans.scan import scan_seed_status
from .plans.told_premises import SUMMARIES, summarize_new_days, told_by_period
from .schemas import ACCOUNT_COLUMNS, ntz
from .session import run_timestamp
from .sources.rounds import live_service, stored_service
from .sources.sinks import TableStore, write_accounts, write_seeds
from .sources.tables import read_table

EARLY_CACHE = dt.datetime(2026, 9, 3)
EARLY_SCAN = dt.datetime(2026, 9, 2)

# What a rebuild compares for each premise, in this order.
COMPARED = ("address", "street_number", "city", "zip_code", "service_type")


def collect_and_discover(
    spark: SparkSession,
    tables_dir: str,
    cities: Cities = None,
    premise_url: str = PREMISE_BASE_URL,
    status_url: str = STATUS_BASE_URL,
    parallelism: int = 15,
    fetch: Callable[[str], str | None] | None = None,
) -> DataFrame:
    """Search premises, repeat failed requests, look up statuses and write the account table.

    ``fetch`` calls the services at the two addresses, ``parallelism`` calls at a time.
    Without it the stored reply tables answer, in the order in which their replies came."""
    store = TableStore.for_session(spark, "collect_and_discover")
    if fetch:
        services = [live_service(fetch, parallelism)] * 2
    else:
        services = [stored_service(read_table(spark, tables_dir, f"{s}_responses")) for s in ("premise", "status")]
    accounts = collect_accounts(
        store, read_table(spark, tables_dir, "addresses"), *services, run_timestamp(spark), premise_url, status_url, cities,
        max_rounds=5 if fetch else None,
    )
    report_totals("collect_and_discover", accounts)
    return accounts


def _replies(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Premise and status replies, all or those that had come ``before`` a moment."""
    tables = [read_table(spark, tables_dir, f"{service}_responses") for service in ("premise", "status")]
    return tuple(t.where(F.col("fetched_at") < ntz(before)) if before else t for t in tables)


def cache_then_refresh(spark: SparkSession, tables_dir: str, cache_ts: dt.datetime = EARLY_CACHE) -> DataFrame:
    """Cache the accounts as of ``cache_ts``, then refresh the stored ones with all later statuses.

    Returns every stored account with the status it was cached with and the one it has now."""
    store = TableStore.for_session(spark, "cache_then_refresh")
    seeds = write_seeds(store, build_seeds(read_table(spark, tables_dir, "addresses"), cache_ts))
    write_accounts(store, discover_accounts(seeds, *_replies(spark, tables_dir, before=cache_ts), cache_ts))

    cached = store.read("accounts")
    _, statuses = _replies(spark, tables_dir)
    refreshed = write_accounts(store, refresh_accounts(cached, statuses, run_timestamp(spark)))
    before = cached.select("account_id", F.col("status").alias("cached_status"))
    kept = [c for c in ACCOUNT_COLUMNS if c not in ("status", "changed_at")]
    return refreshed.join(before, "account_id").select(*kept, "cached_status", "status", "changed_at")


def scan_then_resume(spark: SparkSession, tables_dir: str, first_ts: dt.datetime = EARLY_SCAN) -> DataFrame:
    """Scan the focus cities' seeds as of ``first_ts``, then scan those still blank with all later replies.

    Returns every seed with the status the first run stored and the one it has now."""
    store = TableStore.for_session(spark, "scan_then_resume")
    focus = read_table(spark, tables_dir, "focus_cities")
    seeds = write_seeds(store, build_seeds(read_table(spark, tables_dir, "addresses"), first_ts))
    write_seeds(store, scan_seed_status(seeds, *_replies(spark, tables_dir, before=first_ts), first_ts, cities=focus))

    stored = store.read("seeds")
    resumed = scan_seed_status(stored, *_replies(spark, tables_dir), run_timestamp(spark), cities=focus, resume=True)
    after = write_seeds(store, resumed)
    before = stored.select("seed_id", F.col("status").alias("first_status"))
    return after.join(before, "seed_id").select("seed_id", "address_id", "lookup_key", "first_status", "status", "changed_at")


def build_accounts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover the focus cities one after another into one account table, then refresh and de-duplicate it.

    The first city replaces the stored table and the others append to it."""
    run_ts = run_timestamp(spark)
    store = TableStore.for_session(spark, "build_accounts_by_city")
    premises, statuses = _replies(spark, tables_dir)
    seeds = write_seeds(store, build_seeds(read_table(spark, tables_dir, "addresses"), run_ts))
    cities = sorted(r[0] for r in focus_keys(read_table(spark, tables_dir, "focus_cities")).collect())  # a list typed by hand
    for number, city in enumerate(cities or [[]]):
        write_accounts(store, discover_accounts(seeds, premises, statuses, run_ts, cities=city), "append" if number else "overwrite")

    refreshed = refresh_accounts(store.read("accounts"), statuses, run_ts)
    accounts = write_accounts(store, dedupe_accounts(refreshed))
    report_totals("build_accounts_by_city", accounts)
    return accounts


def rebuild_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premises that a rebuild would add to the cached accounts, drop from them or describe differently.

    Nothing stored changes.  Every described value of a premise is a row of its own on the
    way, so a premise with very many accounts is reduced before it is shuffled."""
    seeds = build_seeds(read_table(spark, tables_dir, "addresses"), run_timestamp(spark))
    found = discover_accounts(seeds, *_replies(spark, tables_dir), run_timestamp(spark))
    both = read_table(spark, tables_dir, "account_cache").select(*ACCOUNT_COLUMNS, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    both = both.union(found.select(*ACCOUNT_COLUMNS, F.lit(0), F.lit(1))).where("premise_id IS NOT NULL")
    described = [F.struct(F.lit(i).alias("column"), (city_key(c) if c == "city" else F.col(c)).alias("value")) for i, c in enumerate(COMPARED)]
    values = both.select("premise_id", "_old", "_new", F.explode(F.array(*described)).alias("_v"))
    counted = values.groupBy("premise_id", "_v.column", "_v.value").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    differs = F.when((F.col("_old") > 0) != (F.col("_new") > 0), F.col("column"))
    once = F.col("column") == 0
    premises = counted.groupBy("premise_id").agg(
        F.sort_array(F.collect_set(differs)).alias("_changed"),
        F.sum(F.when(once, F.col("_old")).otherwise(0)).alias("cached_accounts"),
        F.sum(F.when(once, F.col("_new")).otherwise(0)).alias("found_accounts"),
    )
    change = F.when(F.col("cached_accounts") == 0, "new").when(F.col("found_accounts") == 0, "gone").otherwise("changed")
    names = F.transform("_changed", lambda i: F.element_at(F.array(*map(F.lit, COMPARED)), i + 1))
    return premises.where(F.size("_changed") > 0).withColumn("change", change).select(
        "premise_id",
        "change",
        F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        "cached_accounts",
        "found_accounts",
    )


def premises_told_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different premises per city that had a message in each period of days; stores a summary for each city and day."""
    store = TableStore.for_session(spark, "premises_told_by_period")
    summarize_new_days(store, read_table(spark, tables_dir, "account_cache"), read_table(spark, tables_dir, "status_responses"))
    return told_by_period(store.read(SUMMARIES))
