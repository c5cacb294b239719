"""Runs and reports over a folder of input tables.

Every function takes a SparkSession and the folder holding the input tables as
Parquet (``addresses``, ``premise_responses``, ``status_responses``,
``account_cache``, ``scan_progress``, ``focus_cities``) and returns a DataFrame.
Runs that produce tables write them -- as new versions in a
:class:`~outagelink.sources.sinks.TableStore` of their own -- and return the
table as read back, so the result is the stored state and carries no lineage.

The clock of a run is ``outagelink.run_ts`` when the session sets it, else the
default as-of time in :mod:`outagelink.schemas`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .functions.keys import NULL_AWARE, STRICT, city_key, null_aware_lookup_key, part_state, strict_lookup_key
from .functions.replies import parsed, premise_items, reply_class, status_items, status_text as text_of_status, with_status_outcome
from .functions.text import clean_address as clean_address_expr
from .functions.text import clean_message as clean_message_expr
from .operators import accounts as acc
from .operators.conform import conform, width_problems
from .operators.matching import ANY, CITY, CITY_ZIP
from .operators.matching import lookup_premises as join_premises
from .operators.matching import first_match_status as reduce_matches
from .operators.matching import match_outcomes as label_outcomes
from .operators.replies import (
    PREMISE,
    STATUS,
    current_premises,
    current_status,
    latest_responses,
    status_texts,
    usable_reply,
)
from .operators.seeds import build_seeds as make_seeds
from .operators.seeds import filter_cities as scope_cities
from .operators.seeds import number_seeds as make_seed_ids
from .operators.seeds import pending_filter, update_seed_status as set_seed_status, with_prior_status
from .operators.skew import lookup_join, same_key
from .operators.summaries import BY_NAME, BY_SIZE, city_counts, order_cities, run_summary as summarize
from .operators.templates import message_templates as find_templates
from .plans.discovery import city_matches, seed_count
from .plans.discovery import discover_accounts as discover
from .plans.discovery import number_accounts as number_account_rows
from .plans.refresh import refresh_accounts as refresh
from .plans.scan import scan_seed_status as scan, seed_answers
from .schemas import ACCOUNT_COLUMNS, ACCOUNT_WIDTHS, EMPTY_TEXT, ERROR_TEXT, SEED_WIDTHS
from .session import run_timestamp
from .sources.fetch import lookup_requests, unanswered
from .sources.sinks import TableStore, checkpointed, write_accounts, write_seeds
from .sources.tables import read_addresses as read_address_master
from .sources.tables import read_table, table_path

log = logging.getLogger(__name__)

PREMISE_BASE_URL = "https://premise.example/search?address="
STATUS_BASE_URL = "https://status.example/premise/"

Cities = str | list[str] | None

SCAN_COLUMNS = ("seed_id", "address_id", "lookup_key", "status", "changed_at")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address master with strict lookup keys, for reports that need no numbered seeds."""
    return _t(spark, tables_dir, "addresses").withColumns({"seed_id": F.col("address_id"), "lookup_key": strict_lookup_key()})


def _seeds(spark: SparkSession, tables_dir: str, key_mode: str = "strict") -> DataFrame:
    return make_seeds(_t(spark, tables_dir, "addresses"), run_timestamp(spark), key_mode)


def report_totals(name: str, table: DataFrame) -> DataFrame:
    """Log a written table's totals (records, cities) and return them."""
    totals = summarize(table)
    row = totals.first()
    log.info("%s: %s records in %s cities", name, row["records"], row["cities"])
    return totals


# ---------------------------------------------------------------------------
# Address master, keys and scoping
# ---------------------------------------------------------------------------


def read_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address master with its declared schema; fails on a schema mismatch."""
    return read_address_master(spark, table_path(tables_dir, "addresses"))


def compose_lookup_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict lookup key of every address row."""
    a = _t(spark, tables_dir, "addresses")
    return a.select("address_id", strict_lookup_key().alias("lookup_key"))


def compose_lookup_key_null_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-aware lookup key of every address row."""
    a = _t(spark, tables_dir, "addresses")
    return a.select("address_id", null_aware_lookup_key().alias("lookup_key"))


def key_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per combination of street-part states, and how many each key rule can search."""
    a = _t(spark, tables_dir, "addresses")
    states = [part_state(c).alias(f"{c}_state") for c in ("prefix_type", "prefix_direction", "street_type", "suffix_direction")]
    shaped = a.select(*states, strict_lookup_key().alias("_s"), null_aware_lookup_key().alias("_n"))
    return shaped.groupBy(*[s for s in shaped.columns if s.endswith("_state")]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_s").alias("strict_keys"),
        F.count("_n").alias("null_aware_keys"),
    )


def filter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows with a usable city, with their city key."""
    a = _t(spark, tables_dir, "addresses")
    return scope_cities(a).select("address_id", "city", city_key("city").alias("city_key"))


def seeds_in_focus_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows in the focus cities, with their city key."""
    a = _t(spark, tables_dir, "addresses")
    focus = _t(spark, tables_dir, "focus_cities")
    return scope_cities(a, focus).select("address_id", "city", city_key("city").alias("city_key"))


def number_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless seed ids over the whole address master in display-address order."""
    a = _t(spark, tables_dir, "addresses")
    return make_seed_ids(a).select("seed_id", "address_id", "full_address")


def build_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seed table (strict keys) and return it."""
    store = TableStore.for_session(spark, "build_seeds")
    return store.overwrite(_seeds(spark, tables_dir), "seeds")


def build_seeds_null_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seed table with null-aware keys and return its key columns."""
    store = TableStore.for_session(spark, "build_seeds_null_aware")
    seeds = store.overwrite(_seeds(spark, tables_dir, NULL_AWARE), "seeds")
    return seeds.select("seed_id", "address_id", "lookup_key", "status", "changed_at")


def conform_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width check of every address row; valid rows and rejects are written apart."""
    a = _t(spark, tables_dir, "addresses")
    store = TableStore.for_session(spark, "conform_addresses")
    valid, rejected = conform(a, SEED_WIDTHS)
    store.overwrite(valid, "addresses_valid")
    store.overwrite(rejected, "addresses_rejected")
    return a.select("address_id", "full_address", width_problems(SEED_WIDTHS).alias("problems"))


def conform_account_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width check of every cached account; valid rows and rejects are written apart."""
    c = _t(spark, tables_dir, "account_cache")
    store = TableStore.for_session(spark, "conform_account_cache")
    valid, rejected = conform(c, ACCOUNT_WIDTHS)
    store.overwrite(valid, "accounts_valid")
    store.overwrite(rejected, "accounts_rejected")
    return c.select("account_id", width_problems(ACCOUNT_WIDTHS).alias("problems"))


# ---------------------------------------------------------------------------
# City work lists and totals
# ---------------------------------------------------------------------------


def city_counts_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows per usable city key: the work list of a run."""
    return city_counts(_t(spark, tables_dir, "addresses"))


def city_counts_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached accounts per usable city key: the work list of a refresh."""
    return city_counts(_t(spark, tables_dir, "account_cache"))


def order_cities_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of the address master, largest first (ties by name), with their position."""
    return order_cities(city_counts(_t(spark, tables_dir, "addresses")), BY_SIZE)


def order_cities_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of the address master in name order, with their position."""
    return order_cities(city_counts(_t(spark, tables_dir, "addresses")), BY_NAME)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the account cache: records and distinct city keys (blank counts, NULL does not)."""
    return summarize(_t(spark, tables_dir, "account_cache"))


# ---------------------------------------------------------------------------
# Replies
# ---------------------------------------------------------------------------


def latest_premise_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest usable premise search reply per searched key."""
    return latest_responses(_t(spark, tables_dir, "premise_responses"), PREMISE)


def latest_status_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest JSON status reply per premise id."""
    return latest_responses(_t(spark, tables_dir, "status_responses"), STATUS)


def parse_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per premise listed in each key's newest usable search reply, in reply order."""
    return current_premises(_t(spark, tables_dir, "premise_responses"))


def parse_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, cleaned message and stop flag of each premise's newest JSON status reply."""
    return current_status(_t(spark, tables_dir, "status_responses"))


def status_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text stored on accounts for each premise's current status."""
    return status_texts(current_status(_t(spark, tables_dir, "status_responses")))


def clean_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned premise addresses next to their cleaned form."""
    p = current_premises(_t(spark, tables_dir, "premise_responses"))
    return p.where(F.col("address").isNotNull()).select(
        "lookup_key", "pos", "address", clean_address_expr("address").alias("cleaned")
    )


def clean_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every distinct status reply, next to its cleaned form."""
    s = _t(spark, tables_dir, "status_responses").dropDuplicates()
    items = s.select(
        "lookup_key", "attempt", F.posexplode(status_items("body")).alias("pos", "_item")
    )
    msg = F.try_variant_get(F.col("_item"), "$.message", "string")
    return items.select(
        "lookup_key", "attempt", F.col("pos").cast("int").alias("pos"), msg.alias("message")
    ).where(F.col("message").isNotNull()).withColumn("cleaned", clean_message_expr("message"))


def reply_health_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of stored replies by health class, for both services."""
    p = _t(spark, tables_dir, "premise_responses")
    s = _t(spark, tables_dir, "status_responses")
    classed = p.select(
        F.lit("premise").alias("service"), "fetched_at", reply_class("body", premise_items("body")).alias("_c")
    ).unionByName(
        s.select(F.lit("status").alias("service"), "fetched_at", reply_class("body", status_items("body")).alias("_c"))
    )
    hour = F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz")
    counts = [F.sum((F.col("_c") == c).cast("long")).alias(c) for c in ("with_items", "empty", "other_json", "not_json", "no_body")]
    return classed.groupBy("service", hour.alias("hour")).agg(F.count(F.lit(1)).alias("replies"), *counts)


# ---------------------------------------------------------------------------
# Requests for the next fetch round
# ---------------------------------------------------------------------------


def premise_requests(spark: SparkSession, tables_dir: str, cities: Cities = None, url: str = PREMISE_BASE_URL) -> DataFrame:
    """One premise search per distinct strict key of the addresses in scope."""
    return lookup_requests(scope_cities(_searches(spark, tables_dir), cities), "lookup_key", url)


def status_requests(spark: SparkSession, tables_dir: str, url: str = STATUS_BASE_URL) -> DataFrame:
    """One status lookup per distinct premise id a discovery run keeps."""
    kept = city_matches(_searches(spark, tables_dir), _t(spark, tables_dir, "premise_responses"))
    return lookup_requests(kept, "premise_id", url)


def unanswered_premise_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premise searches still without a usable reply, with the tries stored so far."""
    return unanswered(premise_requests(spark, tables_dir), _t(spark, tables_dir, "premise_responses"), PREMISE).drop("first_attempt")


def unanswered_status_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status lookups still without a JSON reply, with the tries stored so far."""
    return unanswered(status_requests(spark, tables_dir), _t(spark, tables_dir, "status_responses"), STATUS).drop("first_attempt")


# ---------------------------------------------------------------------------
# Candidates and matches
# ---------------------------------------------------------------------------


def _candidates(spark: SparkSession, tables_dir: str, match: str = ANY) -> DataFrame:
    seeds = _seeds(spark, tables_dir)
    return join_premises(seeds, current_premises(_t(spark, tables_dir, "premise_responses")), match)


def lookup_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every premise each seed's search returned, in reply order."""
    return _candidates(spark, tables_dir)


def match_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in their seed's city (case ignored, spaces kept)."""
    return _candidates(spark, tables_dir, CITY).select("seed_id", "pos", "premise_id", "city", "zip_code")


def match_city_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in their seed's city whose ZIP equals the seed's exactly."""
    return _candidates(spark, tables_dir, CITY_ZIP).select("seed_id", "pos", "premise_id", "city", "zip_code")


def match_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate labelled matched, other_zip or other_city."""
    return label_outcomes(_candidates(spark, tables_dir)).select("seed_id", "pos", "premise_id", "outcome")


def match_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seed city: candidates and how many matched, matched only the city, or not."""
    premises = current_premises(_t(spark, tables_dir, "premise_responses"))
    labelled = label_outcomes(join_premises(_searches(spark, tables_dir), premises, ANY))
    scoped = labelled.withColumn("_ck", city_key("seed_city")).where(F.col("_ck") != "")
    return scoped.groupBy(F.col("_ck").alias("city")).agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.sum((F.col("outcome") == o).cast("long")).alias(o) for o in ("matched", "other_zip", "other_city")],
    )


def premises_per_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many same-city premises each searchable seed finds, as a distribution."""
    seeds = scope_cities(_seeds(spark, tables_dir)).where(F.col("lookup_key").isNotNull())
    found = join_premises(seeds, current_premises(_t(spark, tables_dir, "premise_responses")), CITY)
    per_seed = found.groupBy("seed_id").agg(F.count(F.lit(1)).alias("_n"))
    n = seeds.select("seed_id").join(per_seed, "seed_id", "left").select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("matches")
    )
    return n.groupBy("matches").agg(F.count(F.lit(1)).alias("seeds"))


def unmatched_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable seeds without a premise in their city, with the reason."""
    seeds = scope_cities(_seeds(spark, tables_dir)).where(F.col("lookup_key").isNotNull())
    responses = _t(spark, tables_dir, "premise_responses")
    found = join_premises(seeds, current_premises(responses), CITY).select("seed_id").distinct()
    lonely = seeds.join(found, "seed_id", "left_anti")
    replies = latest_responses(responses, PREMISE).select(
        F.col("lookup_key").alias("_rk"), F.size(premise_items("body")).alias("_items")
    )
    joined = lookup_join(lonely, replies, "lookup_key", "_rk")
    reason = (
        F.when(F.col("_rk").isNull(), F.lit("no_reply"))
        .when(F.col("_items") == 0, F.lit("no_items"))
        .otherwise(F.lit("other_city_only"))
    )
    return joined.select("seed_id", "address_id", "lookup_key", reason.alias("reason"))


def discovery_coverage_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable seed city: how far a discovery run gets.

    seeds (rows in the city), searchable (with a strict key), answered (key has a
    usable premise reply), matched (at least one premise in the seed's city) and
    accounts (rows discovery writes for those seeds).  Each count is built from
    per-key and per-seed aggregates joined back to the seeds, so no city's rows
    are gathered in one place."""
    seeds = scope_cities(_seeds(spark, tables_dir))
    responses = _t(spark, tables_dir, "premise_responses")
    answered_keys = responses.where(usable_reply(PREMISE)).select(
        F.col("lookup_key").alias("_ak")
    ).distinct()
    found = join_premises(seeds, current_premises(responses), CITY)
    per_seed = found.groupBy("seed_id").agg(F.count(F.lit(1)).alias("_found"))
    keyed = seeds.select("seed_id", "lookup_key", city_key("city").alias("city"))
    joined = lookup_join(keyed, answered_keys, "lookup_key", "_ak").join(per_seed, "seed_id", "left")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("seeds"),
        F.count("lookup_key").alias("searchable"),
        F.count("_ak").alias("answered"),
        F.count("_found").alias("matched"),
        F.coalesce(F.sum("_found"), F.lit(0)).cast("bigint").alias("accounts"),
    )


# ---------------------------------------------------------------------------
# Discovery
# ---------------------------------------------------------------------------


def number_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the discovered rows in (seed_id, pos) order."""
    seeds = _seeds(spark, tables_dir)
    seeds = checkpointed(seeds)
    rows = city_matches(seeds, _t(spark, tables_dir, "premise_responses"))
    return number_account_rows(rows, seed_count(seeds)).select("account_id", "seed_id", "pos", "premise_id")


def _discovery_run(spark, tables_dir, name, key_mode="strict", cities=None, dedupe=False, match=CITY):
    run_ts = run_timestamp(spark)
    store = TableStore.for_session(spark, name)
    seeds = write_seeds(store, make_seeds(_t(spark, tables_dir, "addresses"), run_ts, key_mode))
    found = discover(
        seeds,
        _t(spark, tables_dir, "premise_responses"),
        _t(spark, tables_dir, "status_responses"),
        run_ts,
        cities=cities,
        match=match,
    )
    accounts = write_accounts(store, found)
    if dedupe:
        accounts = write_accounts(store, acc.dedupe_accounts(accounts))
    return store, accounts


def discover_accounts(
    spark: SparkSession, tables_dir: str, cities: Cities = None, key_mode: str = STRICT, dedupe: bool = False, match: str = CITY
) -> DataFrame:
    """Discovery over every usable city, or over ``cities``; writes seeds and accounts."""
    _, accounts = _discovery_run(spark, tables_dir, "discover_accounts", key_mode, cities, dedupe, match)
    report_totals("discover_accounts", accounts)
    return accounts


def discover_accounts_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery with null-aware keys, then one account per premise id."""
    _, accounts = _discovery_run(spark, tables_dir, "discover_accounts_deduped", key_mode=NULL_AWARE, dedupe=True)
    return accounts


def discover_accounts_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery limited to the focus cities; the full seed table is still written."""
    focus = _t(spark, tables_dir, "focus_cities")
    _, accounts = _discovery_run(spark, tables_dir, "discover_accounts_focus", cities=focus)
    return accounts


def discover_accounts_city_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery that keeps only premises in the seed's city and ZIP, for address lists with ZIPs to trust."""
    return _discovery_run(spark, tables_dir, "discover_accounts_city_zip", match=CITY_ZIP)[1]


def stored_accounts(store: TableStore, tables_dir: str) -> DataFrame:
    """The account table that an earlier run left in ``store``, else the account cache."""
    return store.read("accounts") if store.exists("accounts") else _t(store.spark, tables_dir, "account_cache")


def append_discovered_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery for the focus cities added after the existing accounts, whose files stay as they are."""
    run_ts = run_timestamp(spark)
    store = TableStore.for_session(spark, "append_discovered_accounts")
    seeds = write_seeds(store, make_seeds(_t(spark, tables_dir, "addresses"), run_ts))
    found = discover(
        seeds,
        _t(spark, tables_dir, "premise_responses"),
        _t(spark, tables_dir, "status_responses"),
        run_ts,
        cities=_t(spark, tables_dir, "focus_cities"),
    )
    if not store.exists("accounts"):  # the account table starts as the cache and grows from then on
        store.overwrite(_t(spark, tables_dir, "account_cache").select(*ACCOUNT_COLUMNS), "accounts")
    return write_accounts(store, found, mode="append").select(*ACCOUNT_COLUMNS)


def run_entry_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild seeds and accounts, then report the totals of the written accounts."""
    _, accounts = _discovery_run(spark, tables_dir, "run_entry_rebuild")
    return report_totals("run_entry_rebuild", accounts)


# ---------------------------------------------------------------------------
# Accounts and refresh
# ---------------------------------------------------------------------------


def lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cached account with the parsed current status of its premise."""
    c = _t(spark, tables_dir, "account_cache")
    return acc.lookup_status(c, current_status(_t(spark, tables_dir, "status_responses"))).select(
        "account_id", "premise_id", "kind", "message", "stops"
    )


def reset_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cached account with its status cleared and stamped with the run time."""
    return acc.reset_status(_t(spark, tables_dir, "account_cache"), run_timestamp(spark))


def update_account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status onto every account whose premise has a JSON reply; written as a new snapshot."""
    texts = status_texts(current_status(_t(spark, tables_dir, "status_responses")))
    updates = texts.select("premise_id", F.col("status_text").alias("status"))
    store = TableStore.for_session(spark, "update_account_status")
    accounts = stored_accounts(store, tables_dir)
    return store.overwrite(acc.update_account_status(accounts, updates, run_timestamp(spark)), "accounts")


def _refresh_run(spark, tables_dir, name, **kw):
    store = TableStore.for_session(spark, name)
    out = refresh(stored_accounts(store, tables_dir), _t(spark, tables_dir, "status_responses"), run_timestamp(spark), **kw)
    return store.overwrite(out, "accounts")


def refresh_accounts(
    spark: SparkSession, tables_dir: str, cities: Cities = None, reset: bool = True, dedupe: bool = False
) -> DataFrame:
    """Reset every status, then refresh the accounts of every usable city, or of ``cities``."""
    accounts = _refresh_run(spark, tables_dir, "refresh_accounts", cities=cities, reset=reset, dedupe=dedupe)
    report_totals("refresh_accounts", accounts)
    return accounts


def refresh_accounts_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset every status, then refresh the premises of the focus cities' accounts."""
    return _refresh_run(spark, tables_dir, "refresh_accounts_focus", cities=_t(spark, tables_dir, "focus_cities"))


def refresh_accounts_focus_no_reset(spark: SparkSession, tables_dir: str, city: str = "Port Calder") -> DataFrame:
    """Refresh the premises of one city's accounts and leave all others as they are."""
    return _refresh_run(spark, tables_dir, "refresh_accounts_focus_no_reset", cities=city, reset=False)


def refresh_accounts_seed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh without reset for accounts in the address master's cities, then de-duplicate."""
    return _refresh_run(
        spark,
        tables_dir,
        "refresh_accounts_seed_cities",
        seeds=_t(spark, tables_dir, "addresses"),
        reset=False,
        dedupe=True,
    )


def run_entry_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the cached accounts, then report the totals of the written table."""
    return report_totals("run_entry_refresh", _refresh_run(spark, tables_dir, "run_entry_refresh"))


def accounts_in_seed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached accounts whose city key is one of the address master's city keys."""
    return acc.accounts_in_seed_cities(_t(spark, tables_dir, "account_cache"), _t(spark, tables_dir, "addresses"))


def dedupe_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cached account per premise id; written as the de-duplicated table."""
    store = TableStore.for_session(spark, "dedupe_accounts")
    return store.overwrite(acc.dedupe_accounts(stored_accounts(store, tables_dir)), "accounts")


def shared_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premises held by two or more cached accounts."""
    c = _t(spark, tables_dir, "account_cache").where(F.col("premise_id").isNotNull())
    g = c.groupBy("premise_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct(city_key("city")).alias("cities"),
        F.min("account_id").alias("kept_account_id"),
    )
    return g.where(F.col("accounts") >= 2)


def accounts_without_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached accounts whose premise has no JSON status reply (or no premise id)."""
    c = _t(spark, tables_dir, "account_cache")
    answered = (
        _t(spark, tables_dir, "status_responses")
        .where(usable_reply(STATUS))
        .select(F.col("lookup_key").alias("premise_id"))
        .distinct()
    )
    return c.join(answered, same_key((c["premise_id"], answered["premise_id"])), "left_anti").select("account_id", "premise_id", "city", "status")


def approx_premises_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct premises per usable city (1% relative error)."""
    c = _t(spark, tables_dir, "account_cache")
    keyed = c.select(city_key("city").alias("city"), "premise_id").where(F.col("city") != "")
    return keyed.groupBy("city").agg(
        F.approx_count_distinct("premise_id", rsd=0.01).cast("double").alias("approx_premises")
    )


def _refreshed_with_old(spark, tables_dir):
    c = _t(spark, tables_dir, "account_cache").withColumn("old_status", F.col("status"))
    return refresh(c, _t(spark, tables_dir, "status_responses"), run_timestamp(spark))


def account_status_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city key: accounts and premises by status class after a full refresh."""
    r = refresh(_t(spark, tables_dir, "account_cache"), _t(spark, tables_dir, "status_responses"), run_timestamp(spark))
    st = F.col("status")
    no_update = st == EMPTY_TEXT
    error = st == ERROR_TEXT
    return r.groupBy(city_key("city").alias("city")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("premise_id").alias("premises"),
        F.sum((st.isNotNull() & ~no_update & ~error).cast("long")).alias("with_message"),
        F.sum(F.coalesce(no_update, F.lit(False)).cast("long")).alias("no_update"),
        F.sum(F.coalesce(error, F.lit(False)).cast("long")).alias("retrieval_error"),
        F.sum(st.isNull().cast("long")).alias("unknown"),
    )


def account_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose status a full refresh would change."""
    r = _refreshed_with_old(spark, tables_dir)
    return r.where(~F.col("old_status").eqNullSafe(F.col("status"))).select(
        "account_id", "premise_id", "old_status", F.col("status").alias("new_status")
    )


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON status reply, repeats once, with its outcome."""
    replies = _t(spark, tables_dir, "status_responses").distinct()
    docs = replies.select("lookup_key", "attempt", "fetched_at", parsed("body").alias("_doc")).where(F.col("_doc").isNotNull())
    return with_status_outcome(docs, "_doc").select("lookup_key", "attempt", "fetched_at", "_s.kind", "_s.message")


def premise_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each premise was told and when: a row per period in which its status text stayed the same."""
    in_order = Window.partitionBy("lookup_key").orderBy("attempt", "fetched_at")
    polls = _polls(spark, tables_dir).withColumn("text", text_of_status("kind", "message"))
    changed = F.coalesce((F.lag("text").over(in_order) != F.col("text")).cast("int"), F.lit(1))
    periods = polls.withColumn("_new", changed).withColumn("period", F.sum("_new").over(in_order))
    rows = periods.groupBy("lookup_key", "period").agg(
        F.first("text").alias("status_text"), F.min_by("fetched_at", F.struct("attempt", "fetched_at")).alias("valid_from"), F.count("*").alias("replies")
    )
    following = F.lead("valid_from").over(Window.partitionBy("lookup_key").orderBy("period"))
    return rows.select(F.col("lookup_key").alias("premise_id"), "period", "status_text", "valid_from", following.alias("valid_to"), "replies")


def incident_by_city_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day of the incident: cached premises by the kind of status they had at the day's end.

    Each change of a premise's kind adds one to the new kind and takes one from
    the old, and running sums over the days give the counts."""
    newest = F.max(F.struct("attempt", "kind"))
    daily = _polls(spark, tables_dir).groupBy("lookup_key", F.to_date("fetched_at").alias("day")).agg(newest.alias("_newest"))
    in_order = Window.partitionBy("lookup_key").orderBy("day")
    states = daily.select("lookup_key", "day", F.max("_newest").over(in_order)["kind"].alias("kind"))
    moves = states.withColumn("_was", F.lag("kind").over(in_order)).where(~F.col("kind").eqNullSafe(F.col("_was")))
    cached = _t(spark, tables_dir, "account_cache").where("premise_id IS NOT NULL").select(city_key("city").alias("city"), "premise_id").distinct()
    kinds = {"ok": "with_message", "empty": "no_update", "error": "retrieval_error"}
    change = lambda k: F.sum((F.col("kind") == k).cast("long") - F.coalesce((F.col("_was") == k).cast("long"), F.lit(0)))
    changes = cached.join(moves, same_key((cached["premise_id"], moves["lookup_key"]))).groupBy(F.col("city").alias("_city"), F.col("day").alias("_day")).agg(
        *[change(k).alias(f"_{name}") for k, name in kinds.items()]
    )
    days = sorted(r[0] for r in daily.select("day").distinct().collect())  # one value for each day of the incident
    every_day = F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>"))
    grid = cached.groupBy("city").agg(F.count("*").alias("premises")).select("city", "premises", every_day.alias("day"))
    filled = grid.join(changes, F.col("city").eqNullSafe(F.col("_city")) & (F.col("day") == F.col("_day")), "left")
    so_far = Window.partitionBy("city").orderBy("day")
    counts = filled.select("city", "day", "premises", *[F.coalesce(F.sum(f"_{n}").over(so_far), F.lit(0)).alias(n) for n in kinds.values()])
    return counts.withColumn("not_polled", F.col("premises") - sum((F.col(n) for n in kinds.values()), F.lit(0)))


def top_status_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty current messages reaching the most premises."""
    ok = current_status(_t(spark, tables_dir, "status_responses")).where(F.col("kind") == "ok")
    counts = ok.groupBy("message").agg(F.count(F.lit(1)).alias("premises"))
    top = counts.orderBy(F.col("premises").desc(), F.col("message").asc()).limit(20)
    return order_top(top)


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The announcements in force, whatever dates, times and places they name, with the premises that have each."""
    ok = current_status(_t(spark, tables_dir, "status_responses")).where(F.col("kind") == "ok")
    return find_templates(ok.groupBy("message").agg(F.count(F.lit(1)).alias("premises")))


def order_top(top: DataFrame) -> DataFrame:
    """Rank a top-k table (already limited to k rows) by premises, then message."""
    w = Window.orderBy(F.col("premises").desc(), F.col("message").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "message", "premises")


# ---------------------------------------------------------------------------
# Seed scan
# ---------------------------------------------------------------------------


def pending_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds a resumed scan still has to process."""
    prior = with_prior_status(_seeds(spark, tables_dir), _t(spark, tables_dir, "scan_progress"))
    return prior.where(pending_filter()).select("seed_id", "address_id", "status")


def update_seed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh seed table carrying the statuses a stopped scan wrote; written."""
    seeds = _seeds(spark, tables_dir)
    progress = _t(spark, tables_dir, "scan_progress")
    merged = with_prior_status(seeds, progress)
    store = TableStore.for_session(spark, "update_seed_status")
    return store.overwrite(merged, "seeds").select("seed_id", "address_id", "status", "changed_at")


def first_match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status a seed scan would write for each seed (all seeds, no city scope)."""
    seeds = _seeds(spark, tables_dir)
    matches = join_premises(seeds, current_premises(_t(spark, tables_dir, "premise_responses")), CITY_ZIP)
    with_status = acc.lookup_status(matches, current_status(_t(spark, tables_dir, "status_responses")))
    return reduce_matches(with_status)


def _scan_run(spark, tables_dir, name, cities, resume=False, retry_errors=False):
    run_ts = run_timestamp(spark)
    store = TableStore.for_session(spark, name)
    if resume and store.exists("seeds"):  # the stopped run's own table
        seeds = store.read("seeds")
    else:
        seeds = make_seeds(_t(spark, tables_dir, "addresses"), run_ts)
        if resume:
            seeds = with_prior_status(seeds, _t(spark, tables_dir, "scan_progress"), F.lit(None).cast("timestamp_ntz"))
        seeds = write_seeds(store, seeds)
    out = scan(
        seeds,
        _t(spark, tables_dir, "premise_responses"),
        _t(spark, tables_dir, "status_responses"),
        run_ts,
        cities=cities,
        resume=resume,
        retry_errors=retry_errors,
    )
    return seeds, store.overwrite(out, "seeds").select(*SCAN_COLUMNS)


def scan_seed_status(spark: SparkSession, tables_dir: str, cities: Cities = None) -> DataFrame:
    """Seed scan of ``cities``, else of the focus cities; writes the seed table with the scanned statuses."""
    return _scan_run(spark, tables_dir, "scan_seed_status", cities or _t(spark, tables_dir, "focus_cities"))[1]


def scan_seed_status_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed scan of every usable city of the seed table."""
    return _scan_run(spark, tables_dir, "scan_seed_status_all_cities", None)[1]


def resume_seed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume a stopped scan of the focus cities from its saved statuses."""
    return _scan_run(spark, tables_dir, "resume_seed_scan", _t(spark, tables_dir, "focus_cities"), resume=True)[1]


def resume_seed_scan_retry_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume a stopped scan and retry the seeds that got the error text."""
    return _scan_run(
        spark, tables_dir, "resume_seed_scan_retry_errors", _t(spark, tables_dir, "focus_cities"),
        resume=True, retry_errors=True,
    )[1]


def seed_scan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds whose status a resumed scan of the focus cities changed, with both statuses and the time."""
    focus = _t(spark, tables_dir, "focus_cities")
    before, after = _scan_run(spark, tables_dir, "seed_scan_changes", focus, resume=True)
    old = before.select("seed_id", F.col("status").alias("old_status"))
    return after.join(old, "seed_id").where(~F.col("old_status").eqNullSafe(F.col("status"))).select(
        "seed_id", "address_id", "old_status", F.col("status").alias("new_status"), "changed_at"
    )


def seed_scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per focus city: seeds answered, marked as errors or left blank by the scan."""
    run_ts = run_timestamp(spark)
    focus = _t(spark, tables_dir, "focus_cities")
    seeds = make_seeds(_t(spark, tables_dir, "addresses"), run_ts)
    answers = seed_answers(
        scope_cities(seeds, focus),
        _t(spark, tables_dir, "premise_responses"),
        _t(spark, tables_dir, "status_responses"),
    )
    scanned = set_seed_status(scope_cities(seeds, focus), answers, run_ts)
    st = F.col("status")
    return scanned.groupBy(city_key("city").alias("city")).agg(
        F.count(F.lit(1)).alias("seeds"),
        F.sum(((st != ERROR_TEXT) & (st != "")).cast("long")).alias("with_message"),
        F.sum((st == ERROR_TEXT).cast("long")).alias("with_error"),
        F.sum((st == "").cast("long")).alias("still_blank"),
    )
