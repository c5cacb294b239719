"""Discovery: build the account table from scratch.

seeds -> city scope -> join the newest usable premise reply of each key ->
keep premises in the seed's own city -> join each premise's current status ->
number accounts in (seed, reply position) order -> optional de-duplication.

An account row carries the premise's address, number, city and ZIP as the
service returned them (the address cleaned), not the seed's.  A row is written
for empty and failed status replies too, and once per seed that reaches a
premise, so premise ids may repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_address
from ..operators.accounts import dedupe_accounts
from ..operators.matching import CITY, lookup_premises
from ..operators.numbering import number_rows_by_dense_key
from ..operators.replies import current_premises, current_status, status_texts
from ..operators.seeds import filter_cities
from ..operators.skew import lookup_join
from ..schemas import ACCOUNT_COLUMNS, ERROR_TEXT, ntz


def city_matches(seeds: DataFrame, premise_responses: DataFrame, cities=None, match: str = CITY) -> DataFrame:
    """Premises each in-scope seed's search found in the seed's own city (and ZIP, with ``match`` 'city_zip')."""
    scope = filter_cities(seeds, cities)
    return lookup_premises(scope, current_premises(premise_responses), match=match)


def with_status_text(
    rows: DataFrame, status_responses: DataFrame, error_text: str = ERROR_TEXT
) -> DataFrame:
    """Add ``status``: the stored text of each row's premise reply, or the error
    text when the premise has no JSON reply."""
    texts = status_texts(current_status(status_responses)).select(
        F.col("premise_id").alias("_tpid"), "status_text"
    )
    joined = lookup_join(rows, texts, "premise_id", "_tpid", "left")
    return joined.drop("_tpid").withColumn(
        "status", F.coalesce(F.col("status_text"), F.lit(error_text))
    ).drop("status_text")


def seed_count(seeds: DataFrame) -> int:
    """The largest seed id (seed ids run 1..n without gaps)."""
    return seeds.agg(F.max("seed_id")).first()[0] or 0


def number_accounts(rows: DataFrame, seeds: int, start: int = 1) -> DataFrame:
    """Account ids from ``start`` in insertion order, defined as (seed_id, pos).

    ``seeds`` is the number of seeds: seed ids are dense, so rows are bucketed
    by seed-id range without a sampling pass over the joined rows."""
    return number_rows_by_dense_key(rows, "seed_id", seeds, ["pos"], "account_id", start=start)


def to_accounts(numbered: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Shape numbered discovery rows into the account table's columns."""
    return numbered.select(
        "account_id",
        clean_address("address").alias("address"),
        "street_number",
        "city",
        "zip_code",
        "premise_id",
        "service_type",
        "status",
        ntz(run_ts).alias("changed_at"),
    ).select(*ACCOUNT_COLUMNS)


def discover_accounts(
    seeds: DataFrame,
    premise_responses: DataFrame,
    status_responses: DataFrame,
    run_ts: dt.datetime,
    cities=None,
    dedupe: bool = False,
    start: int = 1,
    match: str = CITY,
) -> DataFrame:
    """The account table a discovery run writes, from a built seed table."""
    rows = with_status_text(city_matches(seeds, premise_responses, cities, match), status_responses)
    accounts = to_accounts(number_accounts(rows, seed_count(seeds), start), run_ts)
    if dedupe:
        accounts = dedupe_accounts(accounts)
    return accounts
