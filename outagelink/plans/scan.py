"""Seed scan: write at most one status onto each seed.

Each searched seed walks its city-and-ZIP matches in reply order; the first
reply whose first item has a message decides, an error reply before it leaves
the error text, and empty replies change nothing (see
``operators.matching.first_match_status``).  A scan can resume: seeds that
already hold a status are kept and only blank ones (optionally also error ones)
are scanned again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.accounts import lookup_status
from ..operators.matching import CITY_ZIP, first_match_status, lookup_premises
from ..operators.replies import current_premises, current_status
from ..operators.seeds import filter_cities, pending_filter, update_seed_status
from ..schemas import ERROR_TEXT


def seed_answers(
    searched: DataFrame,
    premise_responses: DataFrame,
    status_responses: DataFrame,
    error_text: str = ERROR_TEXT,
) -> DataFrame:
    """seed_id and the status text decided for each searched seed (where one is)."""
    matches = lookup_premises(searched, current_premises(premise_responses), match=CITY_ZIP)
    with_status = lookup_status(matches, current_status(status_responses))
    decided = first_match_status(with_status)
    return decided.select(
        "seed_id",
        F.when(F.col("kind") == "ok", F.col("message")).otherwise(F.lit(error_text)).alias("status"),
    )


def scan_seed_status(
    seeds: DataFrame,
    premise_responses: DataFrame,
    status_responses: DataFrame,
    run_ts: dt.datetime,
    cities=None,
    resume: bool = False,
    retry_errors: bool = False,
) -> DataFrame:
    """The seed table after a scan of the seeds in ``cities`` (all usable cities
    when None).  With ``resume`` only pending seeds are searched; every seed is
    returned, and a written text gets the run time as its change time."""
    searched = filter_cities(seeds, cities)
    if resume:
        searched = searched.where(pending_filter(retry_errors))
    answers = seed_answers(searched, premise_responses, status_responses)
    return update_seed_status(seeds, answers, run_ts)
