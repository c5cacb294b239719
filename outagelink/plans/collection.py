"""Collection: from an address list and two services to the stored account table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..operators.replies import PREMISE, STATUS
from ..operators.seeds import build_seeds, filter_cities
from ..sources.fetch import lookup_requests
from ..sources.rounds import Service, collect_replies
from ..sources.sinks import TableStore, write_accounts, write_seeds
from .discovery import city_matches, discover_accounts


def collect_accounts(
    store: TableStore,
    addresses: DataFrame,
    premise_service: Service,
    status_service: Service,
    run_ts: dt.datetime,
    premise_url: str,
    status_url: str,
    cities=None,
    max_rounds: int | None = None,
) -> DataFrame:
    """Search the premises of all addresses in ``cities``, look up the status of those in their
    address's own city, and replace the account table.

    The seed table and all replies are stored as well.  A search that is never answered gives
    no accounts; a status that is never answered gives the error text."""
    seeds = write_seeds(store, build_seeds(addresses, run_ts))
    searches = lookup_requests(filter_cities(seeds, cities), "lookup_key", premise_url)
    premises = collect_replies(store, "collected_premises", searches, premise_service, PREMISE, max_rounds)
    lookups = lookup_requests(city_matches(seeds, premises, cities), "premise_id", status_url)
    statuses = collect_replies(store, "collected_statuses", lookups, status_service, STATUS, max_rounds)
    return write_accounts(store, discover_accounts(seeds, premises, statuses, run_ts, cities=cities))
