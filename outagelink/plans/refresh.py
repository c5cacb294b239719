"""Refresh: re-read the status of cached accounts without searching addresses.

Optionally every status is reset first (to NULL, stamped with the run time).
The scope is a set of premise ids -- those of accounts in the usable cities,
the focus cities or the seed table's cities -- and every account carrying a
scoped premise id takes the new status, whether or not that row is in scope.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..operators.accounts import (
    dedupe_accounts,
    refresh_updates,
    reset_status,
    scope_premises,
    update_account_status,
)
from ..operators.replies import current_status, status_texts


def refresh_accounts(
    accounts: DataFrame,
    status_responses: DataFrame,
    run_ts: dt.datetime,
    cities=None,
    seeds: DataFrame | None = None,
    reset: bool = True,
    dedupe: bool = False,
) -> DataFrame:
    """The account table after a refresh, one row per input row (before de-duplication)."""
    base = reset_status(accounts, run_ts) if reset else accounts
    scope = scope_premises(accounts, cities, seeds)
    updates = refresh_updates(scope, status_texts(current_status(status_responses)))
    out = update_account_status(base, updates, run_ts)
    if dedupe:
        out = dedupe_accounts(out)
    return out
