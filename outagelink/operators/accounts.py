"""Account table operators: status lookups, updates, scoping and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import city_key
from ..schemas import ACCOUNT_COLUMNS, ERROR_TEXT, ntz
from .seeds import filter_cities
from .skew import lookup_join


def reset_status(accounts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every account's status becomes NULL and its change time the run time."""
    return accounts.withColumns(
        {"status": F.lit(None).cast("string"), "changed_at": ntz(run_ts)}
    )


def lookup_status(df: DataFrame, parsed_status: DataFrame, key: str = "premise_id") -> DataFrame:
    """Attach kind, message and stops of each row's premise; a NULL premise id or
    one without a JSON reply is an 'error' that does not stop a scan."""
    p = parsed_status.select(
        F.col("premise_id").alias("_spid"),
        F.col("kind").alias("_kind"),
        F.col("message").alias("_message"),
        F.col("stops").alias("_stops"),
    )
    joined = lookup_join(df, p, key, "_spid", "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_kind"), F.lit("error")).alias("kind"),
        F.col("_message").alias("message"),
        F.coalesce(F.col("_stops"), F.lit(False)).alias("stops"),
    )


def scope_premises(
    accounts: DataFrame,
    cities: DataFrame | list[str] | str | None = None,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Distinct non-NULL premise ids a refresh looks up.

    Scope is the accounts whose city key is a usable city (no focus), one of the
    focus cities, or -- given ``seeds`` -- one of the seed table's cities."""
    if seeds is not None:
        scoped = accounts_in_seed_cities(accounts, seeds)
    else:
        scoped = filter_cities(accounts, cities)
    return scoped.where(F.col("premise_id").isNotNull()).select("premise_id").distinct()


def refresh_updates(scope: DataFrame, texts: DataFrame, error_text: str = ERROR_TEXT) -> DataFrame:
    """premise_id and the new status of each premise in scope; a premise without
    a JSON reply gets the error text."""
    t = texts.select(F.col("premise_id").alias("_tpid"), "status_text")
    joined = scope.join(t, scope["premise_id"] == t["_tpid"], "left")
    return joined.select(
        "premise_id", F.coalesce(F.col("status_text"), F.lit(error_text)).alias("status")
    )


def update_account_status(
    accounts: DataFrame, updates: DataFrame, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Every row whose premise id has an update takes its status and change time
    (``updates.changed_at`` if given, else the run time); the rest are unchanged.

    ``updates`` holds at most one row per premise id, so the row count is kept."""
    changed = (
        F.col("changed_at") if "changed_at" in updates.columns else ntz(run_ts)
    )
    u = updates.select(
        F.col("premise_id").alias("_upid"),
        F.col("status").alias("_ustatus"),
        changed.alias("_uchanged"),
        F.lit(True).alias("_uhas"),
    )
    joined = lookup_join(accounts, u, "premise_id", "_upid", "left")
    cols = []
    for c in accounts.columns:
        if c == "status":
            cols.append(F.when(F.col("_uhas"), F.col("_ustatus")).otherwise(F.col("status")).alias("status"))
        elif c == "changed_at":
            cols.append(
                F.when(F.col("_uhas"), F.col("_uchanged")).otherwise(F.col("changed_at")).alias("changed_at")
            )
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def dedupe_accounts(accounts: DataFrame) -> DataFrame:
    """One row per premise id -- all NULL ids form one group -- the lowest account id.

    A top-1 window: Spark limits each group within every input partition before
    the shuffle, so a premise shared by very many accounts is reduced early."""
    w = Window.partitionBy("premise_id").orderBy("account_id")
    return (
        accounts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    )


def accounts_in_seed_cities(accounts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Accounts whose usable city key is one of the seed (or address) table's city keys."""
    seed_keys = (
        seeds.select(city_key("city").alias("_seed_city_key"))
        .where(F.col("_seed_city_key") != "")
        .distinct()
    )
    k = city_key("city")
    return accounts.join(seed_keys, k == F.col("_seed_city_key"), "left_semi")


def shift_account_ids(rows: DataFrame, after: DataFrame) -> DataFrame:
    """New rows numbered from 1 get ids that follow the largest id of ``after``.

    The offset is a single aggregated value (a distributed max), read once."""
    top = after.agg(F.max("account_id")).first()[0] or 0
    shifted = rows.withColumn("account_id", (F.col("account_id") + F.lit(top)).cast("bigint"))
    return shifted.select(*ACCOUNT_COLUMNS)
