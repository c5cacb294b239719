"""Seed table: the numbered address master with lookup keys and scan status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import STRICT, city_key, lookup_key
from ..schemas import ADDRESS_COLUMNS, ERROR_TEXT, SEED_COLUMNS, ntz
from .numbering import number_rows

CITY_KEY = "city_key"


def seed_order() -> list[Column]:
    """Display-address order: upper(full_address), then every column in table
    order with the address id last, so that only exact copies tie."""
    rest = [F.col(c) for c in ADDRESS_COLUMNS if c != "address_id"]
    return [F.upper(F.col("full_address"))] + rest + [F.col("address_id")]


def number_seeds(addresses: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every address row, repeats kept, with a gapless ``seed_id`` from 1."""
    return number_rows(addresses, seed_order(), "seed_id", num_partitions=num_partitions)


def build_seeds(
    addresses: DataFrame,
    run_ts: dt.datetime,
    key_mode: str = STRICT,
    num_partitions: int | None = None,
) -> DataFrame:
    """The seed table: no row is filtered; each gets its id, its lookup key,
    a blank status and the run time."""
    numbered = number_seeds(addresses, num_partitions)
    return numbered.select(
        "seed_id",
        *ADDRESS_COLUMNS,
        lookup_key(key_mode).alias("lookup_key"),
        F.lit("").alias("status"),
        ntz(run_ts).alias("changed_at"),
    ).select(*SEED_COLUMNS)


def focus_keys(focus: DataFrame, city_col: str = "city") -> DataFrame:
    """Distinct usable city keys of a focus list (case and trailing spaces ignored)."""
    k = city_key(city_col)
    return focus.select(k.alias("_focus_key")).where(F.col("_focus_key") != "").distinct()


def filter_cities(
    df: DataFrame,
    cities: DataFrame | list[str] | str | None = None,
    city_col: str = "city",
) -> DataFrame:
    """Rows a run processes.  Without a focus: rows whose city key is neither
    NULL nor blank.  With a focus (one city, a list, or a table with a ``city``
    column): rows whose city key equals one of the focus city keys.  A list makes a
    filter and a table makes a join, whatever their length.

    A stored ``city_key`` column (a seed table written by city) is used as it
    is, so the filter reaches the table's city folders."""
    k = F.col(CITY_KEY) if CITY_KEY in df.columns and city_col == "city" else city_key(city_col)
    if cities is None:
        return df.where(k != "")
    if isinstance(cities, str):
        cities = [cities]
    if isinstance(cities, list):
        keys = sorted({c.rstrip(" ").upper() for c in cities if c is not None and c.rstrip(" ")})
        return df.where(k.isin(keys))
    fk = focus_keys(cities)
    return df.join(fk, k == F.col("_focus_key"), "left_semi")


def with_city_key(df: DataFrame, city_col: str = "city") -> DataFrame:
    """Add the ``city_key`` column (upper case, trailing spaces removed)."""
    return df.withColumn(CITY_KEY, city_key(city_col))


def with_prior_status(
    seeds: DataFrame,
    progress: DataFrame,
    missing_changed_at: Column | None = None,
) -> DataFrame:
    """Seeds carrying the status and change time a stopped scan wrote for their
    address.  Without a progress row: status '' and ``missing_changed_at``
    (default: the seed's own change time)."""
    p = progress.select(
        F.col("address_id").alias("_pid"),
        F.col("status").alias("_pstatus"),
        F.col("changed_at").alias("_pchanged"),
        F.lit(True).alias("_phas"),
    )
    fallback = F.col("changed_at") if missing_changed_at is None else missing_changed_at
    joined = seeds.join(p, seeds["address_id"] == p["_pid"], "left")
    return joined.select(
        *[c for c in seeds.columns if c not in ("status", "changed_at")],
        F.when(F.col("_phas"), F.col("_pstatus")).otherwise(F.lit("")).alias("status"),
        F.when(F.col("_phas"), F.col("_pchanged")).otherwise(fallback).alias("changed_at"),
    ).select(*seeds.columns)


def pending_filter(retry_errors: bool = False) -> Column:
    """Seeds a resumed scan must process: status blank (after removing trailing
    spaces) and not NULL; with ``retry_errors`` also those holding the error text."""
    blank = F.rtrim(F.col("status")) == ""
    if retry_errors:
        blank = blank | (F.col("status") == ERROR_TEXT)
    return F.coalesce(blank, F.lit(False))


def pending_seeds(seeds: DataFrame, retry_errors: bool = False) -> DataFrame:
    """Seeds a resumed scan still has to process."""
    return seeds.where(pending_filter(retry_errors))


def update_seed_status(seeds: DataFrame, updates: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Set status (and change time) by seed id; other seeds keep both.

    ``updates`` has ``seed_id``, ``status`` and optionally ``changed_at``; without
    it the change time is ``run_ts``."""
    u = updates.select(
        F.col("seed_id").alias("_uid"),
        F.col("status").alias("_ustatus"),
        (F.col("changed_at") if "changed_at" in updates.columns else ntz(run_ts)).alias("_uchanged"),
        F.lit(True).alias("_uhas"),
    )
    joined = seeds.join(u, seeds["seed_id"] == u["_uid"], "left")
    return joined.select(
        *[c for c in seeds.columns if c not in ("status", "changed_at")],
        F.when(F.col("_uhas"), F.col("_ustatus")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_uhas"), F.col("_uchanged")).otherwise(F.col("changed_at")).alias("changed_at"),
    ).select(*seeds.columns)
