"""Counts and orderings reported by a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import city_key
from .numbering import number_rows

BY_SIZE = "size"
BY_NAME = "name"


def city_counts(df: DataFrame, city_col: str = "city") -> DataFrame:
    """Rows per usable city key (neither NULL nor blank): city, points."""
    k = city_key(city_col)
    return (
        df.select(k.alias("city"))
        .where(F.col("city") != "")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def order_cities(counts: DataFrame, by: str = BY_SIZE) -> DataFrame:
    """Add ``position`` 1..n: largest first with ties by name, or by name."""
    if by == BY_SIZE:
        order = [F.col("points").desc(), F.col("city").asc()]
    elif by == BY_NAME:
        order = [F.col("city").asc()]
    else:
        raise ValueError(f"unknown order {by!r}")
    numbered = number_rows(counts, order, "position")
    return numbered.select("city", "points", F.col("position").cast("int").alias("position"))


def run_summary(accounts: DataFrame) -> DataFrame:
    """records (all rows) and cities (distinct city keys of rows with a city;
    a blank city counts, NULL does not)."""
    return accounts.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(city_key("city")).alias("cities"),
    )
