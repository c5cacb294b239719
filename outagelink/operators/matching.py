"""Joining seeds to the premises their search returned, and choosing among them.

Candidate matching compares cities with ``upper()`` and no trim: a seed in
"Alamo " is in scope for Alamo but matches no premise in "ALAMO".  The city
match (and the ZIP match of the seed scan) is part of the equi-join key, so the
join emits only kept candidates and a street address listed in many cities is
spread over many join partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import same_key

CANDIDATE_COLUMNS = (
    "seed_id",
    "seed_city",
    "seed_zip",
    "pos",
    "premise_id",
    "address",
    "street_number",
    "city",
    "zip_code",
    "service_type",
)

ANY = "any"
CITY = "city"
CITY_ZIP = "city_zip"


def _seed_side(seeds: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return seeds.where(F.col("lookup_key").isNotNull()).select(
        "seed_id",
        F.col("lookup_key").alias("_seed_key"),
        F.col("city").alias("seed_city"),
        F.col("zip_code").alias("seed_zip"),
        *extra,
    )


def lookup_premises(
    seeds: DataFrame, premises: DataFrame, match: str = ANY, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Expand each seed with a key into the premises listed for it, in reply order.

    ``premises`` is the parsed premise table (lookup_key, pos, premise fields).
    ``match`` = 'any' keeps every candidate; 'city' keeps those with a premise id
    and a city equal to the seed's ignoring case; 'city_zip' also needs the ZIP
    to be exactly the seed's.  ``extra`` seed columns are carried along."""
    s = _seed_side(seeds, extra)
    if match in (CITY, CITY_ZIP):
        premises = premises.where(F.col("premise_id").isNotNull())
    keys = [(s["_seed_key"], premises["lookup_key"])]
    if match in (CITY, CITY_ZIP):
        keys.append((F.upper(s["seed_city"]), F.upper(premises["city"])))
        if match == CITY_ZIP:
            keys.append((s["seed_zip"], premises["zip_code"]))
    elif match != ANY:
        raise ValueError(f"unknown match {match!r}")
    joined = s.join(premises, same_key(*keys), "inner")
    return joined.select(*CANDIDATE_COLUMNS, *extra)


def _in_city():
    return (
        F.col("premise_id").isNotNull()
        & F.col("city").isNotNull()
        & F.col("seed_city").isNotNull()
        & (F.upper(F.col("city")) == F.upper(F.col("seed_city")))
    )


def match_city(candidates: DataFrame) -> DataFrame:
    """Candidates in their seed's city, ignoring case but not spaces."""
    return candidates.where(_in_city())


def match_city_zip(candidates: DataFrame) -> DataFrame:
    """Candidates in their seed's city whose ZIP equals the seed's exactly."""
    return candidates.where(_in_city() & (F.col("zip_code") == F.col("seed_zip")))


def match_outcomes(candidates: DataFrame) -> DataFrame:
    """Label each candidate 'matched' (city and ZIP), 'other_zip' (city only) or 'other_city'."""
    in_city = F.coalesce(_in_city(), F.lit(False))
    same_zip = F.coalesce(F.col("zip_code") == F.col("seed_zip"), F.lit(False))
    outcome = (
        F.when(in_city & same_zip, F.lit("matched"))
        .when(in_city, F.lit("other_zip"))
        .otherwise(F.lit("other_city"))
    )
    return candidates.withColumn("outcome", outcome)


def first_match_status(matches: DataFrame) -> DataFrame:
    """Reduce each seed's ordered matches (seed_id, pos, kind, message, stops) to
    the one status a seed scan writes.

    Walking by pos: the first match whose reply stops the walk decides ('ok'
    with its message, or 'error'); failing that, any 'error' match gives
    'error'; 'empty' matches change nothing.  Seeds where nothing is decided
    give no row.  Both parts are partial aggregations, so a seed with very many
    matches is reduced before the shuffle."""
    first_stop = F.min_by(F.struct("kind", "message"), F.when(F.col("stops"), F.col("pos")))
    any_error = F.max((F.col("kind") == "error").cast("int"))
    agg = matches.groupBy("seed_id").agg(first_stop.alias("_stop"), any_error.alias("_err"))
    kind = F.when(F.col("_stop").isNotNull(), F.col("_stop.kind")).when(
        F.col("_err") == 1, F.lit("error")
    )
    message = F.when(F.col("_stop.kind") == "ok", F.col("_stop.message"))
    return agg.select("seed_id", kind.alias("kind"), message.alias("message")).where(
        F.col("kind").isNotNull()
    )
