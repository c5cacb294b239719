"""Reports that put an address list in order: faults, misspellings, properties and outage areas.

The functions take a SparkSession and the folder of input tables, like those of
:mod:`outagelink.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.keys import NULL_AWARE, lookup_key
from .operators.address_checks import address_problems, city_suggestions, premise_suggestions, properties, unmatched
from .operators.areas import contiguous_areas
from .operators.replies import current_premises
from .operators.seeds import build_seeds, filter_cities
from .plans.scan import seed_answers
from .session import run_timestamp
from .sources.sinks import checkpointed
from .sources.tables import read_table


def check_address_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that can't get a status or repeat another one, with the reasons."""
    return address_problems(read_table(spark, tables_dir, "addresses"), read_table(spark, tables_dir, "premise_responses"))


def suggest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The right spelling for each city that the premise search doesn't know."""
    return city_suggestions(read_table(spark, tables_dir, "addresses"), read_table(spark, tables_dir, "premise_responses"))


def suggest_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest premise of each address whose search found none, with misspelt streets and cities allowed for."""
    premises = checkpointed(current_premises(read_table(spark, tables_dir, "premise_responses")))
    seeds = build_seeds(read_table(spark, tables_dir, "addresses"), run_timestamp(spark))
    return premise_suggestions(unmatched(seeds, premises), premises, suggest_cities(spark, tables_dir))


def group_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and premises that belong together, such as those of an apartment complex."""
    addresses = read_table(spark, tables_dir, "addresses").withColumn("lookup_key", lookup_key(NULL_AWARE))
    searches = addresses.selectExpr("*", "address_id AS seed_id")
    return properties(searches, current_premises(read_table(spark, tables_dir, "premise_responses")))


def outage_areas(spark: SparkSession, tables_dir: str, phrase: str = "off", radius: float = 500.0, min_addresses: int = 3) -> DataFrame:
    """Addresses whose status speaks of a shutoff, grouped into contiguous areas.

    Affected are addresses to which a seed scan of all cities gives a status with ``phrase``."""
    addresses = read_table(spark, tables_dir, "addresses").dropDuplicates(["address_id"])
    searched = filter_cities(addresses.withColumns({"seed_id": F.col("address_id"), "lookup_key": lookup_key()}))
    answers = seed_answers(searched, *[read_table(spark, tables_dir, f"{service}_responses") for service in ("premise", "status")])
    told = answers.where(F.lower("status").contains(phrase.lower())).select("seed_id")
    located = addresses.where("latitude != 0 AND longitude != 0").join(told, F.col("address_id") == F.col("seed_id"), "left_semi")
    affected = checkpointed(located.select("address_id", "latitude", "longitude"))
    areas = contiguous_areas(affected.withColumnRenamed("address_id", "id"), radius, min_addresses)
    return affected.join(areas, F.col("address_id") == F.col("id")).select("address_id", "latitude", "longitude", "area_id")
