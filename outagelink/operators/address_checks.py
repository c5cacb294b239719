"""What keeps an address from getting a status, and how to put it right."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import city_key, strict_lookup_key
from ..functions.replies import premise_item_struct, premise_items
from ..schemas import ADDRESS_COLUMNS, STREET_PARTS
from ..sources.sinks import checkpointed
from .components import connected_components
from .matching import CITY, lookup_premises
from .seeds import filter_cities
from .similar import most_similar
from .skew import lookup_join, same_key

MAX_EDITS = 2


def known_cities(premise_responses: DataFrame) -> DataFrame:
    """Distinct upper-case cities that any usable premise reply lists, blank ones left out."""
    items = premise_responses.select(F.explode(premise_items("body")).alias("_item"))
    return items.select(F.upper(premise_item_struct(F.col("_item"))["city"]).alias("known_city")).where(F.rtrim("known_city") != "").distinct()


def with_known_city(addresses: DataFrame, premise_responses: DataFrame) -> DataFrame:
    """Add ``known_city``: the address's city in upper case if the premise service knows it, else null."""
    shouted = addresses.withColumn("_city", F.upper("city"))
    return lookup_join(shouted, known_cities(premise_responses), "_city", "known_city").drop("_city")


def first_copies(addresses: DataFrame) -> DataFrame:
    """(address_id, copy_of) for addresses that equal one with a lower id in all other columns, nulls included."""
    rest = [c for c in ADDRESS_COLUMNS if c != "address_id"]
    groups = addresses.groupBy(*[F.col(c).alias(f"_{c}") for c in rest]).agg(F.min("address_id").alias("copy_of"), F.max("address_id").alias("_last"))
    repeated = groups.where("copy_of < _last")
    # the hash spreads a group with very many copies, and the comparison is exact
    same_hash = F.xxhash64(*rest) == F.xxhash64(*[f"_{c}" for c in rest])
    equal = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rest], same_hash)
    return addresses.join(repeated, equal).where("address_id > copy_of").select("address_id", "copy_of")


def address_problems(addresses: DataFrame, premise_responses: DataFrame) -> DataFrame:
    """(address_id, problems, copy_of) for every address with a problem.

    null_part: a street part is null.  no_lookup_key: its parts can't be searched.  no_city:
    the city is null or blank.  unknown_city: the premise service has never listed a premise in
    a city of this spelling.  copy: it repeats the address ``copy_of``.  Rows with one id are
    copies and count once."""
    rows = addresses.dropDuplicates(["address_id"])
    copies = first_copies(rows).withColumnRenamed("address_id", "_id")
    checked = with_known_city(rows, premise_responses).join(copies, F.col("address_id") == F.col("_id"), "left")
    no_city = F.coalesce(city_key("city") == "", F.lit(True))
    found = {
        "null_part": reduce(lambda x, y: x | y, [F.col(p).isNull() for p in STREET_PARTS]),
        "no_lookup_key": strict_lookup_key().isNull(),
        "no_city": no_city,
        "unknown_city": ~no_city & F.col("known_city").isNull(),
        "copy": F.col("copy_of").isNotNull(),
    }
    problems = F.array_compact(F.array(*[F.when(test, name) for name, test in found.items()]))
    return checked.select("address_id", problems.alias("problems"), "copy_of").where(F.size("problems") > 0)


def city_suggestions(addresses: DataFrame, premise_responses: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(city, addresses, suggestion, edits) for every spelling of a city that the premise service doesn't know.

    ``suggestion`` is the known city, in upper case, that takes the fewest edits; null beyond ``max_edits``."""
    counted = addresses.where(city_key("city") != "").groupBy("city").agg(F.count_distinct("address_id").alias("addresses"))
    unknown = with_known_city(counted, premise_responses).where("known_city IS NULL").select("city", "addresses", F.upper("city").alias("_upper"))
    near = most_similar(unknown.select("_upper"), known_cities(premise_responses), "_upper", "known_city", max_edits)
    joined = unknown.join(near, "_upper", "left")
    return joined.select("city", "addresses", F.col("best.known_city").alias("suggestion"), F.col("best.edits").alias("edits"))


def unmatched(seeds: DataFrame, premises: DataFrame) -> DataFrame:
    """Searchable seeds in a usable city whose search found no premise there; ``premises`` are parsed replies."""
    searched = filter_cities(seeds).where(F.col("lookup_key").isNotNull())
    found = lookup_premises(searched, premises, CITY).select("seed_id").distinct()
    return searched.join(found, "seed_id", "left_anti")


def premise_suggestions(seeds: DataFrame, premises: DataFrame, cities: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The likeliest premise of each seed, among those that any search listed for its house number and city.

    ``cities`` are suggestions for misspelt cities.  The address with the fewest edits wins,
    then the lowest premise id.  Seeds without one within ``max_edits`` are left out, and
    seeds that ask the same are searched once."""
    asked = ["lookup_key", "street_number", "city"]
    spelt = cities.where("suggestion IS NOT NULL").select(F.col("city").alias("_city"), "suggestion")
    distinct = lookup_join(seeds.select(*asked).distinct(), spelt, "city", "_city")
    places = F.array_distinct(F.array_compact(F.array(F.upper("city"), "suggestion")))
    texts = distinct.select(*asked, F.upper("lookup_key").alias("_text"), F.upper("street_number").alias("_number"), F.explode(places).alias("_place"))
    listed = premises.where("premise_id IS NOT NULL AND address IS NOT NULL").select(
        "premise_id", "address", F.upper("address").alias("_address"), F.upper("street_number").alias("_number"), F.upper("city").alias("_place")
    )
    near = most_similar(texts, listed, "_text", "_address", max_edits, within=("_number", "_place"), ties=("premise_id", "address"))
    best = near.groupBy(*[F.col(c).alias(f"_{c}_asked") for c in asked]).agg(F.min("best").alias("best"))
    same = same_key(*[(F.col(c), F.col(f"_{c}_asked")) for c in asked])
    return seeds.join(best, same).select("seed_id", "address_id", "lookup_key", "best.premise_id", "best.address", "best.edits")


def properties(seeds: DataFrame, premises: DataFrame) -> DataFrame:
    """(address_id, property_id, addresses, premises): addresses that reach a common premise, directly or
    through others, form one property, named after its lowest address id.

    Addresses without a premise in their city are left out."""
    found = checkpointed(lookup_premises(seeds, premises, CITY, extra=("address_id",)).select("address_id", "premise_id").distinct())
    lowest = found.groupBy(F.col("premise_id").alias("_premise")).agg(F.min("address_id").alias("_first"))
    links = found.join(lowest, same_key((F.col("premise_id"), F.col("_premise")))).select("address_id", "_first")
    member = connected_components(links.distinct()).toDF("address_id", "property_id")
    root = member.withColumnRenamed("address_id", "_address")
    reached = lowest.join(root, F.col("_first") == F.col("_address")).groupBy("property_id").agg(F.count("*").alias("premises"))
    counted = member.groupBy("property_id").agg(F.count("*").alias("addresses")).join(reached, "property_id")
    sizes = counted.withColumnRenamed("property_id", "_property")
    return member.join(sizes, same_key((F.col("property_id"), F.col("_property")))).select("address_id", "property_id", "addresses", "premises")
