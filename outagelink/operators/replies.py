"""Reply tables: newest usable reply per key, and their parsed contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.replies import (
    is_json,
    parsed,
    premise_item_struct,
    premise_items,
    premise_items_of,
    status_text,
    with_status_outcome,
)
from ..schemas import EMPTY_TEXT, ERROR_TEXT

PREMISE = "premise"
STATUS = "status"


def usable_reply(service: str):
    """A premise reply is usable when body.Items is an array; a status reply when it is JSON."""
    if service == PREMISE:
        return premise_items("body").isNotNull()
    if service == STATUS:
        return is_json("body")
    raise ValueError(f"unknown service {service!r}")


def latest_responses(responses: DataFrame, service: str) -> DataFrame:
    """One row per key with a usable reply: the one with the highest attempt.

    Arrival order and ``fetched_at`` play no part.  Rows equal in (key, attempt)
    are copies, so any of them is the answer; the aggregation is partial, so a
    key retried many times is reduced before the shuffle."""
    best = F.max_by(F.struct("attempt", "fetched_at", "body"), "attempt")
    return (
        responses.where(F.col("lookup_key").isNotNull() & usable_reply(service))
        .groupBy("lookup_key")
        .agg(best.alias("_r"))
        .select("lookup_key", "_r.attempt", "_r.fetched_at", "_r.body")
    )


def parse_premises(latest_premise: DataFrame) -> DataFrame:
    """One row per listed premise of each key's reply, ``pos`` 0-based in reply order."""
    exploded = latest_premise.select(
        "lookup_key", F.posexplode(premise_items("body")).alias("pos", "_item")
    )
    return exploded.select(
        "lookup_key",
        F.col("pos").cast("int").alias("pos"),
        premise_item_struct(F.col("_item")).alias("_p"),
    ).select("lookup_key", "pos", "_p.*")


def parse_status(latest_status: DataFrame) -> DataFrame:
    """premise_id, kind, message (cleaned, only when ok) and stops of each premise's reply."""
    docs = latest_status.select(F.col("lookup_key").alias("premise_id"), parsed("body").alias("_doc"))
    return with_status_outcome(docs, "_doc").select("premise_id", "_s.kind", "_s.message", "_s.stops")


def status_texts(
    parsed: DataFrame, empty_text: str = EMPTY_TEXT, error_text: str = ERROR_TEXT
) -> DataFrame:
    """premise_id and the text stored on accounts for its parsed status."""
    return parsed.select(
        "premise_id", status_text("kind", "message", empty_text, error_text).alias("status_text")
    )


def _newest_usable(df: DataFrame, value: str) -> DataFrame:
    """Per key, the non-NULL ``value`` with the highest attempt.  Rows whose value
    is NULL get no ordering, which ``max_by`` skips, so the parse that produced
    the value is not repeated in a filter pushed below it."""
    order = F.when(F.col(value).isNotNull(), F.col("attempt"))
    return (
        df.groupBy("lookup_key")
        .agg(F.max_by(value, order).alias(value))
        .where(F.col(value).isNotNull())
    )


def current_status(status_responses: DataFrame) -> DataFrame:
    """Parsed status of every premise with a JSON reply.

    Equal to ``parse_status(latest_responses(..., 'status'))``, but each body
    is parsed once: the newest parsed document per key is kept, not the text."""
    docs = status_responses.where(F.col("lookup_key").isNotNull()).select(
        "lookup_key", "attempt", parsed("body").alias("_doc")
    )
    latest = _newest_usable(docs, "_doc")
    named = latest.select(F.col("lookup_key").alias("premise_id"), "_doc")
    return with_status_outcome(named, "_doc").select("premise_id", "_s.kind", "_s.message", "_s.stops")


def current_premises(premise_responses: DataFrame) -> DataFrame:
    """Listed premises of every key's newest usable search reply.

    Equal to ``parse_premises(latest_responses(..., 'premise'))``, but each body
    is parsed once: the newest item array per key is kept, not the text."""
    items = premise_responses.where(F.col("lookup_key").isNotNull()).select(
        "lookup_key", "attempt", premise_items_of(parsed("body")).alias("_items")
    )
    latest = _newest_usable(items, "_items")
    exploded = latest.select("lookup_key", F.posexplode("_items").alias("pos", "_item"))
    return exploded.select(
        "lookup_key",
        F.col("pos").cast("int").alias("pos"),
        premise_item_struct(F.col("_item")).alias("_p"),
    ).select("lookup_key", "pos", "_p.*")


def attempts_per_key(responses: DataFrame) -> DataFrame:
    """lookup_key and tries, the number of distinct attempts stored for it."""
    return responses.groupBy("lookup_key").agg(F.count_distinct("attempt").alias("tries"))
