"""Rounds of requests to a remote service until each request has a usable reply.

A service is any function from requests (lookup_key, url, attempt) to replies
(lookup_key, attempt, fetched_at, body).  ``live_service`` calls out through the
distributed fetch job, and ``stored_service`` repeats what an earlier capture
recorded, in the order in which the replies came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.replies import usable_reply
from ..operators.skew import same_key
from .fetch import fetch_responses
from .sinks import TableStore, checkpointed

Service = Callable[[DataFrame], DataFrame]


def live_service(fetch: Callable[[str], str | None], parallelism: int = 15, with_attempt: bool = False) -> Service:
    """Calls ``fetch`` once for every request, with at most ``parallelism`` calls at a time."""

    def answer(requests: DataFrame) -> DataFrame:
        numbered = requests.withColumnRenamed("attempt", "first_attempt")
        return fetch_responses(numbered, fetch, parallelism=parallelism, max_tries=1, with_attempt=with_attempt)

    return answer


def stored_service(responses: DataFrame) -> Service:
    """Answers the n-th request for a key with the body of its n-th lowest stored attempt.

    Copies of a reply count once.  A request beyond the last attempt gets no row."""
    one_each = responses.groupBy("lookup_key", "attempt").agg(F.first(F.struct("fetched_at", "body")).alias("_r"))
    in_order = Window.partitionBy("lookup_key").orderBy("attempt")
    numbered = checkpointed(one_each.select("lookup_key", F.row_number().over(in_order).alias("attempt"), "_r.*"))

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.select(F.col("lookup_key").alias("_key"), F.col("attempt").alias("_attempt"))
        found = numbered.join(asked, same_key((numbered["lookup_key"], asked["_key"]), (numbered["attempt"], asked["_attempt"])))
        return found.select("lookup_key", "attempt", "fetched_at", "body")

    return answer


def collect_replies(
    store: TableStore, table: str, requests: DataFrame, service: Service, kind: str, max_rounds: int | None = None
) -> DataFrame:
    """Replace ``table`` with the replies to ``requests`` (lookup_key, url), every attempt included.

    Each round sends the requests whose last reply was unusable for this ``kind`` of
    service ('premise' or 'status').  The rounds end when none is left, when the service
    has stopped answering those left, or after ``max_rounds``."""
    number, open_requests = 1, requests
    while True:
        replies = service(open_requests.withColumn("attempt", F.lit(number)))
        stored = store.overwrite(replies, table) if number == 1 else store.append(replies, table)
        failed = stored.where((F.col("attempt") == number) & ~usable_reply(kind)).select("lookup_key")
        if number == max_rounds or failed.isEmpty():
            return stored
        number, open_requests = number + 1, requests.join(failed, "lookup_key", "left_semi")
