"""Requests to the premise and status services, and the distributed fetch job.

This is the only code that calls out of Spark.  The caller supplies
``fetch(url) -> str | None`` (or ``fetch(url, attempt)`` with
``with_attempt=True``, for clients that vary headers or back-off by try); the
job spreads the requests over ``parallelism``
tasks (so at most that many calls run at once), retries a request that raised
or returned an unacceptable body up to ``max_tries`` times, and records every
attempt -- including failed ones, whose body is NULL when no reply came.  The
result is written once to a reply table and read back, because task retries
and repeated actions would otherwise call the service again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import form_encode
from ..operators.replies import attempts_per_key, usable_reply
from ..schemas import RESPONSES
from ..session import ship_package
from .sinks import TableStore, checkpointed


def lookup_requests(df: DataFrame, key_col: str, base_url: str) -> DataFrame:
    """One request per distinct non-NULL key: lookup_key and the encoded url."""
    keys = df.select(F.col(key_col).alias("lookup_key")).where(F.col("lookup_key").isNotNull()).distinct()
    return keys.select("lookup_key", F.concat(F.lit(base_url), form_encode("lookup_key")).alias("url"))


def _no_json(word: str):
    raise ValueError(f"{word} is not JSON")


def premise_answer(body: str | None) -> bool:
    """A premise reply answers the request when body.Items is a JSON array."""
    if body is None:
        return False
    try:
        doc = json.loads(body, parse_constant=_no_json)
    except ValueError:
        return False
    inner = doc.get("body") if isinstance(doc, dict) else None
    return isinstance(inner, dict) and isinstance(inner.get("Items"), list)


def status_answer(body: str | None) -> bool:
    """A status reply answers the request when it is JSON."""
    if body is None:
        return False
    try:
        json.loads(body, parse_constant=_no_json)
    except ValueError:
        return False
    return True


def _fetch_partition(
    fetch: Callable[[str], str | None],
    accept: Callable[[str | None], bool],
    max_tries: int,
    wait_s: float,
    with_attempt: bool,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, attempts, stamps, bodies = [], [], [], []
            for key, url, first in zip(batch["lookup_key"], batch["url"], batch["first_attempt"]):
                for i in range(max_tries):
                    try:
                        body = fetch(url, int(first) + i) if with_attempt else fetch(url)
                    except Exception:
                        body = None
                    keys.append(key)
                    attempts.append(int(first) + i)
                    stamps.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                    bodies.append(body)
                    if accept(body):
                        break
                    if wait_s and i + 1 < max_tries:
                        time.sleep(wait_s)
            yield pd.DataFrame(
                {
                    "lookup_key": pd.Series(keys, dtype="object"),
                    "attempt": pd.Series(attempts, dtype="int32"),
                    "fetched_at": pd.Series(pd.to_datetime(stamps), dtype="datetime64[us]"),
                    "body": pd.Series(bodies, dtype="object"),
                }
            )

    return run


def fetch_responses(
    requests: DataFrame,
    fetch: Callable[[str], str | None],
    accept: Callable[[str | None], bool] = status_answer,
    attempt: int = 1,
    parallelism: int = 15,
    max_tries: int = 3,
    wait_s: float = 0.0,
    with_attempt: bool = False,
) -> DataFrame:
    """Every attempt's reply for each request (lookup_key, attempt, fetched_at, body).

    ``requests`` has lookup_key and url, and optionally ``first_attempt`` (the
    attempt number of its first try, else ``attempt``).  The plan is lazy; see
    :func:`fetch_into` to run it once and store the result."""
    ship_package(requests.sparkSession)
    if "first_attempt" not in requests.columns:
        requests = requests.withColumn("first_attempt", F.lit(attempt))
    spread = requests.select("lookup_key", "url", F.col("first_attempt").cast("int")).repartition(parallelism)
    return spread.mapInPandas(_fetch_partition(fetch, accept, max_tries, wait_s, with_attempt), RESPONSES)


def fetch_into(
    store: TableStore,
    table: str,
    requests: DataFrame,
    fetch: Callable[[str], str | None],
    accept: Callable[[str | None], bool] = status_answer,
    **kw,
) -> DataFrame:
    """Fetch and append the replies to ``table`` of ``store``; returns the whole table."""
    return store.append(fetch_responses(requests, fetch, accept, **kw), table)


def unanswered(requests: DataFrame, responses: DataFrame, service: str) -> DataFrame:
    """Requests without a usable reply, with ``tries`` (distinct attempts stored)
    and ``first_attempt`` (the number the next try should carry)."""
    answered = responses.where(usable_reply(service)).select("lookup_key").distinct()
    stats = responses.groupBy("lookup_key").agg(F.max("attempt").alias("_last")).join(
        attempts_per_key(responses), "lookup_key"
    )
    open_requests = requests.join(answered, "lookup_key", "left_anti").join(stats, "lookup_key", "left")
    return open_requests.select(
        "lookup_key",
        "url",
        F.coalesce(F.col("tries"), F.lit(0)).cast("bigint").alias("tries"),
        (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("int").alias("first_attempt"),
    )


def fetch_until_answered(
    store: TableStore,
    table: str,
    requests: DataFrame,
    fetch: Callable[[str], str | None],
    service: str,
    max_rounds: int = 5,
    **kw,
) -> DataFrame:
    """Repeat fetch rounds over the still-unanswered requests until none is left
    or ``max_rounds`` rounds ran.  Returns the reply table.

    The requests and the stored replies are compared once.  Each further round
    follows from the open requests and the replies of the round before alone."""
    accept = premise_answer if service == "premise" else status_answer
    stored = store.read(table) if store.exists(table) else store.spark.createDataFrame([], RESPONSES)
    todo = checkpointed(unanswered(requests, stored, service).drop("tries"))
    for number in range(max_rounds):
        if todo.isEmpty():
            break
        replies = checkpointed(fetch_responses(todo, fetch, accept, **kw))
        store.append(replies, table)
        if number + 1 < max_rounds:
            todo = checkpointed(_still_open(todo, replies, service))
    return store.read(table)


def _still_open(asked: DataFrame, replies: DataFrame, service: str) -> DataFrame:
    """The requests of ``asked`` that ``replies`` leave without a usable reply, numbered on from their last try."""
    seen = replies.groupBy("lookup_key").agg(F.max("attempt").alias("_last"), F.max(usable_reply(service)).alias("_answered"))
    left = asked.join(seen, "lookup_key", "left").where(~F.coalesce("_answered", F.lit(False)))
    return left.select("lookup_key", "url", F.coalesce(F.col("_last") + 1, "first_attempt").cast("int").alias("first_attempt"))
