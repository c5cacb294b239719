"""Stream-fed runs: replies are read as streams from the tables folder, and the
result is stated once every reply has been read.

Each run uses its own table store, so its checkpoints and update folders start
empty; running the same ``LatestReplies`` again over its checkpoint resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.replies import parsed, status_text, with_status_outcome
from ..jobs import stored_accounts
from ..operators.accounts import update_account_status
from ..operators.seeds import build_seeds
from ..plans.discovery import discover_accounts
from ..session import run_timestamp
from ..sources.sinks import TableStore
from ..sources.tables import read_table
from .overdue import OverduePremises
from .replies import LatestReplies, exact_file_glob, reply_stream


def _latest(store: TableStore, spark: SparkSession, tables_dir: str, table: str, service: str) -> DataFrame:
    stream = LatestReplies(store, f"{table}_latest", service)
    stream.run(reply_stream(spark, tables_dir, exact_file_glob(f"{table}.parquet")))
    return stream.current()


def stream_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each premise's current parsed status, kept from a stream of status replies."""
    store = TableStore.for_session(spark, "stream_latest_status")
    latest = _latest(store, spark, tables_dir, "status_responses", "status")
    docs = latest.select(
        F.col("lookup_key").alias("premise_id"), "attempt", "fetched_at", parsed("body").alias("_doc")
    )
    outcome = with_status_outcome(docs, "_doc")
    return outcome.select(
        "premise_id", "attempt", "fetched_at", "_s.kind", "_s.message",
        status_text("_s.kind", "_s.message").alias("status_text"),
    )


def stream_account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached accounts with the status of their premise's newest streamed reply,
    stamped with that reply's fetch time; written as a new snapshot."""
    store = TableStore.for_session(spark, "stream_account_status")
    latest = _latest(store, spark, tables_dir, "status_responses", "status")
    docs = latest.select(
        F.col("lookup_key").alias("premise_id"),
        F.col("fetched_at").alias("changed_at"),
        parsed("body").alias("_doc"),
    )
    updates = with_status_outcome(docs, "_doc").select("premise_id", status_text("_s.kind", "_s.message").alias("status"), "changed_at")
    accounts = stored_accounts(store, tables_dir)
    return store.overwrite(update_account_status(accounts, updates), "accounts")


def stream_discover_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery over the current replies kept from both reply streams."""
    run_ts = run_timestamp(spark)
    store = TableStore.for_session(spark, "stream_discover_accounts")
    premises = _latest(store, spark, tables_dir, "premise_responses", "premise")
    statuses = _latest(store, spark, tables_dir, "status_responses", "status")
    seeds = store.overwrite(build_seeds(read_table(spark, tables_dir, "addresses"), run_ts), "seeds")
    return store.overwrite(discover_accounts(seeds, premises, statuses, run_ts), "accounts")


def stream_overdue_premises(spark: SparkSession, tables_dir: str, max_gap_hours: int = 24) -> DataFrame:
    """Each time a premise had no status reply for more than a day, found while replies stream in."""
    overdue = OverduePremises(TableStore.for_session(spark, "stream_overdue_premises"), max_gap_hours=max_gap_hours)
    overdue.run(reply_stream(spark, tables_dir, exact_file_glob("status_responses.parquet")))
    return overdue.gaps()
