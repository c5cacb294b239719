"""Newest usable reply per key, maintained from a stream of captured replies.

Replies arrive as Parquet files in a landing folder, in any order, with late
rows and exact repeats.  A streaming aggregation keeps, per key, the reply with
the highest attempt seen so far (the state store holds one row per key), so a
late lower attempt never replaces a newer one and a repeat changes nothing.

Each micro-batch's changed keys are written with ``foreachBatch`` to a folder
named after the batch id; a batch that is replayed after a failure rewrites
the same folder, so nothing is lost or doubled.  The checkpoint folder holds
the source offsets and the state, so a stopped query restarts where it left
off.  ``current()`` reads the batch folders back and keeps the highest attempt
per key: that is the state after the last committed batch.  ``compact()`` folds
all batches written so far into one base version, so later reads take the base
plus the newer batches instead of every batch ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.replies import latest_responses, usable_reply
from ..schemas import RESPONSES
from ..sources.sinks import TableStore


def exact_file_glob(name: str) -> str:
    """A glob matching exactly the file ``name``.  The file source takes a
    folder or a glob, so a single stored table is read through a one-file glob."""
    return f"{name[:-1]}[{name[-1]}]"


def reply_stream(spark: SparkSession, landing: str, pattern: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Replies as a stream of Parquet files matching ``pattern`` in ``landing``."""
    reader = spark.readStream.schema(RESPONSES).option("basePath", landing)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing.rstrip('/')}/{pattern}")


class LatestReplies:
    """The newest usable reply per key of one service ('premise' or 'status')."""

    def __init__(self, store: TableStore, name: str, service: str):
        self.store = store
        self.spark = store.spark
        self.name = name
        self.service = service
        self.updates = f"{store.root}/{name}/updates"
        self.base = f"{store.root}/{name}/base"
        self.checkpoint = f"{store.root}/{name}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.updates}/batch={batch_id:012d}")

    def start(self, replies: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the query over a reply stream; with ``available_now`` it stops
        once every file present at the start has been processed."""
        best = F.max_by(F.struct("attempt", "fetched_at", "body"), "attempt")
        latest = (
            replies.where(F.col("lookup_key").isNotNull() & usable_reply(self.service))
            .groupBy("lookup_key")
            .agg(best.alias("_r"))
            .select("lookup_key", "_r.attempt", "_r.fetched_at", "_r.body")
        )
        writer = (
            latest.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_batch)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.queryName(f"{self.name}_{self.service}").start()

    def run(self, replies: DataFrame) -> None:
        """Process everything available now and wait for it."""
        q = self.start(replies, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {self.name} failed: {q.exception()}")

    def _committed(self, folder: str, prefix: str) -> list[int]:
        fs, p = self.store._path(folder)
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        found = []
        for st in fs.listStatus(p):
            label = st.getPath().getName()
            if label.startswith(prefix) and label[len(prefix):].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    found.append(int(label[len(prefix):]))
        return sorted(found)

    def current(self) -> DataFrame:
        """lookup_key, attempt, fetched_at, body: the newest usable reply per key."""
        bases = self._committed(self.base, "upto=")
        upto = bases[-1] if bases else -1
        batches = [b for b in self._committed(self.updates, "batch=") if b > upto]
        parts = [f"{self.updates}/batch={b:012d}" for b in batches]
        if bases:
            parts.append(f"{self.base}/upto={upto:012d}")
        if not parts:
            return self.spark.createDataFrame([], RESPONSES)
        written = self.spark.read.schema(RESPONSES).parquet(*parts)
        return latest_responses(written, self.service)

    def compact(self) -> None:
        """Write the current state as a base version covering every batch so far."""
        batches = self._committed(self.updates, "batch=")
        bases = self._committed(self.base, "upto=")
        if not batches or (bases and bases[-1] >= batches[-1]):
            return
        self.current().write.mode("errorifexists").parquet(f"{self.base}/upto={batches[-1]:012d}")
