"""Alerts for premises that have had no status reply for too long, while replies stream in.

Every micro-batch adds the moments of its replies, a few bytes each, and then the alerts
that these bring about or that the passing of time does.  Time is the newest arrival of
any reply, so a premise is reported as soon as others show that it is late.  Both are
written to folders named after the batch, and a batch that is replayed after a stop
rewrites them: no alert is lost or given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.replies import is_json
from ..schemas import ntz
from ..sources.sinks import TableStore

MOMENTS = "premise_id string, replied_at timestamp_ntz"
ALERTS = "premise_id string, last_reply_at timestamp_ntz, overdue_at timestamp_ntz"


class OverduePremises:
    """Follows a stream of status replies; a premise is overdue ``max_gap_hours`` after its last JSON reply."""

    def __init__(self, store: TableStore, name: str = "overdue_premises", max_gap_hours: int = 24):
        self.spark = store.spark
        self.folder = f"{store.root}/{name}"
        self.max_gap = F.expr(f"INTERVAL {int(max_gap_hours)} HOURS")

    def _read(self, kind: str, schema: str, before: int | None = None) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, batch long").option("basePath", f"{self.folder}/{kind}").parquet(f"{self.folder}/{kind}")
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")

    def _write_batch(self, replies: DataFrame, batch_id: int) -> None:
        # the row without a premise carries the time up to which replies have come
        answered = replies.where(F.col("lookup_key").isNotNull() & is_json("body")).select("lookup_key", "fetched_at").distinct()
        moments = answered.union(replies.select(F.lit(None).cast("string"), F.max("fetched_at"))).toDF("premise_id", "replied_at")
        moments.write.mode("overwrite").parquet(f"{self.folder}/moments/batch={batch_id}")
        late = self.gaps().select("premise_id", "last_reply_at", "overdue_at")
        if batch_id:
            late = late.join(self._read("alerts", ALERTS, before=batch_id), ["premise_id", "last_reply_at"], "left_anti")
        late.write.mode("overwrite").parquet(f"{self.folder}/alerts/batch={batch_id}")

    def run(self, replies: DataFrame) -> None:
        """Process all replies available now, from where the last run stopped."""
        writer = replies.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", f"{self.folder}/checkpoint")
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """Every alert given, once: (premise_id, last_reply_at, overdue_at).  Late replies don't take alerts back."""
        return self._read("alerts", ALERTS)

    def gaps(self) -> DataFrame:
        """Each time a premise was overdue, as all replies so far tell it.

        (premise_id, last_reply_at, overdue_at, answered_at); ``answered_at`` is null while the gap
        lasts.  A reply that came late counts as if it had come in time."""
        moments = self._read("moments", MOMENTS)
        newest = moments.where("premise_id IS NULL").agg(F.max("replied_at")).first()[0]
        now = ntz(newest) if newest else F.lit(None).cast("timestamp_ntz")
        following = F.lead("replied_at").over(Window.partitionBy("premise_id").orderBy("replied_at"))
        replied = moments.where("premise_id IS NOT NULL").distinct().withColumn("answered_at", following)
        timed = replied.withColumn("overdue_at", F.col("replied_at") + self.max_gap)
        late = timed.where(F.coalesce("answered_at", now) > F.col("overdue_at"))
        return late.select("premise_id", F.col("replied_at").alias("last_reply_at"), "overdue_at", "answered_at")
