"""How many different premises had a message in any period, from stored daily summaries.

A summary is a mergeable sketch of the premises told in one city on one day.  A premise
told on several days counts once when their sketches are merged, which plain counts
can't do, and a new day adds its own summaries without touching earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import city_key
from ..functions.replies import parsed, with_status_outcome
from ..operators.skew import same_key
from ..sources.sinks import TableStore

SUMMARIES = "told_premises"
SKETCH_BITS = 14  # 2**14 places a sketch: a standard error of 0.8 %


def summarize_new_days(store: TableStore, accounts: DataFrame, status_responses: DataFrame) -> DataFrame:
    """Add the summaries of days after the last one stored; returns all summaries (city, day, told).

    Every city of ``accounts`` gets a row for every day with a JSON status reply, with a null
    sketch if none of its premises had a message.  Replies of stored days aren't read again, so
    a day should be summarized when its replies are complete."""
    if store.exists(SUMMARIES):
        last = store.read(SUMMARIES).agg(F.max("day")).first()[0]
        if last:
            following = F.date_add(F.lit(last), 1).cast("timestamp_ntz")
            status_responses = status_responses.where(F.col("fetched_at") >= following)
    replies = status_responses.select("lookup_key", F.to_date("fetched_at").alias("day"), parsed("body").alias("_doc"))
    polls = with_status_outcome(replies.where(F.col("_doc").isNotNull()), "_doc").select("lookup_key", "day", F.col("_s.kind").alias("kind"))
    days = sorted(r[0] for r in polls.select("day").distinct().collect())  # one value for each new day
    told = polls.where("kind = 'ok'").select("lookup_key", "day").distinct()

    cached = accounts.select(city_key("city").alias("city"), "premise_id").where("city != ''").distinct()
    reached = cached.join(told, same_key((F.col("premise_id"), F.col("lookup_key")))).groupBy(F.col("city").alias("_city"), F.col("day").alias("_day"))
    sketches = reached.agg(F.hll_sketch_agg("premise_id", SKETCH_BITS).alias("told"))
    grid = cached.select("city").distinct().withColumn("day", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
    new = grid.join(sketches, (F.col("city") == F.col("_city")) & (F.col("day") == F.col("_day")), "left").select("city", "day", "told")
    return store.append(new, SUMMARIES)


def told_by_period(summaries: DataFrame) -> DataFrame:
    """(city, from_day, to_day, premises) for all periods between summarized days, estimated from the summaries alone."""
    first = summaries.select(F.col("city").alias("_city"), F.col("day").alias("from_day"))
    periods = first.join(summaries, (F.col("_city") == F.col("city")) & (F.col("day") >= F.col("from_day")))
    so_far = Window.partitionBy("city", "from_day").orderBy("day")
    merged = periods.withColumn("_all", F.hll_union_agg("told").over(so_far))
    return merged.select("city", "from_day", F.col("day").alias("to_day"), F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("double").alias("premises"))
