import os

from outagelink.operators.replies import latest_responses
from outagelink.sources.sinks import TableStore
from outagelink.streaming.replies import LatestReplies, reply_stream

from helpers import responses_df


def test_stream_restart_keeps_highest_attempt(spark, scratch_dir):
    # Made-up status replies, arriving in two files.
    landing = os.path.join(scratch_dir, "landing")
    batch1 = [("p1", 2, '{"Items":[{"message":"b"}]}'), ("p2", 1, '{"Items":[]}'), ("p3", 1, "<html/>")]
    batch2 = [("p1", 1, '{"Items":[{"message":"late"}]}'), ("p1", 2, '{"Items":[{"message":"b"}]}'),
              ("p2", 3, '{"Items":[{"message":"c"}]}'), ("p3", 2, '{"Items":[]}')]
    responses_df(spark, batch1).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    stream = LatestReplies(store, "status_latest", "status")
    stream.run(reply_stream(spark, landing, "part*"))
    first = {r["lookup_key"]: r["attempt"] for r in stream.current().collect()}
    assert first == {"p1": 2, "p2": 1}
    stream.compact()
    # New replies arrive (late and repeated rows included); the query resumes from its checkpoint.
    responses_df(spark, batch2).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    again = LatestReplies(store, "status_latest", "status")
    again.run(reply_stream(spark, landing, "part*"))
    final = sorted((r["lookup_key"], r["attempt"], r["body"]) for r in again.current().collect())
    expected = sorted((r["lookup_key"], r["attempt"], r["body"])
                      for r in latest_responses(responses_df(spark, batch1 + batch2), "status").collect())
    assert final == expected
