import datetime as dt
import json
import os

import pytest

from outagelink.schemas import RESPONSES
from outagelink.sources.sinks import TableStore
from outagelink.sources.tables import read_table
from outagelink.streaming.jobs import stream_overdue_premises
from outagelink.streaming.overdue import OverduePremises
from outagelink.streaming.replies import reply_stream

DAY = dt.timedelta(hours=24)


def is_json(body):
    try:
        return body is not None and json.loads(body) is not ...
    except ValueError:
        return False


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_gaps_match_plain_python(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = read_table(spark, folder, "status_responses").collect()
    now, moments, want = max(r.fetched_at for r in rows), {}, []
    for r in rows:
        if is_json(r.body):
            moments.setdefault(r.lookup_key, set()).add(r.fetched_at)
    for premise, times in moments.items():
        times = sorted(times)
        for last, answer in zip(times, [*times[1:], None]):
            if (answer or now) - last > DAY:
                want.append((premise, last, last + DAY, answer))
    assert want and sorted(map(tuple, stream_overdue_premises(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_a_restart_loses_and_repeats_no_alert(spark, scratch_dir):
    at = lambda hour: dt.datetime(2026, 9, 1) + dt.timedelta(hours=hour)
    landing, store = os.path.join(scratch_dir, "landing"), TableStore(spark, os.path.join(scratch_dir, "store"))

    def arrive(part, *replies):  # made-up replies
        rows = [(premise, 1, at(hour), body) for premise, hour, body in replies]
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.parquet(f"{landing}/part{part}")
        overdue = OverduePremises(store)  # as after a restart
        overdue.run(reply_stream(spark, landing, "part*"))
        alerts = sorted((r.premise_id, r.last_reply_at) for r in overdue.alerts().collect())
        return alerts, sorted((r.premise_id, r.last_reply_at, r.answered_at) for r in overdue.gaps().collect())

    assert arrive(1, ("a", 0, "{}"), ("b", 1, "{}"), ("b", 25, None)) == ([("a", at(0))], [("a", at(0), None)])
    # b is late only now; a late reply splits the gap of a, whose alert was right when given
    alerts, gaps = arrive(2, ("a", 20, "{}"), ("c", 30, "busy"), ("a", 50, "{}"))
    assert alerts == [("a", at(0)), ("a", at(20)), ("b", at(1))]
    assert gaps == [("a", at(20), at(50)), ("b", at(1), None)]
    alerts, gaps = arrive(3, ("b", 60, "{}"), ("b", 60, "{}"))
    assert alerts == [("a", at(0)), ("a", at(20)), ("b", at(1))] and gaps == [("a", at(20), at(50)), ("b", at(1), at(60))]
