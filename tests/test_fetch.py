import json
import sys

from pyspark import cloudpickle

from outagelink.sources.fetch import fetch_responses, fetch_until_answered, lookup_requests, premise_answer
from outagelink.sources.sinks import TableStore


# The made-up service below is sent to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Flaky:
    """Made-up service for the test: fails the first two tries of every third URL."""

    def __call__(self, url, attempt):
        if hash_url(url) % 3 == 0 and attempt < 3:
            raise ConnectionError("reset")
        return json.dumps({"body": {"Items": [{"pId": url[-4:], "city": "Alamo"}]}})


def hash_url(url):
    return sum(url.encode())


def test_lookup_requests_distinct_and_encoded(spark):
    df = spark.createDataFrame([("12 Oak St",), ("12 Oak St",), (None,), ("5 O'Neil #2",)], "k string")
    got = sorted((r["lookup_key"], r["url"]) for r in lookup_requests(df, "k", "https://s.example/q=").collect())
    assert got == [("12 Oak St", "https://s.example/q=12+Oak+St"), ("5 O'Neil #2", "https://s.example/q=5+O%27Neil+%232")]


def test_fetch_records_every_attempt(spark):
    keys = spark.createDataFrame([(f"{i} Oak",) for i in range(30)], "k string")
    requests = lookup_requests(keys, "k", "https://s.example/q=")
    rows = fetch_responses(requests, Flaky(), premise_answer, parallelism=4, max_tries=3, with_attempt=True).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["lookup_key"], []).append((r["attempt"], r["body"] is not None))
    assert len(by_key) == 30
    for attempts in by_key.values():
        assert [a for a, _ in sorted(attempts)] == list(range(1, len(attempts) + 1))
        assert sorted(attempts)[-1][1]


def test_rounds_converge(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    keys = spark.createDataFrame([(f"{i} Elm",) for i in range(40)], "k string")
    requests = lookup_requests(keys, "k", "https://s.example/q=")
    out = fetch_until_answered(store, "replies", requests, Flaky(), "premise", max_rounds=5,
                               parallelism=4, max_tries=1, with_attempt=True)
    answered = {r["lookup_key"] for r in out.collect() if premise_answer(r["body"])}
    assert answered == {f"{i} Elm" for i in range(40)}
    assert out.groupBy("lookup_key", "attempt").count().where("count > 1").count() == 0


class Counted(Flaky):
    """The made-up service, which also counts its calls."""

    def __init__(self, calls):
        self.calls = calls

    def __call__(self, url, attempt):
        self.calls.add(1)
        return super().__call__(url, attempt)


def test_rounds_build_the_requests_once_and_call_once_a_try(spark, scratch_dir):
    built, calls = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    keys = spark.createDataFrame([(f"{i} Ash",) for i in range(40)], "k string")
    requests = lookup_requests(keys, "k", "https://s.example/q=").mapInArrow(count, "lookup_key string, url string")
    out = fetch_until_answered(TableStore(spark, scratch_dir), "replies", requests, Counted(calls), "premise", max_rounds=5,
                               parallelism=4, max_tries=1, with_attempt=True)
    assert built.value == 40
    assert calls.value == out.count() > 40
    assert out.agg({"attempt": "max"}).first()[0] == 3
