
from outagelink.operators.replies import (
    current_premises,
    current_status,
    latest_responses,
    parse_premises,
    parse_status,
    status_texts,
)

from helpers import premise_body, responses_df

# Status replies made up for the test: body -> (kind, stops, stored text)
STATUS_CASES = {
    "one": ('{"Items":[{"message":"a"}]}', "ok", True, "a"),
    "two": ('{"Items":[{"message":"a"},{"message":"b"}]}', "ok", True, "b"),
    "empty": ('{"Items":[]}', "empty", False, "No Update Available"),
    "denied": ('{"message":"Forbidden"}', "error", False, "Status Retrieval Error"),
    "good_bad": ('{"Items":[{"message":"a"},{"note":"x"}]}', "error", True, "Status Retrieval Error"),
    "bad_good": ('{"Items":[{"note":"x"},{"message":"a"}]}', "error", False, "Status Retrieval Error"),
    "not_json": ("<html>busy</html>", None, None, None),
    "object_items": ('{"Items":{}}', "error", False, "Status Retrieval Error"),
    "number": ('{"Items":[{"message":42}]}', "ok", True, "42"),
    "null_message": ('{"Items":[{"message":null}]}', "error", False, "Status Retrieval Error"),
    "nbsp": ('{"Items":[{"message":"P\\u00a0o\\\\u00a0x"}]}', "ok", True, "Po x"),
}


def test_status_cases(spark):
    rows = [(name, 1, body) for name, (body, _, _, _) in STATUS_CASES.items()]
    df = responses_df(spark, rows)
    parsed = {r["premise_id"]: r for r in current_status(df).collect()}
    texts = {r["premise_id"]: r["status_text"] for r in status_texts(current_status(df)).collect()}
    for name, (_, kind, stops, text) in STATUS_CASES.items():
        if kind is None:
            assert name not in parsed
            continue
        assert (parsed[name]["kind"], parsed[name]["stops"], texts[name]) == (kind, stops, text), name
        assert (parsed[name]["message"] is None) == (kind != "ok")


def test_single_pass_parse_equals_two_step(spark):
    rows = [(name, a, body) for a in (1, 2) for name, (body, *_rest) in STATUS_CASES.items()]
    df = responses_df(spark, rows)
    assert sorted(current_status(df).collect()) == sorted(parse_status(latest_responses(df, "status")).collect())


def test_latest_reply_by_attempt_not_arrival(spark):
    good_old = premise_body(("p1", "Alamo", "94507"))
    good_new = premise_body(("p2", "Alamo", "94507"))
    rows = [
        ("k", 3, good_new),  # highest attempt, listed first
        ("k", 1, good_old),
        ("k", 4, '{"message":"Forbidden"}'),  # newer but unusable
        ("k", 5, None),
        ("k", 3, good_new),  # exact repeat
        ("only_failed", 1, "<html>busy</html>"),
    ]
    df = responses_df(spark, rows)
    latest = latest_responses(df, "premise").collect()
    assert [(r["lookup_key"], r["attempt"]) for r in latest] == [("k", 3)]
    items = current_premises(df).collect()
    assert [(r["lookup_key"], r["pos"], r["premise_id"]) for r in items] == [("k", 0, "p2")]


def test_status_reply_any_json_counts(spark):
    rows = [("p", 1, '{"Items":[{"message":"a"}]}'), ("p", 2, '{"message":"Forbidden"}'), ("p", 3, "<html/>")]
    latest = latest_responses(responses_df(spark, rows), "status").collect()
    assert [(r["lookup_key"], r["attempt"]) for r in latest] == [("p", 2)]


def test_parse_premises_keeps_order_and_missing_fields(spark):
    body = ('{"body":{"Items":[{"pId":"1","city":"B"},{"pId":null,"city":"A","extra":1},'
            '{"address":"5 Elm","zip":"94501-1234"}]}}')
    df = responses_df(spark, [("k", 1, body), ("empty", 1, '{"body":{"Items":[]}}')])
    got = [(r["pos"], r["premise_id"], r["city"], r["address"], r["zip_code"])
           for r in parse_premises(latest_responses(df, "premise")).orderBy("pos").collect()]
    assert got == [(0, "1", "B", None, None), (1, None, "A", None, None), (2, None, None, "5 Elm", "94501-1234")]


def test_only_whole_json_bodies_are_replies(spark):
    from outagelink.functions.replies import is_json
    from outagelink.sources.fetch import status_answer
    from pyspark.sql import functions as F

    # Invented service answers, most of them broken on purpose.
    bodies = {"503 Service Unavailable": False, '{"Items":[]}<html>busy</html>': False, '{"Items":[]} x': False, "": False, "1,2": False,
              '1,"reply-end"': False, "NaN": False, '{"Items":[],"Items":[{"message":"m"}]}': True, "null": True, "[1]": True, ' {"a":1}\n': True, "503": True}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json(F.col("body"))).collect()} == bodies
    assert {b: status_answer(b) for b in bodies} == bodies
