from outagelink.operators.accounts import dedupe_accounts
from outagelink.plans.refresh import refresh_accounts

from helpers import RUN_TS, accounts_df, responses_df

# Made-up accounts (id, city, premise), all with status 'old'; every premise now answers 'new'.
ACCOUNTS = [(1, "A", "p1", "old"), (2, "B", "p1", "old"), (3, "B", "p2", "old"), (4, "", "p3", "old")]
NEW = [(p, 1, '{"Items":[{"message":"new"}]}') for p in ("p1", "p2", "p3")]


def _run(spark, **kw):
    dedupe = kw.pop("dedupe", False)
    out = refresh_accounts(accounts_df(spark, ACCOUNTS), responses_df(spark, NEW), RUN_TS, **kw)
    if dedupe:
        out = dedupe_accounts(out)
    return {r["account_id"]: r["status"] for r in out.collect()}


def test_all_cities_reset(spark):
    assert _run(spark) == {1: "new", 2: "new", 3: "new", 4: None}


def test_city_focus_reset(spark):
    assert _run(spark, cities=["A"]) == {1: "new", 2: "new", 3: None, 4: None}


def test_city_focus_without_reset(spark):
    assert _run(spark, cities=["A"], reset=False) == {1: "new", 2: "new", 3: "old", 4: "old"}


def test_city_focus_without_reset_deduplicated(spark):
    assert _run(spark, cities=["a "], reset=False, dedupe=True) == {1: "new", 3: "old", 4: "old"}


def test_focus_table_and_missing_reply(spark):
    focus = spark.createDataFrame([("b",), ("B ",), ("Nowhere",)], "city string")
    replies = responses_df(spark, [("p1", 1, "<html/>")])
    out = refresh_accounts(accounts_df(spark, ACCOUNTS), replies, RUN_TS, cities=focus)
    got = {r["account_id"]: (r["status"], r["changed_at"]) for r in out.collect()}
    assert got[1] == ("Status Retrieval Error", RUN_TS)
    assert got[3] == ("Status Retrieval Error", RUN_TS)
    assert got[4] == (None, RUN_TS)


def test_dedupe_is_idempotent_and_keeps_lowest_id(spark):
    rows = ACCOUNTS + [(5, "C", None, "x"), (6, "C", None, "y"), (0, "C", "p2", "z")]
    once = dedupe_accounts(accounts_df(spark, rows))
    twice = dedupe_accounts(once)
    assert sorted(r["account_id"] for r in once.collect()) == [0, 1, 4, 5]
    assert sorted(once.collect()) == sorted(twice.collect())
