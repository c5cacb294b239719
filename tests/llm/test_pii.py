import random
import re

from outagelink.llm.pii import as_text, count_kinds, find_personal_data, redact
from pyspark.sql import functions as F

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_sum(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else 0,
                "card": 13 <= len(digits) <= 19 and check_sum(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


# Invented numbers and addresses; none belongs to anyone.
PARTS = ["a.b@c.de", "x@y", "@", "+1 (017) 555-7713", "97.51.17.173", "300.1.1.1", "1.2.3.4.5", "9807915762804490", "4111 1111 1111 1111",
         "4111-1111-1111-1112", " ", " ", "é", "日", "\x01", "\x02", ".", "-", "_q", "12", "+", "(", "word", "\n", "0042.1.001.9", "😀"]


def test_strict_spans_match_plain_regular_expressions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(600)]
    texts += [None, "", "1" * 60_000, "a" * 60_000 + "@", "1 " * 30_000, "a.b@c.de " * 2000, "+1" + "(" * 50_000, "1." * 30_000]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = find_personal_data(df)
    got = {r[0]: r for r in found.select("doc_id", as_text(F.filter("spans", lambda s: s["strict"])),
                                         *[c.alias(n) for n, c in count_kinds(F.col("spans")).items()]).collect()}
    for i, t in enumerate(texts):
        assert got[i][1] == plain_spans(t), repr(t)[:300]
        assert got[i]["n_email"] == plain_spans(t).count("email")


def test_validators_and_nearby_words(spark):
    rows = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB83 WEST 1234 5698 7654 32 now", "call 555-123-4567 today", "item 555-123-4567 today",
            "phone +1 555 123 4567"]
    got = [r[0] for r in find_personal_data(spark.createDataFrame([(t,) for t in rows], "text string")).select(as_text(F.col("spans"))).collect()]
    assert got == ["iban:7:34", "", "phone:5:17", "", "phone:6:21"]


def test_nearby_word_counts_for_all_numbers_after_it(spark):
    # Invented numbers.
    rows = ["Call 555-123-4567 or 555-987-6543", "call 555-123-4567" + " " * 40 + "555-987-6543"]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    assert [r[0] for r in redact(df).collect()] == ["Call <phone> or <phone>", "call <phone>" + " " * 40 + "555-987-6543"]


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "é a.b@c.de, 97.51.17.173!", "k"), (2, None, None), (3, "clean", "k"), (4, "+1 (017) 555-7713", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert [tuple(r) for r in redact(df).collect()] == [(1, "é <email>, <ip>!", "k"), (2, None, None), (3, "clean", "k"), (4, "<phone>", "k")]
    assert redact(df.limit(0)).count() == 0


def test_many_spans_in_one_text(spark):
    # An invented address, between letters of more than one byte.
    texts = ["é a.b@c.de 日 97.51.17.173 😀 " * n for n in (1, 60, 64, 129, 20_000)]
    df = spark.createDataFrame([(t, 1) for t in texts + texts[:1]], "text string, personal_data int")
    assert [r.text for r in redact(df).collect()] == [t.replace("a.b@c.de", "<email>").replace("97.51.17.173", "<ip>") for t in texts + texts[:1]]


def test_of_overlapping_spans_the_first_is_replaced(spark):
    # Invented: the address begins before the number in it.
    df = spark.createDataFrame([("to x1.2.3.4@a.de, end",)], "text string")
    assert redact(df).first().text == "to <email>, end"
