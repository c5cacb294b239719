import hashlib
import random

from outagelink.llm.periodic_runs import collapse, find_runs, periodic_runs, repetition_report


def plain_runs(words, repeats, least):
    """Every period and start tried one by one."""
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 50))]
        at, period = rng.randint(0, 20), rng.randint(1, 7)
        words = words[:at] + (words[at : at + period] * 9)[: rng.randint(0, 40)] + words[at:]
        for repeats, least in ((4, 6), (2, 2), (3, 7)):
            assert find_runs(words, repeats, least) == plain_runs(words, repeats, least), words


def test_a_long_text_in_circles_within_circles():
    line = ["a", "b"] * 5 + [f"w{i}" for i in range(50)]
    runs = find_runs(["start"] + line * 300)
    assert (1, 300 * len(line), len(line)) in runs and len(runs) == 301
    assert collapse(["start"] + line * 300, runs) == ["start", "a", "b"] + line[10:]


def test_table_with_odd_rows(spark):
    rows = [(1, "x " * 8), (2, None), (3, ""), (4, "one\ttwo\nthree"), (1, "x " * 8), (None, "a b a b a b a b c"), (5, "x y z " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect())
    assert found == [
        (0, [(0, 8, 2)], "a b c"), (1, [(0, 8, 1)], "x"), (1, [(0, 8, 1)], "x"), (2, [], ""), (3, [], ""), (4, [], "one two three"),
        (5, [(0, 15000, 3)], "x y z"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a c c c c c c d d d d d d"), (2, None)], "doc_id long, text string")
    one, two = repetition_report(docs).orderBy("doc_id").collect()
    assert one[1:6] == (3, 9, 6, 1, 6000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,9,2\n9,6,1\n15,6,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    assert two[1:6] == (0, None, None, None, None) and two["runs_sha256"] == two["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
