import random


from outagelink.operators.matching import first_match_status, match_outcomes

# Parsed status of made-up reply cases: (kind, message, stops)
REPLIES = {
    "one": ("ok", "a", True),
    "two": ("ok", "b", True),
    "empty": ("empty", None, False),
    "denied": ("error", None, False),
    "good_bad": ("error", None, True),
    "bad_good": ("error", None, False),
}

FIRST_MATCH_CASES = [
    (["one", "two"], ("ok", "a")),
    (["empty", "two"], ("ok", "b")),
    (["denied", "one"], ("ok", "a")),
    (["bad_good", "two"], ("ok", "b")),
    (["denied", "empty"], ("error", None)),
    (["good_bad", "one"], ("error", None)),
    (["empty"], None),
]


def _matches(spark, walks):
    rows = []
    for seed_id, walk in walks.items():
        for pos, name in enumerate(walk):
            kind, message, stops = REPLIES[name]
            rows.append((seed_id, pos, kind, message, stops))
    return spark.createDataFrame(rows, "seed_id long, pos int, kind string, message string, stops boolean")


def _walk(replies):
    """The seed scan's loop over one seed's matches, written plainly."""
    written = None
    for name in replies:
        kind, message, stops = REPLIES[name]
        if kind == "empty":
            continue
        if stops:
            return ("ok", message) if kind == "ok" else ("error", None)
        written = ("error", None)
    return written


def test_first_match_cases(spark):
    walks = {i: w for i, (w, _) in enumerate(FIRST_MATCH_CASES)}
    got = {r["seed_id"]: (r["kind"], r["message"]) for r in first_match_status(_matches(spark, walks)).collect()}
    for i, (_, expected) in enumerate(FIRST_MATCH_CASES):
        assert got.get(i) == expected, FIRST_MATCH_CASES[i]


def test_first_match_equals_plain_loop(spark):
    rng = random.Random(7)
    walks = {i: [rng.choice(list(REPLIES)) for _ in range(rng.randint(1, 6))] for i in range(400)}
    got = {r["seed_id"]: (r["kind"], r["message"]) for r in first_match_status(_matches(spark, walks)).collect()}
    expected = {i: _walk(w) for i, w in walks.items() if _walk(w) is not None}
    assert got == expected


def test_match_outcomes_labels(spark):
    rows = [
        (1, "Alamo", "94507", 0, "p1", "ALAMO", "94507"),
        (1, "Alamo", "94507", 1, "p2", "alamo", "94507-1234"),
        (1, "Alamo", "94507", 2, "p3", "Elsewhere", "94507"),
        (1, "Alamo", "94507", 3, None, "Alamo", "94507"),
        (2, "Alamo ", "94507", 0, "p4", "ALAMO", "94507"),
        (3, None, "94507", 0, "p5", "Alamo", "94507"),
    ]
    df = spark.createDataFrame(rows, "seed_id long, seed_city string, seed_zip string, pos int, premise_id string, city string, zip_code string")
    got = [(r["seed_id"], r["pos"], r["outcome"]) for r in match_outcomes(df).orderBy("seed_id", "pos").collect()]
    assert got == [(1, 0, "matched"), (1, 1, "other_zip"), (1, 2, "other_city"), (1, 3, "other_city"),
                   (2, 0, "other_city"), (3, 0, "other_city")]
