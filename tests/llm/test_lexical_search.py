import math
import random
import re

from outagelink.llm.lexical_search import ranked_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in _TERM.findall(text or "")]


def plain_ranking(docs, items, best):
    words = [(i, split(t)) for i, t in docs]
    n_docs, length = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    out = []
    for item, text in items:
        scores = []
        for doc, w in words:
            score = 0
            for term in set(split(text)) & set(w):
                df = sum(term in other for _, other in words)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * w.count(term) // (1000 * w.count(term) + 20 * (50 + 50 * len(w) * n_docs // length)))
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


def test_ranking_matches_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "étaoin" for b in ("", "X", "y1", "ß")]
    some = lambda n: rng.choice([" ", ", ", "\n", "-"]).join(min(rng.choices(vocabulary, k=2)) for _ in range(n))
    docs = [(i, some(rng.choice([0, 1, 3, 10, 40, 300]))) for i in range(250)] + [(900, "a b " * 4000), (901, None)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]  # copies: equal scores
    items = [(i, some(rng.randint(0, 12))) for i in range(25)] + [(77, None), (78, "unheard of"), (79, "a A a")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    found = ranked_documents(tables[0].selectExpr("*", "1 AS score", "2 AS rank").repartition(5), tables[1], best=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 7))


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "cat"), (1, "cat"), (None, "cat"), (2, "dog")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "cat"), (5, "dog"), (None, "dog")], "item_id long, text string")
    rows = [(r[0], r[1], r[2]) for r in ranked_documents(docs, items).collect()]
    assert sorted(rows, key=str) == [(5, 1, 2), (5, 2, 1), (5, 3, 1), (5, 4, None), (None, 1, 2)]
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0
