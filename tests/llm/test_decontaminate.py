import random

from outagelink.llm import decontaminate
from outagelink.llm.decontaminate import benchmark_matches, tiles


def words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(n)]


def test_copied_and_reordered_passages_are_found(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (15, 40, 60)]
    noise = lambda: words(rng, 80)
    cut = items[2][40:] + ["between"] + items[2][:20] + ["more"] + items[2][20:40]
    changed = [w if i % 12 else "other" for i, w in enumerate(items[1])]
    docs = {1: noise() + items[0] + noise(), 2: noise() + cut, 3: noise() + [w.upper() for w in changed], 4: noise(), 5: noise() + items[1][:25],
            6: items[0] * 300, 7: items[0] + items[2]}
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(8, None, "x"), (9, "", "x"), (None, " \n".join(items[0]), "x")]
    bench = [(i, " ".join(w), 1.0) for i, w in enumerate(items)] + [(7, "just four words here", 1.0), (8, None, 1.0)]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
                              spark.createDataFrame(bench, "item_id long, text string, coverage double")).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 0), (1, 0), (2, 2), (3, 1), (6, 0), (7, 0), (7, 2)]
    two = next(r for r in found if r.doc_id == 2)
    assert (two.tiles, two.longest, two.coverage) == (3, 20, 1.0)


def test_items_that_repeat_a_text_are_held_once(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    bench = spark.createDataFrame([(i, "a b c d e f g") for i in range(400)] + [(400, "h i j k l m n")], "item_id long, text string")
    assert sum(len(shared.value[-1]) for shared in decontaminate._blocks(bench)) == 2
    docs = spark.createDataFrame([(1, "x a b c d e f g y"), (2, "other")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()) == [(1, i) for i in range(400)]


def test_empty_tables(spark):
    docs, bench = (spark.createDataFrame([(1, "a b c d e f g")], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert benchmark_matches(docs.limit(0), bench).count() == benchmark_matches(docs, bench.limit(0)).count() == 0
    assert benchmark_matches(docs, bench).count() == 1


def test_longest_match_is_marked_first():
    import numpy as np

    doc, item = "a b c d e f g x c d e f g h i j".split(), "a b c d e f g h i j".split()
    pairs = [(i, j) for i in range(12) for j in range(6) if doc[i : i + 5] == item[j : j + 5]]
    assert tiles(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])) == [(8, 8, 2)]
