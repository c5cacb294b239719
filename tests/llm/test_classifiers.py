import random
from collections import Counter

import numpy as np

from outagelink.llm.quality import score_quality
from outagelink.llm.toxicity import NEIGHBOURS, fit, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def invented(n=700, seed=5):
    """Made-up texts: label 1 holds an insult or a word with a telling beginning; junk has signs after each word."""
    rng = random.Random(seed)
    rows, toxic, good = [], [], []
    for i in range(n):
        words = [f"{rng.choice(['ba', 'ko', 'li', 'su'])}{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        bad, junk = rng.random() < 0.25, rng.random() < 0.3
        if bad:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "scum", f"grumpf{rng.randrange(99)}"]))
        if junk:
            words = [w + rng.choice(["%%%", "###", " |"]) for w in words]
        text = " ".join(words)
        rows.append((i, text, "en", f"s{rng.randrange(3) + 3 * junk}", len(text), None))
        toxic.append((i, int(bad))), good.append((i, int(not junk)))
    return rows, toxic, good


def test_toxicity_on_rows_not_learnt_from(spark):
    rows, toxic, _ = invented()
    docs = spark.createDataFrame(rows + [(1000, None, None, None, None, None), (1001, "", "", "", 0, 0.0)], DOCS)
    model = fit(docs, spark.createDataFrame([t for t in toxic if t[0] % 3], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) + 2 and got[1000].score == got[1001].score < 0.5 and got[1000].evidence == []
    held = [(got[i].score >= 0.5) == bool(t) for i, t in toxic if i % 3 == 0]
    assert np.mean(held) > 0.95
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_index_finds_the_same_neighbours_as_all_cosines(spark):
    rows, toxic, _ = invented(900, 8)
    model = fit(spark.createDataFrame(rows, DOCS), spark.createDataFrame(toxic, "doc_id long, toxic int"))
    assert model.ids == [r[0] for r in rows]
    dense = np.zeros((len(rows), len(model.terms)))
    from outagelink.llm.toxicity import count_terms

    vector = lambda text: model._vector({t: c for t, c in Counter(count_terms(text)).items() if t in model.terms})
    for k, r in enumerate(rows):
        at, w = vector(r[1])
        dense[k, at] = w
    for k in range(0, len(rows), 7):
        at, w = vector(rows[k][1])
        found, cosine = model.nearest(at, w)
        best = np.sort(dense @ dense[k])[::-1][:NEIGHBOURS]
        assert np.allclose(cosine, best[best > 0]) and np.allclose(dense[found] @ dense[k], cosine)


def test_without_labels_or_examples(spark):
    docs = spark.createDataFrame(invented(30)[0], DOCS)
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert score_toxicity(docs, fit(docs, none)).count() == 30
    assert score_quality(docs, none).count() == 30
    assert score_quality(docs.limit(0), none).count() == 0


def test_quality_on_rows_not_learnt_from(spark):
    rows, _, good = invented()
    docs = spark.createDataFrame(rows + [(1000, None, None, None, None, None)], DOCS)
    got = {r.doc_id: r for r in score_quality(docs, spark.createDataFrame([g for g in good if g[0] % 4 == 1], "doc_id long, quality int")).collect()}
    assert len(got) == len(rows) + 1
    assert np.mean([got[i].keep == bool(q) for i, q in good if i % 4 != 1]) > 0.97
    assert all(0 <= x <= 1 for r in got.values() for x in (r.text_score, r.metadata_score, r.score))
