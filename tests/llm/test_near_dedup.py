import random
import re

import numpy as np
import pyarrow as pa
import pytest

from outagelink.llm import near_dedup
from outagelink.llm.components import connected_components
from outagelink.llm.near_dedup import drop_near_duplicates, near_duplicates
from outagelink.llm.words import shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, id string, n int, mark string"


def brute_force(rows, size, percent):
    """Components by comparing all pairs of plain word sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if k else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((top(x), top(y)))
                group[b] = a
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_rows(seed=3):
    """Invented texts: groups of near copies at all distances, exact copies and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([4, 30, 120, 300]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += ["", None, " \t\n ", "One", "one", "one two", "ONE\x0btwo", "one\x00two", "É a b", "é a b", "a b c d", "x " * 30_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_same_groups_as_all_pairs(spark, size, percent):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    out = near_duplicates(df, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == brute_force(rows, size, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)


def test_same_groups_when_all_regions_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    rows = made_up_rows(5)
    texts = spark.createDataFrame(rows, "id long, text string")
    profile = near_dedup.map_batches(texts, near_dedup._profiles(3), "id long, n long, mark binary, sign binary").where("mark IS NOT NULL")
    alone = profile.select("id", "n", "sign")
    none = spark.createDataFrame([], "a long, b long")
    monkeypatch.setattr(near_dedup, "NEIGHBOURS", 0)
    groups = near_dedup._crowded(texts, alone, none, none.toDF("node", "component"), 3, 85)
    got = {r["node"]: r["component"] for r in groups.collect()}
    assert {i: got.get(i, i) for i, _ in rows} == {i: top for i, (_, top) in brute_force(rows, 3, 85).items()}


def test_original_of_thousands_of_edited_copies_joins_them_all(spark):
    """Each copy is similar enough to the original only, as in a template filled in anew each time (invented text)."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(300)]
    texts = [" ".join(original)]
    for i in range(3000):
        copy = list(original)
        for k in range(6):
            copy[50 * k + rng.randrange(2, 48)] = f"copy{i}x{k}"
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    out = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert {r["component_id"] for r in out} == {0}


def test_pages_of_one_template_meet_only_where_they_can_be_similar(spark):
    """Invented pages with nine tenths of their shingles in common, a few of them filled in alike."""
    rng = random.Random(4)
    template = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(600):
        page = list(template)
        for k in range(12):
            page[25 * k + 5] = f"page{i - i % 2 if i < 20 and k < 9 else i}x{k}"
        texts.append((i, " ".join(page)))
    rng.shuffle(texts)
    sets = near_dedup.map_batches(spark.createDataFrame(texts, "id long, text string"), near_dedup._full_sets(3), "id long, shingles binary")
    met = near_dedup._sharing(sets.selectExpr("id", "id AS group", "shingles"), 85)
    assert {r.id for r in met.select("id").distinct().collect()} == set(range(20))
    links = near_dedup._between_groups(sets.selectExpr("id", "id AS group", "shingles"), 85)
    assert {tuple(sorted(r)) for r in links.distinct().collect()} == {(i, i + 1) for i in range(0, 20, 2)}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d", "", 1, ""), (7, "a b c d", "", 1, ""), (9, "a b c d", "", 1, ""), (None, "a b c d", "", 1, ""),
            (None, None, "", 1, "")]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in out) == [
        (0, 0, False), (0, 7, False), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dropping_keeps_columns_of_any_name(spark):
    rows = [(i, t, i, "h", None) for i, t in [(3, "a b c d e f"), (3, "a b c d e f"), (4, "A b c d  e f"), (5, None), (6, ""), (None, "a b c d e f")]]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept_id long, text_hash string, _kept int")
    out = drop_near_duplicates(df)
    assert out.columns == df.columns
    assert sorted((r.doc_id or 0, r.kept_id or 0, r.text_hash) for r in out.collect()) == [(0, 0, "h"), (3, 3, "h"), (5, 5, "h"), (6, 6, "h")]


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 700)
    path = list(zip(names[:300], names[1:300]))
    star = [(names[300], x) for x in names[301:600]]
    ring = list(zip(names[600:], names[601:] + [names[600]]))
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(path + star + ring + [(5, 5)], "a long, b long")
                                                    .repartition(7)).collect()}
    for part in (names[:300], names[300:600], names[600:]):
        assert all(got.get(x, x) == min(part) for x in part)


def test_word_hashes_do_not_depend_on_the_batch():
    texts = ["Alpha beta", None, "beta", " alpha\tBETA ", "b" * 3_000_000 + " beta"]
    alone = [next(iter(word_hashes(pa.array([t], pa.string()))))[1] for t in texts]
    for first, words, starts in word_hashes(pa.array(["skipped", *texts]).slice(1)):
        for k in range(len(starts) - 1):
            assert np.array_equal(words[starts[k] : starts[k + 1]], alone[first + k])
    assert np.array_equal(alone[0], alone[3]) and alone[4][1] == alone[2][0]
    assert len(shingle_hashes(alone[0], 3)) == 1 and len(shingle_hashes(alone[1], 3)) == 0


def test_only_repeated_shingles_are_counted():
    common, rng = np.arange(1, 6, dtype=np.uint64) << np.uint64(24), np.random.default_rng(4)
    sets = [near_dedup.packed(np.concatenate([common, rng.integers(1 << 40, 1 << 63, 3, dtype=np.uint64)])) for _ in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["shingles"])
    (out,) = near_dedup._count_slots(iter([batch]))
    assert dict(zip(*(c.to_pylist() for c in out.columns))) == dict.fromkeys(range(1, 6), 50)
