"""Reports on the address list, compared with plain Python over the same tables."""

import os
import random
from collections import Counter

import pytest

from outagelink import address_jobs, jobs
from outagelink.operators.components import connected_components
from outagelink.operators.similar import most_similar
from outagelink.schemas import ADDRESS_COLUMNS, STREET_PARTS
from outagelink.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[:], i
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def addresses(spark, folder):
    """One row for each address id."""
    return {r["address_id"]: r for r in read_table(spark, folder, "addresses").collect()}


@pytest.fixture(scope="module")
def cities(spark, folder):
    from outagelink.functions.replies import premise_items
    from pyspark.sql import functions as F

    items = read_table(spark, folder, "premise_responses").select(F.explode(premise_items("body")).alias("i"))
    names = {r[0].upper() for r in items.select(F.try_variant_get("i", "$.city", "string")).collect() if r[0]}
    return {n for n in names if n.rstrip(" ")}


def blank(city):
    return city is None or not city.rstrip(" ")


def test_address_problems(spark, folder, addresses, cities):
    keys = {r.address_id: r.lookup_key for r in jobs.compose_lookup_key(spark, folder).collect()}
    rest = lambda a: tuple(a[c] for c in ADDRESS_COLUMNS if c != "address_id")
    first = {}
    for i in sorted(addresses):
        first.setdefault(rest(addresses[i]), i)
    want = {}
    for i, a in addresses.items():
        tests = {
            "null_part": any(a[p] is None for p in STREET_PARTS), "no_lookup_key": keys[i] is None, "no_city": blank(a["city"]),
            "unknown_city": not blank(a["city"]) and a["city"].upper() not in cities, "copy": first[rest(a)] < i,
        }
        if any(tests.values()):
            want[i] = ([name for name, is_so in tests.items() if is_so], first[rest(a)] if tests["copy"] else None)
    rows = address_jobs.check_address_list(spark, folder).collect()
    assert {r.address_id: (r.problems, r.copy_of) for r in rows} == want and len(rows) == len(want)


def test_city_suggestions(spark, folder, addresses, cities):
    counts = Counter(a["city"] for a in addresses.values() if not blank(a["city"]) and a["city"].upper() not in cities)
    want = []
    for city, n in counts.items():
        fewest, name = min((edits(city.upper(), c), c) for c in cities)
        want.append((city, n, name, fewest) if fewest <= 2 else (city, n, None, None))
    assert sorted(map(tuple, address_jobs.suggest_cities(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_premise_suggestions(spark, folder, addresses):
    suggested = {r.city: r.suggestion for r in address_jobs.suggest_cities(spark, folder).collect()}
    listed = {}
    for p in jobs.parse_premises(spark, folder).collect():
        if p.premise_id is not None and None not in (p.address, p.street_number, p.city):
            listed.setdefault((p.street_number.upper(), p.city.upper()), set()).add((p.premise_id, p.address))
    want = []
    for seed in jobs.unmatched_seeds(spark, folder).collect():
        a = addresses[seed.address_id]
        near = set()
        for city in {a["city"].upper(), suggested.get(a["city"])}:
            near |= listed.get((a["street_number"].upper(), city), set())
        best = min(((edits(seed.lookup_key.upper(), address.upper()), premise, address) for premise, address in near), default=(9,))
        if best[0] <= 2:
            want.append((seed.seed_id, seed.address_id, seed.lookup_key, best[1], best[2], best[0]))
    assert want and sorted(map(tuple, address_jobs.suggest_premises(spark, folder).collect())) == sorted(want)


def plain_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_properties(spark, folder):
    premises = {}
    for p in jobs.parse_premises(spark, folder).collect():
        if p.premise_id is not None and p.city is not None:
            premises.setdefault((p.lookup_key, p.city.upper()), set()).add(p.premise_id)
    keys = {r.address_id: r.lookup_key for r in jobs.compose_lookup_key_null_aware(spark, folder).collect()}
    found = {i: premises.get((keys[i], (a["city"] or "").upper()), set()) for i, a in {r["address_id"]: r for r in read_table(spark, folder, "addresses").collect()}.items()}
    first, links = {}, []
    for i in sorted(found):
        links += [(i, first.setdefault(p, i)) for p in found[i]]
    group = plain_components(links)
    sizes, reached = Counter(group.values()), Counter(group[i] for i in first.values())
    want = [(i, g, sizes[g], reached[g]) for i, g in group.items()]
    assert sorted(map(tuple, address_jobs.group_properties(spark, folder).collect())) == sorted(want)


def test_components_of_stars_paths_and_random_graphs(spark):
    rng = random.Random(1)
    path = [(i, i + 1) for i in range(1000, 1400)]
    star = [(5000 + i, 4999 if i % 2 else 9000) for i in range(1, 2000)] + [(9000, 4999)]
    loose = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(150)] + [(700, 700), (701, 702), (702, 701), (701, 702)]
    links = path + star + loose
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7))
    rows = found.collect()
    assert {r.node: r.component for r in rows} == plain_components(links) and len(rows) == len({x for link in links for x in link})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("most", [1, 2, 3])
def test_most_similar_text_matches_brute_force(spark, most):
    rng = random.Random(most)
    some = lambda n: sorted({"".join(rng.choices("abé ", k=rng.randint(0, 9))) for _ in range(n)})
    texts, known = some(300), some(80)
    frames = [spark.createDataFrame([(t,) for t in [*side, None, side[0]]], f"{name} string") for name, side in (("text", texts), ("word", known))]
    want = {t: best for t in texts if (best := min((edits(t, k), k) for k in known))[0] <= most}
    assert {r.text: (r.best.edits, r.best.word) for r in most_similar(*frames, "text", "word", most).collect()} == want
