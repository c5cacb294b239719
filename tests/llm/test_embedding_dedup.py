import math

import numpy as np
import pytest

from outagelink.llm import embedding_dedup
from outagelink.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, links int"


def expected(x, threshold=0.9):
    u = x.astype(float)
    u /= np.linalg.norm(u, axis=1)[:, None]
    near = u @ u.T >= threshold
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while not np.array_equal(new := np.minimum(group, np.where(near, group, len(x)).min(axis=1)), group):
        group = new
    return near, group


@pytest.mark.parametrize(("piece", "most"), [(4096, 1024), (100, 5)])  # the second splits its lists further
def test_links_and_groups_against_all_cosines(spark, monkeypatch, piece, most):
    monkeypatch.setattr(embedding_dedup, "PIECE", piece)
    monkeypatch.setattr(embedding_dedup, "MOST_LISTS", most)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 64))
    for i in range(0, 600, 2):  # pairs at cosines from 0.86 to 1
        c = rng.uniform(0.86, 1)
        u, v = x[i] / np.linalg.norm(x[i]), x[i + 1]
        v = v - (v @ u) * u
        x[i + 1] = 3 * (c * u + math.sqrt(1 - c * c) * v / np.linalg.norm(v))
    x[700:1100] = x[700] + 0.02 * rng.normal(size=(400, 64))  # a large group of near copies
    x[1100:1130] = x[1100]
    x = x.astype(np.float32)
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [1.0] * 63, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(2000 + i, v, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    near, group = expected(x)
    assert len(got) == len(rows)
    assert all((got[2000 + i].n_links, got[2000 + i].component_id, got[2000 + i].kept) == (0, 2000 + i, True) for i in range(len(odd)))
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= near.sum(axis=1)).all() and links[:600].sum() >= 0.97 * near[:600].sum()
    assert (links[700:1130] == near[700:1130].sum(axis=1)).all()
    assert all(got[i].component_id in (group[i], i) for i in range(len(x)))


def test_each_length_is_searched_on_its_own(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=32).tolist(), 1) for i in range(300)]
    rows += [(1000, [1.0, 2.0], 1), (1001, [2.0, 4.0], 1), (1002, [-1.0, 2.0], 1), (1003, [1.0], 1), (1004, [3.0], 1), (1005, [1.0, 2.0, 0.0], 1)]
    rows += [(2000 + i, (np.arange(1, 49) + 0.1 * rng.normal(size=48)).tolist(), 1) for i in range(40)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(1000, 1006)] == [(1, 1000), (1, 1000), (0, 1002), (1, 1003), (1, 1003), (0, 1005)]
    assert all(got[2000 + i] == (39, 2000) for i in range(40)) and len(got) == len(rows)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect()[0].component_id == 1
