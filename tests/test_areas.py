import math
import os
import random

from outagelink import address_jobs, jobs
from outagelink.operators.areas import EARTH_M, contiguous_areas
from outagelink.sources.tables import read_table


def metres(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, map(float, c))) for c in (a, b)]
    return 2 * EARTH_M * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2))


def plain_areas(points, radius, least):
    """Every point compared with every other one."""
    near = {i: [j for j, b in points.items() if abs(float(a[0]) - float(b[0])) < 0.01 and metres(a, b) <= radius] for i, a in points.items()}
    core = sorted(i for i in points if len(near[i]) >= least)
    area = {}
    for i in core:
        todo = [] if i in area else [i]
        while todo:
            j = todo.pop()
            if j not in area and len(near[j]) >= least:
                area[j] = i
                todo += near[j]
    for i in points.keys() - set(core):
        _, best = min(((metres(points[i], points[j]), j) for j in near[i] if len(near[j]) >= least), default=(0, None))
        area[i] = area.get(best)
    return area


def test_areas_match_plain_clustering(spark):
    rng = random.Random(9)
    points = {}
    for lat, lon, spread, n in ((37.5, -122.0, 0.02, 300), (0.0, 10.0, 0.015, 200), (-60.2, 0.0, 0.03, 250), (37.9, -122.0, 0.002, 200)):
        points |= {len(points) + k: (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)) for k in range(n)}
    points |= {len(points) + k: (37.5, -122.3) for k in range(500)}  # one building
    points |= {len(points) + k: (37.5 + 0.0044 * k, -122.4) for k in range(30)}  # a chain with steps of 489 m
    table = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, latitude double, longitude double").repartition(6)
    for radius, least in ((500.0, 3), (300.0, 6)):
        rows = contiguous_areas(table, radius, least).collect()
        assert {r.id: r.area_id for r in rows} == plain_areas(points, radius, least) and len(rows) == len(points)
    assert contiguous_areas(table.limit(0), 500.0, 3).count() == 0


def test_outage_areas_of_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    told = {r.address_id for r in jobs.scan_seed_status_all_cities(spark, folder).collect() if "off" in (r.status or "").lower()}
    places = {r.address_id: (r.latitude, r.longitude) for r in read_table(spark, folder, "addresses").collect() if r.latitude and r.longitude}
    want = plain_areas({i: places[i] for i in told & places.keys()}, 500.0, 3)
    assert {r.address_id: r.area_id for r in address_jobs.outage_areas(spark, folder).collect()} == want and any(want.values())
