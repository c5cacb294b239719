"""Contiguous areas of points that lie close together (density-based clustering) on a sphere.

Points are put into cells so small that all points of a cell are near each other.  A
cell with enough points thus holds core points only and belongs to one area, without any
two of its points being compared.  Only the few points of thinly filled cells count their
neighbours.  Two cells are joined if any of their core points are near each other, which
the bounding boxes of small parts of the cells mostly decide; points are compared only
where the boxes leave it open.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import checkpointed
from .components import connected_components
from .skew import same_key

EARTH_M = 6_371_000.0
PARTS = 8  # a cell has PARTS x PARTS parts


def _chord(d_lat: Column, d_lon: Column, cos_cos: Column) -> Column:
    """Great-circle distance in metres from differences in radians and the product of the cosines of latitude."""
    return 2 * EARTH_M * F.asin(F.least(F.lit(1.0), F.sqrt(F.sin(d_lat / 2) ** 2 + cos_cos * F.sin(d_lon / 2) ** 2)))


def _distance(a: str, b: str) -> Column:
    lat, lon = (lambda side: F.col(f"{side}lat")), (lambda side: F.col(f"{side}lon"))
    return _chord(lat(a) - lat(b), lon(a) - lon(b), F.cos(lat(a)) * F.cos(lat(b)))


class _Grid:
    """Cells whose diagonal is just below ``radius`` metres; a cell's number holds its row and column."""

    def __init__(self, radius: float):
        self.radius, self.side = radius, 0.999 * radius / math.sqrt(2) / EARTH_M

    def _per_radian(self, row: Column) -> Column:
        """Columns per radian of longitude, counted where the row is widest."""
        nearest = F.when(row >= 0, row).otherwise(-row - 1) * self.side
        return F.cos(nearest) / self.side

    def cell(self, row: Column, column: Column) -> Column:
        return F.shiftleft(row.cast("long"), 32) + column.cast("long")

    def placed(self, points: DataFrame) -> DataFrame:
        """``points`` (lat, lon in radians) with their cell and the part of the cell."""
        rows = points.withColumn("_row", F.floor(F.col("lat") / self.side))
        at = rows.withColumn("_at", F.col("lon") * self._per_radian(F.col("_row")))
        part = F.floor((F.col("lat") / self.side - F.col("_row")) * PARTS) * PARTS + F.floor((F.col("_at") - F.floor("_at")) * PARTS)
        return at.select(*points.columns, self.cell(F.col("_row"), F.floor("_at")).alias("cell"), part.alias("part"))

    def around(self, df: DataFrame, low_lat: str, high_lat: str, low_lon: str, high_lon: str) -> DataFrame:
        """``df`` with a row for each cell (``near_cell``) that may hold a point near its box."""
        reach = 1.001 * self.radius / EARTH_M
        first, last = F.floor((F.col(low_lat) - reach) / self.side), F.floor((F.col(high_lat) + reach) / self.side)
        rows = df.withColumn("_row", F.explode(F.sequence(first, last)))
        east = reach / F.cos(F.greatest(F.abs(F.col(low_lat)), F.abs(F.col(high_lat))) + reach)
        scale = self._per_radian(F.col("_row"))
        columns = F.sequence(F.floor((F.col(low_lon) - east) * scale), F.floor((F.col(high_lon) + east) * scale))
        return rows.withColumn("_column", F.explode(columns)).select(*df.columns, self.cell(F.col("_row"), F.col("_column")).alias("near_cell"))

    def near_points(self, some: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs of a point of ``some`` and one of ``others`` near it: both with the prefixes a_ and b_, and ``distance``."""
        a = self.around(some.select(*[F.col(c).alias(f"a_{c}") for c in some.columns]), "a_lat", "a_lat", "a_lon", "a_lon")
        b = others.select(*[F.col(c).alias(f"b_{c}") for c in others.columns])
        return a.join(b, same_key((a["near_cell"], b["b_cell"]))).withColumn("distance", _distance("a_", "b_")).where(F.col("distance") <= self.radius)

    def linked_cells(self, core: DataFrame) -> DataFrame:
        """Pairs of cells with core points near each other."""
        box = [f(c).alias(f"{n}_{c}") for c in ("lat", "lon") for n, f in (("low", F.min), ("high", F.max))]
        boxes = checkpointed(core.groupBy("cell", "part").agg(*box))
        a = self.around(boxes.select(*[F.col(c).alias(f"a_{c}") for c in boxes.columns]), "a_low_lat", "a_high_lat", "a_low_lon", "a_high_lon")
        b = boxes.select(*[F.col(c).alias(f"b_{c}") for c in boxes.columns])
        pairs = a.where("near_cell > a_cell").join(b, same_key((a["near_cell"], b["b_cell"])))
        gap = lambda c: F.greatest(F.lit(0.0), F.col(f"a_low_{c}") - F.col(f"b_high_{c}"), F.col(f"b_low_{c}") - F.col(f"a_high_{c}"))
        span = lambda c: F.greatest(F.col(f"a_high_{c}") - F.col(f"b_low_{c}"), F.col(f"b_high_{c}") - F.col(f"a_low_{c}"))
        cosines = lambda s: (F.cos(F.col(f"{s}_low_lat")), F.cos(F.col(f"{s}_high_lat")))
        equator = lambda s: F.when(F.col(f"{s}_low_lat") * F.col(f"{s}_high_lat") <= 0, F.lit(1.0)).otherwise(F.greatest(*cosines(s)))
        nearest = _chord(gap("lat"), gap("lon"), F.least(*cosines("a")) * F.least(*cosines("b")))
        farthest = _chord(span("lat"), span("lon"), equator("a") * equator("b"))
        judged = checkpointed(pairs.select("a_cell", "a_part", "b_cell", "b_part", (farthest <= self.radius).alias("sure"), (nearest <= self.radius).alias("open"))
                              .where("sure OR open"))
        sure = judged.where("sure").select("a_cell", "b_cell").distinct()
        still = judged.join(sure, ["a_cell", "b_cell"], "left_anti")
        sides = [core.select(*[F.col(c).alias(f"{s}_{c}") for c in ("cell", "part", "lat", "lon")]) for s in "ab"]
        compared = still.join(sides[0], ["a_cell", "a_part"]).join(sides[1], ["b_cell", "b_part"]).where(_distance("a_", "b_") <= self.radius)
        return sure.union(compared.select("a_cell", "b_cell").distinct())


def contiguous_areas(points: DataFrame, radius: float, least: int) -> DataFrame:
    """(id, area_id) for each of ``points`` (unique long id, latitude, longitude in degrees).

    A point with ``least`` points within ``radius`` metres, itself included, is a core point.
    Core points near each other form an area, named after its lowest core id; another point
    joins the area of the nearest core point within ``radius`` (ties: the lowest id), and has a
    null area without one.  Areas don't reach across the 180th meridian."""
    grid = _Grid(radius)
    spherical = points.select("id", F.radians(F.col("latitude").cast("double")).alias("lat"), F.radians(F.col("longitude").cast("double")).alias("lon"))
    placed = checkpointed(grid.placed(spherical))
    full = placed.groupBy(F.col("cell").alias("_cell")).count().where(F.col("count") >= least).select("_cell")
    in_full = same_key((F.col("cell"), F.col("_cell")))
    thin = checkpointed(placed.join(full, in_full, "left_anti"))
    crowded = grid.near_points(thin, placed).groupBy(F.col("a_id").alias("_id")).count().where(F.col("count") >= least).select("_id")
    core = checkpointed(placed.join(full, in_full, "left_semi").union(thin.join(crowded, F.col("id") == F.col("_id"), "left_semi")))

    cells = core.select("cell", F.col("cell").alias("other")).distinct()
    member = connected_components(cells.union(grid.linked_cells(core))).toDF("_member", "component")
    in_area = core.join(member, same_key((F.col("cell"), F.col("_member")))).select("id", "component")
    names = in_area.groupBy(F.col("component").alias("_component")).agg(F.min("id").alias("area_id"))
    named = checkpointed(in_area.join(names, same_key((F.col("component"), F.col("_component")))).select("id", "area_id"))

    rest = thin.join(crowded, F.col("id") == F.col("_id"), "left_anti")
    nearest = grid.near_points(rest, core).groupBy("a_id").agg(F.min(F.struct("distance", "b_id")).alias("_best"))
    edge = nearest.select("a_id", F.col("_best.b_id").alias("_core")).join(named, F.col("_core") == F.col("id")).select("a_id", "area_id")
    found = named.union(edge).toDF("_id", "area_id")
    return points.select("id").join(found, F.col("id") == F.col("_id"), "left").select("id", "area_id")
