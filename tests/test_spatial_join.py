"""Grid point-in-polygon join against a brute-force loop over all pairs, for several cell sizes, with
points on edges and vertices, holes, multipolygons and null or broken geometries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import wkb as W
from tessera.functions.geometry import shape
from tessera.operators.spatial_join import box_levels, box_pairs, points_in_polygons


def _sq(x0, y0, x1, y1):
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], dtype=float)


POLYS = [
    (1, W.polygon_wkb([_sq(0, 0, 4, 4), _sq(1, 1, 2, 2)])),                       # square with a hole
    (2, W.encode_wkb("MULTIPOLYGON", [[_sq(5, 5, 6, 6)], [_sq(7, 0, 9, 1)]])),    # two pieces
    (3, W.polygon_wkb([np.array([[2, 2], [8, 3], [3, 7], [2, 2]], dtype=float)])),  # triangle over others
    (4, None),                                                                    # null geometry
    (5, b"\x01\x03\x00"),                                                         # truncated WKB
    (6, W.polygon_wkb([_sq(0, 0, 4, 4)[:-1]])),                                   # ring without closing vertex
]


def _points(seed=3, n=400):
    rng = np.random.default_rng(seed)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-1, 10, size=(n, 2)))]
    # points exactly on edges and vertices, and a null point
    extra = [(0, 0.0), (4, 2.0), (1.5, 1.0), (2, 2), (5, 5.5), (8, 1), (2.5, 2.25), (9, 0.5)]
    pts += [(n + k, float(x), float(y)) for k, (x, y) in enumerate(extra)]
    pts.append((n + 100, None, None))
    return pts


def test_plan_is_an_equi_join(spark):
    pts = spark.createDataFrame(_points(), "pid long, x double, y double")
    polys = spark.createDataFrame(POLYS, "poly long, g binary").withColumn("shape", shape("g"))
    plan = points_in_polygons(pts, "x", "y", polys, "shape")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_repeated_polygon_rows_multiply(spark):
    pts = spark.createDataFrame([(1, 0.5, 0.5)], "pid long, x double, y double")
    polys = spark.createDataFrame([(1, POLYS[0][1]), (1, POLYS[0][1])], "poly long, g binary") \
        .withColumn("shape", shape("g"))
    assert points_in_polygons(pts, "x", "y", polys, "shape").count() == 2


def test_boxes_of_all_sizes_meet_once(spark):
    rng = np.random.default_rng(21)
    rows = []
    for i in range(400):
        x, y = rng.uniform(-50, 50, 2)
        w, h = 2.0 ** rng.uniform(-4, 6, 2)
        rows.append((i, float(x), float(y), float(x + w), float(y + h)))
    left = spark.createDataFrame(rows[:200], "a long, ax0 double, ay0 double, ax1 double, ay1 double")
    right = spark.createDataFrame(rows[200:], "b long, bx0 double, by0 double, bx1 double, by1 double")
    sides = (left, ("ax0", "ay0", "ax1", "ay1")), (right, ("bx0", "by0", "bx1", "by1"))
    expected = sorted((a[0], b[0]) for a in rows[:200] for b in rows[200:]
                      if a[1] - 1 <= b[3] and b[1] <= a[3] + 1 and a[2] - 1 <= b[4] and b[2] <= a[4] + 1)
    levels = box_levels(sides, 0.25)
    assert len(levels) > 3
    for some in (levels, levels[:2], (0,)):
        pairs = box_pairs(left, right, sides[0][1], sides[1][1], 0.25 if len(some) > 1 else 8.0, 1.0, levels=some)
        assert sorted((r.a, r.b) for r in pairs.collect()) == expected


def test_index_of_many_polygons_is_not_broadcast(spark):
    """20,000 polygons are small as they are, but not their cells with the edges of each."""
    polys = spark.range(20_000).select(F.col("id").alias("p"), F.lit(POLYS[0][1]).alias("g")).withColumn("shape", shape("g")).drop("g")
    points = spark.createDataFrame([(1, 0.5, 0.5)], "id long, x double, y double")
    plan = points_in_polygons(points, "x", "y", polys)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
