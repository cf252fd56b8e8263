"""Spatial SQL predicates over every pair of kinds, grid joins of points on edges, and parsing rules."""

import pytest

from tessera.functions import wkb as W
from tessera.functions.geometry import shape
from tessera.operators.spatial_join import points_in_polygons
from tessera.session import spread

SQUARE, INNER = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0))", "POLYGON((1 1, 2 1, 2 2, 1 2, 1 1))"
# left, right, intersects, left contains right, touches, crosses
PAIRS = [
    ("POINT(1 1)", "POINT(1 1)", True, True, False, False),
    ("POINT(1 1)", "POINT(1 2)", False, False, False, False),
    (SQUARE, "POINT(1 1)", True, True, False, False),
    (SQUARE, "POINT(4 1)", True, False, True, False),
    ("LINESTRING(0 0, 4 4)", "POINT(1 1)", True, True, False, False),
    ("LINESTRING(0 0, 4 4)", "POINT(4 4)", True, False, True, False),
    ("LINESTRING(0 0, 4 4)", "LINESTRING(0 4, 4 0)", True, False, False, True),
    ("LINESTRING(0 0, 4 4)", "LINESTRING(1 1, 2 2)", True, True, False, False),
    ("LINESTRING(0 0, 4 4)", "LINESTRING(5 0, 6 0)", False, False, False, False),
    (SQUARE, "LINESTRING(1 1, 2 3)", True, True, False, False),
    (SQUARE, "LINESTRING(1 1, 9 1)", True, False, False, True),
    (SQUARE, "LINESTRING(4 1, 9 1)", True, False, True, False),
    (SQUARE, INNER, True, True, False, False),
    (SQUARE, "POLYGON((4 0, 8 0, 8 4, 4 4, 4 0))", True, False, True, False),
]


def test_wkt_numbers_need_white_space():
    for text in ("POINT (1.2.3)", "POINT(1-2)"):
        with pytest.raises(W.GeometryError):
            W.parse_wkt(text)
    assert W.parse_wkt("POINT(-1 -2.5)")[0] == "POINT"


@pytest.mark.parametrize("cell", [0.341, 0.1, 0.7, 1.3])
def test_points_on_edges_that_fall_on_cell_sides(spark, cell):
    xs = [126.17, 0.341 * 370, 0.1 * 3, 0.7 * 9, 1.3 * 7]
    polys = spark.createDataFrame(
        [(i, W.polygon_wkb([[(x, 0.0), (x + 3, 0.0), (x + 3, 5.0), (x, 5.0), (x, 0.0)]])) for i, x in enumerate(xs)], "poly long, g binary")
    points = spark.createDataFrame([(i, x, 2.5) for i, x in enumerate(xs)], "pid long, x double, y double")
    sides = polys.withColumn("shape", shape("g"))

    def own(mode):
        found = points_in_polygons(points, "x", "y", sides, "shape", mode=mode, cell=cell, max_cells=400)
        return sorted(r.pid for r in found.where("pid = poly").collect())

    assert own("interior") == [] and own("region") == list(range(len(xs)))


def test_spreading_an_aggregate_runs_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan only", "")
    try:
        spread(spark.range(1000).repartition(3).dropDuplicates(["id"]))
        assert not tracker.getJobIdsForGroup("plan only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
