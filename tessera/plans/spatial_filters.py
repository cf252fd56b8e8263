"""Spatial filters and point-in-polygon joins with fixed parameters, over buildings, zones and roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.filters import boxes_meeting, points_in_literal, shapes_containing_point, within_distance
from tessera.operators.spatial_join import points_in_polygons
from tessera.plans.common import load, with_point, with_shape

QUERY_POLYGON = "POLYGON((-97.80 30.16, -97.52 30.14, -97.50 30.38, -97.78 30.40, -97.80 30.16))"
QUERY_POINT = (-97.65, 30.27)


def zones_containing_point(spark: SparkSession, folder: str, lon: float = QUERY_POINT[0],
                           lat: float = QUERY_POINT[1]) -> DataFrame:
    z = with_shape(load(spark, folder, "zones").select("zone_id", "zone_name", "zone_type", "geometry"))
    return shapes_containing_point(z, "shape", lon, lat).select("zone_id", "zone_name", "zone_type")


def buildings_within_polygon(spark: SparkSession, folder: str, wkt: str = QUERY_POLYGON) -> DataFrame:
    b = with_point(load(spark, folder, "buildings").select("building_id", "name", "type", "height_m", "geometry"))
    return points_in_literal(b, "lon", "lat", wkt, "interior").select("building_id", "name", "type", "height_m")


def tall_buildings_in_polygon(spark: SparkSession, folder: str, wkt: str = QUERY_POLYGON,
                              min_height: float = 20.0) -> DataFrame:
    b = load(spark, folder, "buildings").select("building_id", "height_m", "geometry") \
        .where(F.col("height_m") > F.lit(min_height))
    return points_in_literal(with_point(b), "lon", "lat", wkt, "region").select("building_id", "height_m")


def buildings_near_point(spark: SparkSession, folder: str, lon: float = QUERY_POINT[0], lat: float = QUERY_POINT[1],
                         d: float = 1000.0) -> DataFrame:
    b = with_point(load(spark, folder, "buildings").select("building_id", "geometry"))
    return within_distance(b, "lon", "lat", lon, lat, d).select("building_id", "distance_meters")


def roads_in_box(spark: SparkSession, folder: str, box=(-97.70, 30.20, -97.60, 30.30)) -> DataFrame:
    r = with_shape(load(spark, folder, "roads").select("road_id", "road_class", "geometry"))
    return boxes_meeting(r, "shape", *box).select("road_id", "road_class")


def _building_zone_pairs(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    b = with_point(load(spark, folder, "buildings").select("building_id", "geometry")).drop("geometry")
    z = with_shape(load(spark, folder, "zones").select(F.col("zone_id").alias("right_zone_id"),
                                                        F.col("zone_type").alias("right_zone_type"), "geometry"))
    return points_in_polygons(b, "lon", "lat", z.drop("geometry"), "shape", mode=mode)


def buildings_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every (building row, zone row) pair where the point is inside the zone or on its edge."""
    return _building_zone_pairs(spark, folder, "region").select("building_id", "right_zone_id", "right_zone_type")


def zones_with_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Every (zone row, building row) pair where the point is strictly inside the zone."""
    return _building_zone_pairs(spark, folder, "interior").select(F.col("right_zone_id").alias("zone_id"),
                                                                  F.col("building_id").alias("right_building_id"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

QUERY_POLYGON_REFERENCE_SQL = """SELECT st_aswkb(st_geomfromgeojson('{"type": "Polygon", "coordinates":
  [[[-97.80, 30.16], [-97.52, 30.14], [-97.50, 30.38], [-97.78, 30.40], [-97.80, 30.16]]]}')) AS geometry"""


def buildings_within_polygon_reference_sql() -> str:
    from tessera.plans.zone_stats import BUILDING_POINTS_REFERENCE_SQL, INTERIOR, points_in_polygons_reference_sql

    return ("SELECT building_id, name, type, height_m FROM (" + points_in_polygons_reference_sql(
        QUERY_POLYGON_REFERENCE_SQL, BUILDING_POINTS_REFERENCE_SQL.format(building_filter="true"), INTERIOR) + ")")


def tall_buildings_reference_sql() -> str:
    from tessera.plans.zone_stats import BUILDING_POINTS_REFERENCE_SQL, REGION, points_in_polygons_reference_sql

    return ("SELECT building_id, height_m FROM (" + points_in_polygons_reference_sql(
        QUERY_POLYGON_REFERENCE_SQL, BUILDING_POINTS_REFERENCE_SQL.format(building_filter="height_m > 20"),
        REGION) + ")")


def zones_containing_point_reference_sql() -> str:
    from tessera.plans.zone_stats import INTERIOR, points_in_polygons_reference_sql

    return ("SELECT zone_id, zone_name, zone_type FROM (" + points_in_polygons_reference_sql(
        "SELECT * FROM zones", "SELECT -97.65::DOUBLE AS px, 30.27::DOUBLE AS py", INTERIOR,
        points_have_geometry=False) + ")")


# Buildings within 1000 web-mercator metres of (-97.65, 30.27), with the distance.
BUILDINGS_NEAR_POINT_REFERENCE_SQL = """
WITH p AS (SELECT building_id, CAST(CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON)->'coordinates'
                                    AS DOUBLE[]) AS c FROM buildings),
m AS (SELECT building_id, 6378137.0 * radians(c[1]) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(c[2]) / 2)) AS y
      FROM p WHERE isfinite(c[1]) AND isfinite(c[2]))
SELECT building_id, sqrt(pow(x - 6378137.0 * radians(-97.65), 2)
                         + pow(y - 6378137.0 * ln(tan(pi() / 4 + radians(30.27) / 2)), 2)) AS distance_meters
FROM m
WHERE sqrt(pow(x - 6378137.0 * radians(-97.65), 2) + pow(y - 6378137.0 * ln(tan(pi() / 4 + radians(30.27) / 2)), 2))
      <= 1000
"""


def buildings_in_zones_reference_sql() -> str:
    from tessera.plans.zone_stats import REGION, building_zone_pairs_reference_sql

    return ("SELECT building_id, zone_id AS right_zone_id, zone_type AS right_zone_type FROM ("
            + building_zone_pairs_reference_sql(REGION) + ")")


def zones_with_buildings_reference_sql() -> str:
    from tessera.plans.zone_stats import INTERIOR, building_zone_pairs_reference_sql

    return "SELECT zone_id, building_id AS right_building_id FROM (" + building_zone_pairs_reference_sql(INTERIOR) + ")"
