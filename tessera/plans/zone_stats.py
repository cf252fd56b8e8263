"""Per-zone statistics of the building points inside each zone (point-in-polygon aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.aggregate import aggregate_within
from tessera.plans.common import load, norm_text, with_point, with_shape


def zone_building_aggregate(spark: SparkSession, folder: str, agg_function: str = "count",
                            agg_column: str | None = None, building_type: str | None = None,
                            zone_type: str | None = None) -> DataFrame:
    """For every zone (one group per distinct zone_id, zone_name, geometry), aggregate the buildings
    whose point lies strictly inside it. Optional filters on building type and zone type (trimmed,
    lower-cased) apply before matching. Columns: zone_id, zone_name, agg_value."""
    b = load(spark, folder, "buildings")
    if building_type is not None:
        b = b.where(norm_text("type") == building_type)
    pts = with_point(b.select("geometry", *( [agg_column] if agg_column else [])))
    z = load(spark, folder, "zones")
    if zone_type is not None:
        z = z.where(norm_text("zone_type") == zone_type)
    zones = with_shape(z.select("zone_id", "zone_name", "geometry"))
    out = aggregate_within(pts, "lon", "lat", zones, ["zone_id", "zone_name", "geometry"],
                           agg_function=agg_function, agg_column=agg_column)
    return out.select("zone_id", "zone_name", "agg_value")


def zone_building_count(spark, folder):
    return zone_building_aggregate(spark, folder, "count")


def zone_height_sum(spark, folder):
    return zone_building_aggregate(spark, folder, "sum", "height_m")


def zone_height_avg(spark, folder):
    return zone_building_aggregate(spark, folder, "avg", "height_m")


def zone_height_min(spark, folder):
    return zone_building_aggregate(spark, folder, "min", "height_m")


def zone_height_max(spark, folder):
    return zone_building_aggregate(spark, folder, "max", "height_m")


def zone_height_stddev(spark, folder):
    return zone_building_aggregate(spark, folder, "stddev", "height_m")


def commercial_buildings_per_residential_zone(spark, folder):
    return zone_building_aggregate(spark, folder, "count", building_type="commercial", zone_type="residential")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# An independent point-in-polygon formulation: zone rings unnested into edge rows, crossings of a
# rightward ray counted per (building row, zone row), points on an edge flagged. Zone and building
# rows are numbered so that repeated rows stay distinct.

POINTS_IN_POLYGONS_REFERENCE_SQL = """
WITH z AS (SELECT *, row_number() OVER () AS zr FROM ({polygons})),
zg AS (SELECT zr, CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON) AS gj FROM z WHERE geometry IS NOT NULL),
rings AS (
  SELECT zr, unnest(CASE WHEN gj->>'type' = 'Polygon' THEN CAST(gj->'coordinates' AS DOUBLE[][][])
                         ELSE flatten(CAST(gj->'coordinates' AS DOUBLE[][][][])) END) AS ring
  FROM zg WHERE gj->>'type' IN ('Polygon', 'MultiPolygon')),
closed AS (SELECT zr, CASE WHEN ring[1] = ring[len(ring)] THEN ring ELSE list_append(ring, ring[1]) END AS ring
           FROM rings),
edges AS (
  SELECT zr, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM (SELECT zr, ring, unnest(range(1, len(ring))) AS i FROM closed)),
boxes AS (SELECT zr, min(least(x1, x2)) AS bx0, max(greatest(x1, x2)) AS bx1,
                 min(least(y1, y2)) AS by0, max(greatest(y1, y2)) AS by1 FROM edges GROUP BY zr),
b AS (SELECT *, row_number() OVER () AS br FROM ({points})),
pts AS (SELECT br, px, py FROM b WHERE isfinite(px) AND isfinite(py)),
cand AS (SELECT p.br, p.px, p.py, x.zr FROM pts p JOIN boxes x
         ON p.px BETWEEN x.bx0 AND x.bx1 AND p.py BETWEEN x.by0 AND x.by1),
cls AS (
  SELECT c.br, c.zr,
         bool_or((e.x2 - e.x1) * (c.py - e.y1) - (c.px - e.x1) * (e.y2 - e.y1) = 0
                 AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
         sum(CASE WHEN (e.y1 > c.py) <> (e.y2 > c.py)
                   AND ((e.x2 - e.x1) * (c.py - e.y1) - (c.px - e.x1) * (e.y2 - e.y1)) * sign(e.y2 - e.y1) > 0
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM cand c JOIN edges e ON e.zr = c.zr
  GROUP BY c.br, c.zr)
SELECT z.* EXCLUDE (zr), b.* EXCLUDE (br, px, py{drop_point_geometry})
FROM cls JOIN z USING (zr) JOIN b USING (br)
WHERE {match}
"""

# Building points with their decoded lon / lat (px, py); null for null, empty or unreadable values.
BUILDING_POINTS_REFERENCE_SQL = """
SELECT * EXCLUDE (c), c[1] AS px, c[2] AS py
FROM (SELECT *, CAST(CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON)->'coordinates' AS DOUBLE[]) AS c
      FROM buildings WHERE {building_filter})
"""


ZONE_AGGREGATE_REFERENCE_SQL = """
WITH pairs AS ({pairs}),
g AS (SELECT DISTINCT zone_id, zone_name, geometry FROM zones WHERE {zone_filter}),
a AS (SELECT zone_id, zone_name, geometry, {agg} AS v FROM pairs GROUP BY zone_id, zone_name, geometry)
SELECT g.zone_id, g.zone_name, {final} AS agg_value
FROM g LEFT JOIN a ON g.zone_id = a.zone_id AND g.zone_name IS NOT DISTINCT FROM a.zone_name
  AND g.geometry IS NOT DISTINCT FROM a.geometry
"""

INTERIOR = "odd AND NOT on_edge"
REGION = "odd OR on_edge"


def points_in_polygons_reference_sql(polygons: str, points: str, match: str = INTERIOR,
                                     points_have_geometry: bool = True) -> str:
    return POINTS_IN_POLYGONS_REFERENCE_SQL.format(
        polygons=polygons, points=points, match=match,
        drop_point_geometry=", geometry" if points_have_geometry else "")


def building_zone_pairs_reference_sql(match: str = INTERIOR, zone_filter: str = "true",
                                      building_filter: str = "true") -> str:
    """(zone row, building row) pairs: zone columns, then building columns without the geometry."""
    return points_in_polygons_reference_sql(f"SELECT * FROM zones WHERE {zone_filter}",
                                            BUILDING_POINTS_REFERENCE_SQL.format(building_filter=building_filter),
                                            match)


def zone_aggregate_reference_sql(agg: str = "count", zone_filter: str = "true", building_filter: str = "true") -> str:
    exprs = {"count": ("count(*)", "CAST(coalesce(a.v, 0) AS INTEGER)"), "sum": ("sum(height_m)", "a.v"),
             "avg": ("avg(height_m)", "a.v"), "min": ("min(height_m)", "a.v"), "max": ("max(height_m)", "a.v"),
             "stddev": ("stddev_samp(height_m)", "a.v")}
    a, final = exprs[agg]
    return ZONE_AGGREGATE_REFERENCE_SQL.format(
        pairs=building_zone_pairs_reference_sql(INTERIOR, zone_filter, building_filter),
        zone_filter=zone_filter, agg=a, final=final)


COMMERCIAL = "lower(trim(type)) = 'commercial'"
RESIDENTIAL = "lower(trim(zone_type)) = 'residential'"
