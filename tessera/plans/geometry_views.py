"""Per-row geometry views and whole-table summaries: envelopes, projections, text renderings,
type histograms, extents and a one-pass table profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import as_geojson, as_wkt, geometry_kind, merc_x, merc_y
from tessera.operators.aggregate import extent
from tessera.plans.common import load, norm_text, with_point, with_shape


def parcel_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each parcel row (all vertices, closing ones included); null when the geometry
    is null, empty or unreadable."""
    p = with_shape(load(spark, folder, "parcels").select("parcel_id", "geometry"))
    ok = F.col("shape.kind").isNotNull() & F.col("shape.status").isNull()
    return p.select("parcel_id", *[F.when(ok, F.col(f"shape.{c}")).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])


def building_mercator(spark: SparkSession, folder: str) -> DataFrame:
    """Building points projected to web-mercator metres (x, y); null for unlocated points."""
    b = with_point(load(spark, folder, "buildings").select("building_id", "geometry"))
    return b.select("building_id", merc_x("lon").alias("x"), merc_y("lat").alias("y"))


def road_wkt(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "roads").select("road_id", as_wkt("geometry").alias("wkt"))


def zone_geojson(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "zones").select("zone_id", as_geojson("geometry").alias("geojson"))


def geometry_type_counts(spark: SparkSession, folder: str, table: str = "parcels") -> DataFrame:
    """Rows per geometry type (UNREADABLE for values that do not decode), null geometry skipped."""
    t = load(spark, folder, table).select("geometry").where(F.col("geometry").isNotNull())
    return (t.groupBy(geometry_kind("geometry").alias("geom_type")).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("geom_type")))


def road_extent(spark: SparkSession, folder: str) -> DataFrame:
    return extent(with_shape(load(spark, folder, "roads").select("geometry")))


def medical_building_extent(spark: SparkSession, folder: str) -> DataFrame:
    b = load(spark, folder, "buildings").where(norm_text("type") == "medical").select("geometry")
    b = with_point(b)
    return b.agg(F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
                 F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"))


def table_profile(df: DataFrame, geometry_column: str = "geometry") -> DataFrame:
    """One pass: rows, columns, null / non-null geometry and the extent of decodable geometries."""
    d = with_shape(df.select(geometry_column), geometry_column, "_s")
    s = F.col("_s")
    ok = s.isNotNull() & s.kind.isNotNull()
    return d.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count(F.col(geometry_column)).alias("non_null_geom"),
        F.sum(F.col(geometry_column).isNull().cast("long")).alias("null_geom"),
        F.min(F.when(ok, s.xmin)).alias("min_lon"), F.min(F.when(ok, s.ymin)).alias("min_lat"),
        F.max(F.when(ok, s.xmax)).alias("max_lon"), F.max(F.when(ok, s.ymax)).alias("max_lat"),
    ).withColumn("null_geom", F.coalesce("null_geom", F.lit(0)).cast("long"))


def building_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    return table_profile(load(spark, folder, "buildings"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

# Building points in web-mercator metres; null where the point is missing, empty or unreadable.
MERCATOR_REFERENCE_SQL = """
WITH p AS (SELECT building_id, CAST(CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON)->'coordinates'
                                    AS DOUBLE[]) AS c FROM buildings)
SELECT building_id,
       CASE WHEN isfinite(c[1]) AND isfinite(c[2]) THEN 6378137.0 * radians(c[1]) END AS x,
       CASE WHEN isfinite(c[1]) AND isfinite(c[2]) THEN 6378137.0 * ln(tan(pi() / 4 + radians(c[2]) / 2)) END AS y
FROM p
"""

# All vertices of a polygon / line table's geometries as lists of [x, y].
_VERTICES_SQL = """
SELECT *, CASE gj->>'type'
    WHEN 'Point' THEN [CAST(gj->'coordinates' AS DOUBLE[])]
    WHEN 'LineString' THEN CAST(gj->'coordinates' AS DOUBLE[][])
    WHEN 'Polygon' THEN flatten(CAST(gj->'coordinates' AS DOUBLE[][][]))
    WHEN 'MultiLineString' THEN flatten(CAST(gj->'coordinates' AS DOUBLE[][][]))
    WHEN 'MultiPolygon' THEN flatten(flatten(CAST(gj->'coordinates' AS DOUBLE[][][][]))) END AS pts
FROM (SELECT *, CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON) AS gj FROM {table} WHERE {filter})
"""

ENVELOPE_REFERENCE_SQL = """
SELECT parcel_id, list_min(list_transform(pts, lambda p: p[1])) AS xmin, list_min(list_transform(pts, lambda p: p[2])) AS ymin,
       list_max(list_transform(pts, lambda p: p[1])) AS xmax, list_max(list_transform(pts, lambda p: p[2])) AS ymax
FROM (""" + _VERTICES_SQL.format(table="parcels", filter="true") + ")"

_EXTENT_SQL = """
SELECT min(v[1]) AS min_lon, min(v[2]) AS min_lat, max(v[1]) AS max_lon, max(v[2]) AS max_lat
FROM (SELECT unnest(pts) AS v FROM ({vertices}))
WHERE isfinite(v[1]) AND isfinite(v[2])
"""
ROAD_EXTENT_REFERENCE_SQL = _EXTENT_SQL.format(vertices=_VERTICES_SQL.format(table="roads", filter="true"))
MEDICAL_EXTENT_REFERENCE_SQL = _EXTENT_SQL.format(
    vertices=_VERTICES_SQL.format(table="buildings", filter="lower(trim(type)) = 'medical'"))

BUILDING_TABLE_STATS_REFERENCE_SQL = """
WITH e AS (""" + _EXTENT_SQL.format(vertices=_VERTICES_SQL.format(table="buildings", filter="true")) + """)
SELECT (SELECT count(*) FROM buildings) AS row_count, 9 AS column_count,
       (SELECT count(geometry) FROM buildings) AS non_null_geom,
       (SELECT count(*) - count(geometry) FROM buildings) AS null_geom,
       e.min_lon, e.min_lat, e.max_lon, e.max_lat
FROM e
"""

# Parcel rows per geometry type (upper-case WKB names), unreadable values counted apart.
GEOMETRY_TYPES_REFERENCE_SQL = """
SELECT coalesce(upper(replace(replace(replace(gj->>'type', 'Multi', 'MULTI'), 'String', 'STRING'),
                              'Collection', 'COLLECTION')), 'UNREADABLE') AS geom_type,
       count(*) AS cnt
FROM (SELECT CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON) AS gj FROM parcels WHERE geometry IS NOT NULL)
GROUP BY 1
"""
