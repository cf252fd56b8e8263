"""Building jobs: current record per building, nearest-neighbour searches, proximity pairs and
density clusters, all in web-mercator metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import merc_x, merc_y
from tessera.operators.graph import connected_components
from tessera.operators.nearest import k_nearest_join, k_nearest_to_point
from tessera.operators.sinks import materialize
from tessera.operators.spatial_join import point_pairs_within
from tessera.plans.common import latest_per_key, load, norm_text, with_point

BUILDING_COLUMNS = ["building_id", "parcel_id", "name", "type", "height_m", "floors", "geometry", "source", "updated_at"]


def current_buildings_of(b: DataFrame) -> DataFrame:
    """One row per building_id: the latest survey (updated_at, then source, then height_m, null lowest)."""
    return latest_per_key(b.select(*BUILDING_COLUMNS), ["building_id"],
                          [F.col("updated_at"), F.col("source"), F.col("height_m")]).select(*BUILDING_COLUMNS)


def current_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return current_buildings_of(load(spark, folder, "buildings"))


def write_current_buildings(spark: SparkSession, folder: str, namespace: str = "curated") -> DataFrame:
    """Overwrite the table ``buildings_current`` and return it. Readers see the old rows until all new ones are written."""
    materialize(spark, current_buildings(spark, folder), "buildings_current", namespace)
    return spark.table(f"{namespace}.buildings_current")


def located_mercator(b: DataFrame) -> DataFrame:
    p = with_point(b)
    return p.withColumn("x", merc_x("lon")).withColumn("y", merc_y("lat"))


def nearest_buildings(spark: SparkSession, folder: str, lon: float = -97.65, lat: float = 30.27, k: int = 5,
                      max_distance: float | None = None, building_type: str | None = None) -> DataFrame:
    b = load(spark, folder, "buildings").select("building_id", "type", "geometry")
    if building_type is not None:
        b = b.where(norm_text("type") == building_type)
    m = located_mercator(b)
    top = k_nearest_to_point(m, "x", "y", lon, lat, k, max_distance)
    return top.select("rank", "building_id", "distance_meters")


def nearest_five(spark, folder):
    return nearest_buildings(spark, folder)


def nearest_five_within_400(spark, folder):
    return nearest_buildings(spark, folder, lon=-97.70, lat=30.20, k=5, max_distance=400.0)


def nearest_five_medical(spark, folder):
    return nearest_buildings(spark, folder, building_type="medical")


def building_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    cur = located_mercator(current_buildings(spark, folder).select("building_id", "geometry"))
    return k_nearest_join(cur.where(F.col("x").isNotNull()), "building_id", "x", "y", k)


def building_pairs_within(spark: SparkSession, folder: str, d: float = 25.0) -> DataFrame:
    """Pairs of building rows (left id < right id) within mercator distance ``d``; repeats multiply."""
    if d <= 0:
        raise ValueError("distance must be > 0")
    m = located_mercator(load(spark, folder, "buildings").select("building_id", "geometry")).where(F.col("x").isNotNull())
    left = m.select("building_id", F.col("x").alias("lx"), F.col("y").alias("ly"))
    right = m.select(F.col("building_id").alias("right_building_id"), F.col("x").alias("rx"), F.col("y").alias("ry"))
    pairs = point_pairs_within(left, right, ("lx", "ly"), ("rx", "ry"), d)
    return (pairs.where(F.col("building_id") < F.col("right_building_id"))
            .select("building_id", "right_building_id", F.hypot(F.col("lx") - F.col("rx"), F.col("ly") - F.col("ry"))
                    .alias("distance_meters")))


def dbscan(points: DataFrame, key: str, x: str, y: str, eps: float, min_points: int) -> DataFrame:
    """DBSCAN over keyed points: (key, cluster_id, is_core).

    Identical locations are collapsed first (one row with a multiplicity), so a spot holding many
    points costs one row, not a quadratic number of pairs. Neighbouring locations come from a grid
    equi-join with cells of size ``eps``; a location is core when the multiplicities within ``eps``
    (itself included) reach ``min_points``; clusters are connected components of core-core links,
    named by their smallest key; a border location joins its nearest core's cluster (ties to the
    smaller cluster)."""
    p = points.select(F.col(key).alias("id"), F.col(x).alias("px"), F.col(y).alias("py"))
    loc = p.groupBy("px", "py").agg(F.min("id").alias("lid"), F.count(F.lit(1)).alias("w")).checkpoint()
    left = loc.select("lid", F.col("px").alias("lx"), F.col("py").alias("ly"))
    right = loc.select(F.col("lid").alias("nid"), F.col("px").alias("rx"), F.col("py").alias("ry"), F.col("w").alias("nw"))
    pairs = point_pairs_within(left, right, ("lx", "ly"), ("rx", "ry"), eps) \
        .select("lid", "nid", "nw", F.hypot(F.col("lx") - F.col("rx"), F.col("ly") - F.col("ry")).alias("d")).checkpoint()
    deg = pairs.groupBy("lid").agg(F.sum("nw").alias("deg"))
    core = deg.where(F.col("deg") >= min_points).select("lid").checkpoint()
    core_edges = (pairs.where(F.col("lid") < F.col("nid")).join(core, "lid", "left_semi")
                  .join(core.select(F.col("lid").alias("nid")), "nid", "left_semi")
                  .select(F.col("lid").alias("src"), F.col("nid").alias("dst")))
    comp = connected_components(core.select(F.col("lid").alias("id")), core_edges, "id") \
        .select(F.col("id").alias("lid"), F.col("component").alias("cluster_id"))
    core_lab = comp.select(F.col("lid").alias("nid"), F.col("cluster_id").alias("ncl"))
    border = (pairs.join(core, "lid", "left_anti").join(core_lab, "nid")
              .groupBy("lid").agg(F.min(F.struct("d", "ncl")).alias("_b"))
              .select("lid", F.col("_b.ncl").alias("cluster_id")))
    labels = comp.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    located = p.join(loc.select("px", "py", "lid"), ["px", "py"])
    return (located.join(labels, "lid", "left")
            .select(F.col("id").alias(key), "cluster_id", F.coalesce("is_core", F.lit(False)).alias("is_core")))


def building_clusters(spark: SparkSession, folder: str, eps: float = 30.0, min_points: int = 5) -> DataFrame:
    cur = located_mercator(current_buildings(spark, folder).select("building_id", "geometry")).where(F.col("x").isNotNull())
    return dbscan(cur, "building_id", "x", "y", eps, min_points)


# One row per building: latest updated_at, then greatest source, then greatest height (null lowest).
CURRENT_BUILDINGS_REFERENCE_SQL = """
SELECT building_id, parcel_id, name, type, height_m, floors, geometry, source, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY building_id
                                   ORDER BY updated_at DESC, source DESC, height_m DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM buildings))
WHERE rn = 1
"""

# Pairs of building rows (left id < right id) within 25 web-mercator metres.
PAIRS_WITHIN_REFERENCE_SQL = """
WITH p AS (SELECT building_id, CAST(CAST(try(st_asgeojson(st_geomfromwkb(geometry))) AS JSON)->'coordinates'
                                    AS DOUBLE[]) AS c FROM buildings),
m AS (SELECT building_id, 6378137.0 * radians(c[1]) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(c[2]) / 2)) AS y
      FROM p WHERE isfinite(c[1]) AND isfinite(c[2]))
SELECT a.building_id, b.building_id AS right_building_id, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance_meters
FROM m a JOIN m b ON a.building_id < b.building_id
  AND abs(a.x - b.x) <= 25 AND abs(a.y - b.y) <= 25 AND sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 25
"""
