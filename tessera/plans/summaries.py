"""Summary reports built on the operators: building density per zone, road length per class and
time spent by devices in zones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import wkb as W
from tessera.functions.geometry import project_shape_sql
from tessera.functions.kernels import mercator_rings, polygon_area
from tessera.plans.common import load, norm_text, with_shape
from tessera.plans.pings import zone_visits
from tessera.plans.zone_stats import zone_building_aggregate
from tessera.session import spread


@F.pandas_udf(T.DoubleType())
def mercator_area(s: pd.Series) -> pd.Series:
    """Even-odd area of a polygon WKB in web-mercator square metres (null if not a polygon)."""
    out = []
    for b in s:
        try:
            kind, parts = W.decode_wkb(b)
            ok = kind in ("POLYGON", "MULTIPOLYGON") and not W.is_empty(parts)
            out.append(polygon_area(mercator_rings(list(W.all_rings(W.close_rings(parts))))) if ok else None)
        except (W.GeometryError, TypeError):
            out.append(None)
    return pd.Series(out, dtype=object)


def zone_building_density(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings strictly inside each zone per square kilometre of the zone (web-mercator area)."""
    counts = zone_building_aggregate(spark, folder, "count")
    z = spread(load(spark, folder, "zones").select("zone_id", "zone_name", "geometry"))
    areas = z.select("zone_id", "zone_name", mercator_area("geometry").alias("area_m2")) \
        .groupBy("zone_id", "zone_name").agg(F.max("area_m2").alias("area_m2"))
    out = counts.groupBy("zone_id", "zone_name").agg(F.sum("agg_value").cast("long").alias("n_buildings"))
    return out.join(areas, ["zone_id", "zone_name"], "left").select(
        "zone_id", "zone_name", "n_buildings", (F.col("area_m2") / 1e6).alias("area_km2"),
        (F.col("n_buildings") / (F.col("area_m2") / 1e6)).alias("buildings_per_km2"))


def road_length_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roads and their total web-mercator length per road class (trimmed, lower-cased)."""
    r = load(spark, folder, "roads").where(F.col("geometry").isNotNull()).dropDuplicates(["road_id"])
    r = with_shape(r.select("road_id", "road_class", "geometry")).where(F.col("shape.kind").isNotNull()
                                                                         & F.col("shape.status").isNull())
    mx, my = project_shape_sql("shape")
    r = r.select("road_class", F.col("shape.rid").alias("rid"), F.expr(mx).alias("mx"), F.expr(my).alias("my"))
    length = F.expr("""aggregate(sequence(1, greatest(size(mx) - 1, 1)), 0.0D, (acc, i) ->
        acc + IF(i < size(mx) AND rid[i] = rid[i - 1], hypot(mx[i] - mx[i - 1], my[i] - my[i - 1]), 0.0D))""")
    return (r.withColumn("length_m", length).groupBy(norm_text("road_class").alias("road_class"))
            .agg(F.count(F.lit(1)).alias("n_roads"), F.sum("length_m").alias("length_m")))


def device_zone_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and total time spent (first to last ping of each visit) per device and zone."""
    v = zone_visits(spark, folder)
    return v.groupBy("device_id", "zone_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.sum(F.col("exit_ts").cast("double") - F.col("enter_ts").cast("double")).alias("dwell_seconds"),
        F.sum("n_pings").alias("n_pings"))
