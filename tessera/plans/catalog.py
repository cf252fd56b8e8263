"""Discovery, profiling, previews, exports and materialization over the lakehouse tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile as P
from tessera.operators import sinks as K
from tessera.plans.common import load
from tessera.plans.zone_stats import zone_building_count
from tessera.session import scratch_path
from tessera.sources.tables import LAKEHOUSE_TABLES, RAW_NAMESPACE


def _raw_tables(spark: SparkSession, folder: str) -> dict:
    return {(RAW_NAMESPACE, t): load(spark, folder, t) for t in LAKEHOUSE_TABLES}


def lakehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the seven raw tables: type, geometry flag, counts, geometry kinds and extent."""
    return P.catalog_profile(_raw_tables(spark, folder)).drop("position")


def lakehouse_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    return P.namespaces(P.catalog_profile(_raw_tables(spark, folder), with_geometry=False))


def raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return P.tables_in(P.catalog_profile(_raw_tables(spark, folder), with_geometry=False), RAW_NAMESPACE)


def upload_columns(spark: SparkSession, folder: str) -> DataFrame:
    prof = P.catalog_profile({(RAW_NAMESPACE, "geo_uploads"): load(spark, folder, "geo_uploads")},
                             with_geometry=False)
    return P.columns_of(prof, RAW_NAMESPACE, "geo_uploads")


def parcel_geometry_search(spark: SparkSession, folder: str) -> DataFrame:
    prof = P.catalog_profile(_raw_tables(spark, folder), with_geometry=False)
    return P.search(prof, "ParCel", "GEOM", geometry_only=True)


def _sample_size(n: int) -> int:
    if not 1 <= n <= 100:
        raise ValueError("n must be from 1 to 100")
    return n


def building_sample(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A few rows of buildings, all columns (n from 1 to 100)."""
    return load(spark, folder, "buildings").limit(_sample_size(n))


def upload_sample_without_geometry(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = load(spark, folder, "geo_uploads")
    return t.drop(*P.geometry_columns(t)).limit(_sample_size(n))


def ping_preview(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    return K.preview(load(spark, folder, "pings"), n)


def materialize_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.materialize(spark, zone_building_count(spark, folder), "zone_building_counts", "scratch", True)


def building_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each building row as a GeoJSON Feature (point geometry, every other column as a property)."""
    b = load(spark, folder, "buildings")
    return b.select("building_id", K.point_features(b).alias("feature"))


def export_building_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the building features as newline-delimited GeoJSON files, in parallel, and return the lines
    written. ``out`` is by default a new folder in the session's shared folder."""
    out = out or scratch_path(spark, f"features-{uuid.uuid4().hex}")
    K.write_lines(building_features(spark, folder), "feature", out)
    building = F.get_json_object("value", "$.properties.building_id").cast("long")
    return spark.read.text(out).select(building.alias("building_id"), F.col("value").alias("feature"))


def zone_feature_collection(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    z = load(spark, folder, "zones")
    feats = z.select(K.shape_features(z).alias("feature"))
    return K.feature_collection(feats, "feature", "zones", limit)
