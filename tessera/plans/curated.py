"""The nightly run that turns all raw tables into curated ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import geometry_refusal
from tessera.operators.sinks import materialize
from tessera.plans.buildings import current_buildings
from tessera.plans.cadastre import current_parcels
from tessera.plans.common import load
from tessera.session import ensure_checkpoint_dir, spread
from tessera.sources.ingest import CLEAN_PING_COLUMNS, classify_pings, decode_uploads, point_wkb_udf

# Curated tables with the raw tables they are made of.
SOURCES = {"pings": ("pings",), "buildings": ("buildings",), "parcels": ("parcels", "parcel_changes"), "roads": ("roads",),
           "zones": ("zones",), "uploads": ("geo_uploads",)}


def _checked_features(spark: SparkSession, folder: str, table: str, key: str) -> tuple[DataFrame, DataFrame]:
    rows = load(spark, folder, table)
    judged = spread(rows.dropDuplicates([key]), force=True).withColumn("_reason", geometry_refusal("geometry")).checkpoint()
    return judged.where("_reason is null").select(rows.columns), judged.where("_reason is not null").select(F.col(key).alias("id"), F.col("_reason").alias("reason"))


def refresh_curated_tables(spark: SparkSession, folder: str, namespace: str = "curated") -> DataFrame:
    """Build and write every curated table, and the table ``rejects`` (table_name, id, reason) with what was refused.
    Returns per table the raw rows read, the rows written and the distinct ids refused.

    Each table is written in full before readers see it in place of the former one, so a run that fails leaves whole
    tables and can simply be repeated; a second run on the same data gives the same tables."""
    ensure_checkpoint_dir(spark)
    pings = classify_pings(load(spark, folder, "pings")).checkpoint()
    uploads = decode_uploads(load(spark, folder, "geo_uploads")).checkpoint()
    roads, refused_roads = _checked_features(spark, folder, "roads", "road_id")
    zones, refused_zones = _checked_features(spark, folder, "zones", "zone_id")
    geometry = F.when(F.col("_fmt") == "lonlat", point_wkb_udf("lon", "lat")).otherwise(F.col("geometry"))
    tables = {
        "pings": pings.where("reason is null").select(*CLEAN_PING_COLUMNS),
        "buildings": current_buildings(spark, folder),
        "parcels": current_parcels(spark, folder),
        "roads": roads,
        "zones": zones,
        "uploads": uploads.where("reason is null").select("upload_id", geometry.alias("geometry")),
    }
    refused = {
        "pings": pings.where("reason is not null").select(F.col("ping_id").alias("id"), "reason"),
        "roads": refused_roads,
        "zones": refused_zones,
        "uploads": uploads.where("reason is not null").select(F.col("upload_id").alias("id"), "reason"),
    }
    rejects = reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("table_name"), "id", "reason") for name, rows in refused.items()))
    for name, rows in {**tables, "rejects": rejects}.items():
        materialize(spark, rows, name, namespace)

    def counted(name: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), *(F.lit(int(c == column)).alias(c) for c in ("rows_read", "rows_written", "ids_refused")))

    # every table has a row that counts nothing, so that an empty one is reported too
    parts = [spark.createDataFrame([(name, 0, 0, 0) for name in SOURCES], "table_name string, rows_read int, rows_written int, ids_refused int")]
    for name, sources in SOURCES.items():
        parts += [counted(name, load(spark, folder, source), "rows_read") for source in sources]
        parts.append(counted(name, spark.table(f"{namespace}.{name}"), "rows_written"))
        parts.append(counted(name, spark.table(f"{namespace}.rejects").where(F.col("table_name") == name), "ids_refused"))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        *(F.sum(c).alias(c) for c in ("rows_read", "rows_written", "ids_refused")))
