"""Ingest jobs over the raw uploads and GPS pings.

Each job writes its tables below ``out`` (by default a new folder in the session's shared folder) and
returns one of them, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.common import load
from tessera.session import scratch_path
from tessera.sources import ingest as I


def _ingested(spark: SparkSession, folder: str, out: str | None, table: str) -> DataFrame:
    out = out or scratch_path(spark, f"ingest-{uuid.uuid4().hex}")
    I.write_ingest(load(spark, folder, "geo_uploads"), out)
    return spark.read.parquet(f"{out}/{table}")


def wkt_geometries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _ingested(spark, folder, out, "geometries/format=wkt")


def wkb_geometries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _ingested(spark, folder, out, "geometries/format=wkb")


def lonlat_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _ingested(spark, folder, out, "points")


def upload_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _ingested(spark, folder, out, "rejects")


def clean_pings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean pings, partitioned by event date; refused ones go to the quarantine beside them."""
    out = out or scratch_path(spark, f"pings-{uuid.uuid4().hex}")
    pings = load(spark, folder, "pings")
    I.write_clean_pings(pings, out)
    return spark.read.schema(I.clean_pings(pings).schema).parquet(f"{out}/clean").select(*I.CLEAN_PING_COLUMNS)


# Clean pings: one row per ping_id, impossible fixes removed, normalized provider and speed,
# web-mercator coordinates and the UTC event date.
CLEAN_PINGS_REFERENCE_SQL = """
SELECT ping_id, device_id, ts, received_at, lon, lat, lower(trim(provider)) AS provider,
       CASE WHEN speed_kmh < 0 THEN NULL ELSE speed_kmh END AS speed_kmh,
       6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y,
       CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM (SELECT DISTINCT ON (ping_id) * FROM pings)
WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lon = 0 AND lat = 0)
"""
