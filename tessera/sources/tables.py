"""Reading lakehouse tables stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw lakehouse tables of the spatial catalog, all in namespace ``raw``.
LAKEHOUSE_TABLES = ("pings", "buildings", "parcels", "parcel_changes", "roads", "zones", "geo_uploads")
RAW_NAMESPACE = "raw"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst pushes filters and column pruning into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
