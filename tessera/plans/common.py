"""Small building blocks shared by the named jobs: loading, decoding and one-row-per-key reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import point_xy, shape
from tessera.session import ship_package, spread
from tessera.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, name)


def with_point(df: DataFrame, geom: str = "geometry", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add lon / lat decoded from a WKB point column (null when null, empty or unreadable)."""
    return (spread(df).withColumn("_pt", point_xy(geom))
            .withColumn(lon, F.col("_pt.x")).withColumn(lat, F.col("_pt.y")).drop("_pt"))


def with_shape(df: DataFrame, geom: str = "geometry", name: str = "shape") -> DataFrame:
    return spread(df).withColumn(name, shape(geom))


def norm_text(col: str):
    """Trimmed, lower-cased text (null stays null)."""
    return F.lower(F.trim(F.col(col)))


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first row under ``order``.

    Uses ``max_by`` over a struct instead of a window so that the reduction runs as a partial
    aggregate before the shuffle; a hot key is combined on the map side and never lands whole in one
    task.
    """
    cols = [c for c in df.columns if c not in keys]
    rank = F.struct(*order, *[F.col(c) for c in cols])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank)
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])
