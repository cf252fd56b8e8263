"""Writing results: GeoJSON features, bounded previews and named tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import as_geojson, geometry_refusal, point_xy

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def point_features(df: DataFrame, geometry_column: str = "geometry", properties: list[str] | None = None) -> Column:
    """GeoJSON Feature text per row of a point table, built in the JVM with ``to_json``.
    Null attribute values are written as JSON null; timestamps as ISO-8601 UTC."""
    props = properties if properties is not None else [c for c in df.columns if c != geometry_column]
    pt = point_xy(geometry_column)
    geom = F.when(pt.x.isNotNull(), F.struct(F.lit("Point").alias("type"), F.array(pt.x, pt.y).alias("coordinates")))
    feat = F.struct(F.lit("Feature").alias("type"), geom.alias("geometry"),
                    F.struct(*[F.col(f"`{c}`") for c in props]).alias("properties"))
    return F.to_json(feat, JSON_OPTIONS)


def shape_features(df: DataFrame, geometry_column: str = "geometry", properties: list[str] | None = None) -> Column:
    """GeoJSON Feature text for any geometry kind (geometry rendered by the codec). A geometry without a place, such
    as an empty polygon, is written as JSON null."""
    props = properties if properties is not None else [c for c in df.columns if c != geometry_column]
    gj = F.coalesce(F.when(geometry_refusal(geometry_column).isNull(), as_geojson(geometry_column)), F.lit("null"))
    pr = F.to_json(F.struct(*[F.col(f"`{c}`") for c in props]), JSON_OPTIONS) if props else F.lit("{}")
    return F.concat(F.lit('{"type": "Feature", "geometry": '), gj, F.lit(', "properties": '), pr, F.lit("}"))


def write_lines(df: DataFrame, column: str, folder: str, mode: str = "errorifexists") -> None:
    """Newline-delimited text written in parallel, one file per task."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(folder)


def feature_collection(features: DataFrame, feature_col: str, source_table: str, limit: int = 500) -> DataFrame:
    """One bounded FeatureCollection document with metadata; ``limit`` is from 1 to 5000.

    Only ``limit + 1`` rows are ever read, so the exact truncated flag costs no full scan."""
    if not 1 <= limit <= 5000:
        raise ValueError("limit must be from 1 to 5000")
    n = limit
    head = features.select(feature_col).limit(n + 1)
    rows = head.agg(F.collect_list(feature_col).alias("_f"))
    feats = F.slice(F.col("_f"), 1, n)
    count = F.size(feats)
    truncated = F.size(F.col("_f")) > n
    meta = F.to_json(F.struct(F.lit(source_table).alias("source_table"), count.alias("feature_count"),
                              truncated.alias("truncated")))
    doc = F.concat(F.lit('{"type": "FeatureCollection", "features": ['), F.array_join(feats, ", "),
                   F.lit('], "metadata": '), meta, F.lit("}"))
    return rows.select(doc.alias("collection"), count.cast("int").alias("feature_count"), truncated.alias("truncated"))


def preview(df: DataFrame, n: int = 5000, max_rows: int = 50000) -> DataFrame:
    """At most ``n`` rows of ``df`` plus an exact ``truncated`` flag (true only when rows were left
    out). Reads at most ``n + 1`` rows to decide."""
    if not 1 <= n <= max_rows:
        raise ValueError(f"n must be from 1 to {max_rows}")
    more = df.limit(n + 1).count() > n
    return df.limit(n).withColumn("truncated", F.lit(more))


def materialize(spark: SparkSession, df: DataFrame, result_name: str, namespace: str = "scratch",
                overwrite: bool = True) -> DataFrame:
    """Write ``df`` as table ``namespace.result_name`` and return (table_name, row_count).

    The namespace is created if missing. Rows are written to a new folder under the warehouse; only
    a complete write is then attached to the table name (a metadata change), so readers never see a
    half-written table and the previous version's files are left untouched. With
    ``overwrite=False`` an existing table is an error and stays unchanged, and so is always a managed
    table with other columns, because dropping it would delete its files. The row count is observed
    during the write."""
    full = f"`{namespace}`.`{result_name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    exists = spark.catalog.tableExists(f"{namespace}.{result_name}")
    if exists and not overwrite:
        raise ValueError(f"table {namespace}.{result_name} exists and overwrite is false")
    same = exists and spark.table(full).dtypes == df.dtypes
    if exists and not same and spark.catalog.getTable(f"{namespace}.{result_name}").tableType != "EXTERNAL":
        raise ValueError(f"managed table {namespace}.{result_name} has other columns; drop it first")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    location = f"{warehouse}/{namespace}.db/{result_name}/v-{uuid.uuid4().hex}"
    obs = Observation("materialize")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
    written = obs.get["rows"]
    if same:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        if exists:
            spark.sql(f"DROP TABLE {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
    out = spark.table(f"{namespace}.{result_name}").agg(F.count(F.lit(1)).alias("row_count"))
    return out.select(F.lit(f"{namespace}.{result_name}").alias("table_name"),
                      F.when(F.col("row_count") == F.lit(written), F.col("row_count")).cast("long").alias("row_count"))
