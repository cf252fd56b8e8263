"""Bulk ingest of raw uploads into canonical geometry tables, with a rejects table.

Every upload row is handled once, in Arrow batches: the format (trimmed, lower-cased) picks the rule;
WKT text is parsed, WKB blobs are decoded in either byte order, lon/lat pairs are checked; accepted
geometries are re-encoded as little-endian WKB with their bounding box and vertex count. A refused
upload gets the code of the first rule it failed. Accepted and refused uploads partition the
distinct upload ids.

GPS pings are cleaned with column expressions only (no Python): one row per message id, impossible
fixes quarantined, web-mercator coordinates and the event date added.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import wkb as W
from tessera.functions.geometry import merc_x_sql, merc_y_sql, utc_date_sql
from tessera.session import spread

FORMATS = ("wkt", "wkb", "lonlat")

CANON_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("geometry", T.BinaryType()),
    T.StructField("xmin", T.DoubleType()), T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()), T.StructField("ymax", T.DoubleType()),
    T.StructField("n_vertices", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def _check_rules(kind: str, parts) -> None:
    """Shared acceptance rules for parsed WKT and decoded WKB."""
    if kind == "GEOMETRYCOLLECTION":
        raise W.GeometryError("collection")
    rings = list(W.all_rings(parts))
    if not rings or sum(len(r) for r in rings) == 0:
        raise W.GeometryError("empty")
    for r in rings:
        if not np.isfinite(r).all():
            raise W.GeometryError("non_finite")
    if kind in ("LINESTRING", "MULTILINESTRING"):
        if any(len(r) < 2 for r in rings):
            raise W.GeometryError("short_line")
    if kind in ("POLYGON", "MULTIPOLYGON"):
        for p in parts:
            if not p:
                raise W.GeometryError("empty")
        for r in rings:
            if len(r) < 4:
                raise W.GeometryError("short_ring")
        for r in rings:
            if not np.array_equal(r[0], r[-1]):
                raise W.GeometryError("unclosed_ring")
    if not W.coordinate_range_ok(parts):
        raise W.GeometryError("out_of_range")


def canonical_record(fmt: str, wkt, wkb):
    """(kind, little-endian WKB, bbox..., n_vertices, reason) for one WKT or WKB upload."""
    try:
        if fmt == "wkt":
            kind, parts = W.parse_wkt(wkt)
        elif fmt == "wkb":
            if wkb is None:
                raise W.GeometryError("null")
            kind, parts = W.decode_wkb(wkb)
        else:
            raise W.GeometryError("unsupported_format")
        _check_rules(kind, parts)
    except W.GeometryError as e:
        return (None, None, None, None, None, None, None, f"{fmt}_{e.reason}")
    bb = W.bbox(parts)
    return (kind, W.encode_wkb(kind, parts), bb[0], bb[1], bb[2], bb[3], W.vertex_count(parts), None)


@F.pandas_udf(CANON_TYPE)
def _canonical_udf(fmt: pd.Series, wkt: pd.Series, wkb: pd.Series) -> pd.DataFrame:
    recs = [canonical_record(f, t, b) for f, t, b in zip(fmt, wkt, wkb)]
    return pd.DataFrame(recs, columns=[f.name for f in CANON_TYPE.fields])


@F.pandas_udf(T.BinaryType())
def point_wkb_udf(lon: pd.Series, lat: pd.Series) -> pd.Series:
    """21-byte little-endian WKB POINT for each (lon, lat), built as one numpy buffer per batch."""
    n = len(lon)
    buf = np.zeros((n, 21), dtype=np.uint8)
    buf[:, 0] = 1
    buf[:, 1] = 1
    xy = np.stack([lon.to_numpy(dtype=np.float64), lat.to_numpy(dtype=np.float64)], axis=1).astype("<f8")
    buf[:, 5:21] = xy.view(np.uint8).reshape(n, 16)
    out = pd.Series([bytes(r) for r in buf], dtype=object)
    out[lon.isna().to_numpy() | lat.isna().to_numpy()] = None
    return out


def _distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload id (rows sharing an id are copies) with the normalized format."""
    return spread(uploads.dropDuplicates(["upload_id"]), force=True).withColumn("_fmt", F.lower(F.trim("format")))


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Every distinct upload with its verdict: accepted columns or a refusal reason."""
    u = _distinct_uploads(uploads)
    lon, lat = F.col("lon"), F.col("lat")
    finite = (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
              & (F.abs(lon) != F.lit(float("inf"))) & (F.abs(lat) != F.lit(float("inf"))))
    lonlat_reason = (F.when(lon.isNull() | lat.isNull(), "lonlat_null")
                     .when(~finite, "lonlat_non_finite")
                     .when((F.abs(lon) > 180) | (F.abs(lat) > 90), "lonlat_out_of_range"))
    geo = u.where(F.col("_fmt").isin("wkt", "wkb")).withColumn("_c", _canonical_udf("_fmt", "wkt", "wkb"))
    geo = geo.select("upload_id", "format", "_fmt", "lon", "lat", "props", "_c.*")
    ll = (u.where(F.col("_fmt") == "lonlat")
          .select("upload_id", "format", "_fmt", "lon", "lat", "props",
                  F.lit("POINT").alias("kind"), F.lit(None).cast("binary").alias("geometry"),
                  lon.alias("xmin"), lat.alias("ymin"), lon.alias("xmax"), lat.alias("ymax"),
                  F.lit(1).alias("n_vertices"), lonlat_reason.alias("reason")))
    other = (u.where(~F.col("_fmt").isin(*FORMATS) | F.col("_fmt").isNull())
             .select("upload_id", "format", "_fmt", "lon", "lat", "props",
                     *[F.lit(None).cast(f.dataType).alias(f.name) for f in CANON_TYPE.fields
                       if f.name != "reason"],
                     F.lit("unsupported_format").alias("reason")))
    return geo.unionByName(ll).unionByName(other)


def _geometries(verdicts: DataFrame, upload_format: str) -> DataFrame:
    return verdicts.where((F.col("_fmt") == upload_format) & F.col("reason").isNull()).select(
        "upload_id", "kind", "geometry", "xmin", "ymin", "xmax", "ymax", "n_vertices")


def accepted_wkt(uploads: DataFrame) -> DataFrame:
    return _geometries(decode_uploads(uploads), "wkt")


def accepted_wkb(uploads: DataFrame) -> DataFrame:
    return _geometries(decode_uploads(uploads), "wkb")


def _refuse_constant(name: str):
    raise ValueError(name)


@F.pandas_udf(T.BooleanType())
def _is_json_object(texts: pd.Series) -> pd.Series:
    """Whether a text is one JSON object and nothing else."""
    def check(text) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=_refuse_constant), dict)
        except (TypeError, ValueError, RecursionError):
            return False

    return texts.map(check).astype(bool)


def _points(verdicts: DataFrame) -> DataFrame:
    return verdicts.where((F.col("_fmt") == "lonlat") & F.col("reason").isNull()).select(
        "upload_id", "lon", "lat", point_wkb_udf("lon", "lat").alias("geometry"),
        F.when(_is_json_object("props"), F.col("props")).alias("props"))


def accepted_lonlat(uploads: DataFrame) -> DataFrame:
    return _points(decode_uploads(uploads))


def _rejects(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNotNull()).select("upload_id", "format", "reason")


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    return _rejects(decode_uploads(uploads))


def write_ingest(uploads: DataFrame, out_folder: str, mode: str = "errorifexists") -> None:
    """Write the canonical tables (geometries by format, points) and the rejects table side by side.
    The verdicts are computed once and persisted to the shared checkpoint folder first."""
    verdicts = decode_uploads(uploads).checkpoint()
    base = out_folder.rstrip("/")
    for upload_format in ("wkt", "wkb"):
        _geometries(verdicts, upload_format).write.mode(mode).parquet(f"{base}/geometries/format={upload_format}")
    _points(verdicts).write.mode(mode).parquet(f"{base}/points")
    _rejects(verdicts).write.mode(mode).parquet(f"{base}/rejects")


# ---------------------------------------------------------------- GPS pings

PING_REFUSAL_SQL = """CASE
  WHEN lon IS NULL OR lat IS NULL THEN 'null_coordinate'
  WHEN isnan(lon) OR isnan(lat) OR abs(lon) = double('inf') OR abs(lat) = double('inf') THEN 'non_finite'
  WHEN lat < -90 OR lat > 90 THEN 'lat_out_of_range'
  WHEN lon < -180 OR lon > 180 THEN 'lon_out_of_range'
  WHEN lon = 0 AND lat = 0 THEN 'null_island'
END"""

CLEAN_PING_COLUMNS = ["ping_id", "device_id", "ts", "received_at", "lon", "lat", "provider", "speed_kmh",
                      "x", "y", "event_date"]


def classify_pings(pings: DataFrame, dedupe: bool = True) -> DataFrame:
    """Pings (one per message id when ``dedupe``) with a refusal reason (null when kept) and the
    cleaned columns."""
    p = pings.dropDuplicates(["ping_id"]) if dedupe else pings
    return p.selectExpr(
        "ping_id", "device_id", "ts", "received_at", "lon", "lat",
        "lower(trim(provider)) AS provider",
        "IF(speed_kmh < 0, CAST(NULL AS DOUBLE), speed_kmh) AS speed_kmh",
        f"{merc_x_sql('lon')} AS x", f"{merc_y_sql('lat')} AS y",
        f"{utc_date_sql('ts')} AS event_date", f"{PING_REFUSAL_SQL} AS reason")


def clean_pings(pings: DataFrame) -> DataFrame:
    """The clean ping table: one row per ping_id, impossible fixes removed."""
    return classify_pings(pings).where(F.col("reason").isNull()).select(*CLEAN_PING_COLUMNS)


def write_clean_pings(pings: DataFrame, out_folder: str, mode: str = "errorifexists") -> None:
    """Write clean pings partitioned by event_date and the quarantine (ping_id, reason).

    Each date goes to a few tasks, not to all of them, so that it has few files; adaptive execution splits dates
    that are too large for one and joins small ones."""
    c = classify_pings(pings).checkpoint()
    base = out_folder.rstrip("/")
    c.where(F.col("reason").isNull()).select(*CLEAN_PING_COLUMNS).hint("rebalance", "event_date") \
        .write.mode(mode).partitionBy("event_date").parquet(f"{base}/clean")
    c.where(F.col("reason").isNotNull()).select("ping_id", "reason").write.mode(mode).parquet(f"{base}/quarantine")
