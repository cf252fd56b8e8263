"""Spatial filters against a literal geometry or point (the parameter is parsed once on the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import wkb as W
from tessera.functions.geometry import inverse_point, merc_point, merc_x, merc_y, pip_sql
from tessera.functions.literals import literal_parts, literal_shape


def points_in_literal(df: DataFrame, lon: str, lat: str, wkt: str, mode: str = "interior") -> DataFrame:
    """Rows whose point lies in the literal polygon: strictly inside (``interior``) or inside or on an
    edge (``region``). The polygon's box is checked first as plain comparisons that Spark can push
    toward the scan; the exact even-odd test runs only on rows inside the box."""
    x0, y0, x1, y1 = W.bbox(literal_parts(wkt)[1])
    q = df.where(F.col(lon).between(x0, x1) & F.col(lat).between(y0, y1)).withColumn("_q", literal_shape(wkt))
    code = F.expr(pip_sql("_q", lon, lat))
    cond = code == 2 if mode == "interior" else code >= 1
    return q.where(cond).drop("_q")


def shapes_containing_point(df: DataFrame, shape_col: str, lon: float, lat: float) -> DataFrame:
    """Rows whose shape contains the point strictly (inside by even-odd, not on an edge)."""
    code = F.expr(pip_sql(shape_col, f"CAST({lon!r} AS DOUBLE)", f"CAST({lat!r} AS DOUBLE)"))
    return df.where(code == 2)


def within_distance(df: DataFrame, lon: str, lat: str, p_lon: float, p_lat: float, d: float) -> DataFrame:
    """Rows within web-mercator distance ``d`` (inclusive) of a point, with ``distance_meters``.
    A lon/lat box that surely contains the circle is tested first (cheap, pushdown-friendly)."""
    px, py = merc_point(p_lon, p_lat)
    lo_lon, lo_lat = inverse_point(px - d, py - d)
    hi_lon, hi_lat = inverse_point(px + d, py + d)
    pad = 1e-9
    box = ((F.col(lon) >= lo_lon - pad) & (F.col(lon) <= hi_lon + pad)
           & (F.col(lat) >= lo_lat - pad) & (F.col(lat) <= hi_lat + pad))
    dist = F.hypot(merc_x(lon) - F.lit(px), merc_y(lat) - F.lit(py))
    return df.where(box).withColumn("distance_meters", dist).where(F.col("distance_meters") <= F.lit(float(d)))


def boxes_meeting(df: DataFrame, shape_col: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    s = F.col(shape_col)
    ok = s.isNotNull() & s.kind.isNotNull() & s.xmin.isNotNull()
    return df.where(ok & (s.xmin <= xmax) & (s.xmax >= xmin) & (s.ymin <= ymax) & (s.ymax >= ymin))
