"""Geometry as Spark columns.

Stored geometries are WKB. A column is decoded once, in Arrow batches, into a ``shape`` struct of
flat arrays that Spark's own higher-order functions can walk:

    kind   STRING          upper-case type name; NULL when the value does not decode
    xs, ys ARRAY<DOUBLE>   all vertices in stored order (x = lon, y = lat); polygon rings are closed
    rid    ARRAY<INT>      ring (or line, or point) number of each vertex
    rpart  ARRAY<INT>      part number of each ring
    nverts INT             vertices as stored (closing vertices added on read not counted)
    xmin, ymin, xmax, ymax DOUBLE   bounding box over finite vertices
    status STRING          NULL, or 'unreadable' / 'empty'

An edge is a pair of consecutive vertices with the same ``rid``. Predicates and distances below are
SQL expressions over these arrays, so they run inside the JVM without Python.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import wkb as W

EARTH_RADIUS = 6378137.0  # spherical web-mercator radius (EPSG:3857), metres

SHAPE_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("xs", T.ArrayType(T.DoubleType())),
        T.StructField("ys", T.ArrayType(T.DoubleType())),
        T.StructField("rid", T.ArrayType(T.IntegerType())),
        T.StructField("rpart", T.ArrayType(T.IntegerType())),
        T.StructField("nverts", T.IntegerType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

_EMPTY_F = np.zeros(0, dtype=np.float64)
_EMPTY_I = np.zeros(0, dtype=np.int32)


def shape_record(buf):
    """Python form of one ``shape`` value (a dict), or None for a null input."""
    if buf is None:
        return None
    try:
        kind, parts = W.decode_wkb(buf)
    except W.GeometryError:
        return {"kind": None, "xs": _EMPTY_F, "ys": _EMPTY_F, "rid": _EMPTY_I, "rpart": _EMPTY_I,
                "nverts": 0, "xmin": None, "ymin": None, "xmax": None, "ymax": None, "status": "unreadable"}
    return shape_from_parts(kind, parts)


def shape_from_parts(kind, parts):
    nverts = W.vertex_count(parts)
    empty = W.is_empty(parts)
    closed = W.close_rings(parts) if kind in ("POLYGON", "MULTIPOLYGON", "GEOMETRYCOLLECTION") else parts
    rings = []
    rpart = []
    for pi, p in enumerate(closed):
        for r in p:
            rings.append(r)
            rpart.append(pi)
    if rings:
        v = np.concatenate(rings) if len(rings) > 1 else rings[0]
        rid = np.repeat(np.arange(len(rings), dtype=np.int32), [len(r) for r in rings])
    else:
        v = np.zeros((0, 2))
        rid = _EMPTY_I
    bb = W.bbox(parts)
    return {
        "kind": kind,
        "xs": np.ascontiguousarray(v[:, 0]),
        "ys": np.ascontiguousarray(v[:, 1]),
        "rid": rid,
        "rpart": np.asarray(rpart, dtype=np.int32),
        "nverts": nverts,
        "xmin": bb[0] if bb else None,
        "ymin": bb[1] if bb else None,
        "xmax": bb[2] if bb else None,
        "ymax": bb[3] if bb else None,
        "status": "empty" if empty else None,
    }


def _records_frame(records, schema: T.StructType) -> pd.DataFrame:
    cols = {f.name: [None if r is None else r[f.name] for r in records] for f in schema.fields}
    return pd.DataFrame(cols)


@F.pandas_udf(SHAPE_TYPE)
def _shape_udf(s: pd.Series) -> pd.DataFrame:
    recs = [shape_record(b) for b in s]
    df = _records_frame(recs, SHAPE_TYPE)
    # a null geometry gives a null struct, not a struct of nulls
    nulls = s.isna().to_numpy()
    if nulls.any():
        df = df.astype(object)
        df.loc[nulls, :] = None
    return df


def shape(col) -> Column:
    """Decode a WKB column into the ``shape`` struct (null for null input)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), _shape_udf(c))


def point_record(buf):
    if buf is None or len(buf) != 21:
        return None
    bo = buf[0]
    if bo not in (0, 1):
        return None
    e = "<" if bo == 1 else ">"
    code = int.from_bytes(bytes(buf[1:5]), "little" if bo == 1 else "big")
    if code != 1:
        return None
    x, y = np.frombuffer(bytes(buf[5:21]), dtype=np.dtype(e + "f8"))
    if not (np.isfinite(x) and np.isfinite(y)):
        return None
    return float(x), float(y)


@F.pandas_udf(POINT_TYPE)
def _point_udf(s: pd.Series) -> pd.DataFrame:
    xs = np.full(len(s), np.nan)
    ys = np.full(len(s), np.nan)
    ok = np.zeros(len(s), dtype=bool)
    for i, b in enumerate(s):
        r = point_record(b)
        if r is not None:
            xs[i], ys[i] = r
            ok[i] = True
    df = pd.DataFrame({"x": xs, "y": ys})
    if not ok.all():
        df = df.astype(object)
        df.loc[~ok, :] = None
    return df


def point_xy(col) -> Column:
    """Decode a WKB POINT column to struct<x, y>; null when null, empty, non-point or unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return _point_udf(c)


# ---------------------------------------------------------------- web mercator


def merc_x(lon) -> Column:
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def merc_y(lat) -> Column:
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(np.pi / 4) + F.radians(lat) / F.lit(2.0)))


def merc_x_sql(lon: str) -> str:
    return f"(6378137.0D * radians({lon}))"


def merc_y_sql(lat: str) -> str:
    return f"(6378137.0D * ln(tan(pi() / 4.0D + radians({lat}) / 2.0D)))"


def inv_lon(x) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    return F.degrees(x / F.lit(EARTH_RADIUS))


def inv_lat(y) -> Column:
    y = F.col(y) if isinstance(y, str) else y
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(np.pi / 2))


def merc_point(lon: float, lat: float):
    """Web-mercator coordinates of one literal point, computed on the driver."""
    x = EARTH_RADIUS * np.radians(lon)
    y = EARTH_RADIUS * np.log(np.tan(np.pi / 4 + np.radians(lat) / 2))
    return float(x), float(y)


def utc_date_sql(ts: str) -> str:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return f"to_date(to_utc_timestamp({ts}, current_timezone()))"


def inverse_point(x: float, y: float):
    """lon / lat of one web-mercator point, computed on the driver."""
    return (float(np.degrees(x / EARTH_RADIUS)),
            float(np.degrees(2 * np.arctan(np.exp(y / EARTH_RADIUS)) - np.pi / 2)))


# ---------------------------------------------------------------- predicates (SQL expressions)


def pip_sql(s: str, px: str, py: str) -> str:
    """Point-in-shape code: 2 inside (even-odd over all rings and parts), 1 on an edge, 0 outside,
    NULL when the shape or the point is missing. ``s`` is a shape-struct expression.

    The crossing test compares signs of a cross product instead of dividing, so no division by zero
    can occur under ANSI mode, and the bounding box short-circuits the edge loop.
    """
    xi, yi, xj, yj = f"{s}.xs[i]", f"{s}.ys[i]", f"{s}.xs[i + 1]", f"{s}.ys[i + 1]"
    cross = f"(({xj} - {xi}) * ({py} - {yi}) - ({px} - {xi}) * ({yj} - {yi}))"
    return f"""(CASE
      WHEN {s} IS NULL OR {s}.kind IS NULL OR {s}.status IS NOT NULL OR {px} IS NULL OR {py} IS NULL THEN NULL
      WHEN NOT ({px} >= {s}.xmin AND {px} <= {s}.xmax AND {py} >= {s}.ymin AND {py} <= {s}.ymax) THEN 0
      WHEN size({s}.xs) < 2 THEN 0
      ELSE aggregate(sequence(0, size({s}.xs) - 2), named_struct('c', false, 'e', false),
        (a, i) -> IF({s}.rid[i] != {s}.rid[i + 1], a, named_struct(
          'c', a.c != ((({yi} > {py}) != ({yj} > {py})) AND ({cross} * signum({yj} - {yi}) > 0)),
          'e', a.e OR ({cross} = 0
                 AND {px} BETWEEN least({xi}, {xj}) AND greatest({xi}, {xj})
                 AND {py} BETWEEN least({yi}, {yj}) AND greatest({yi}, {yj})))),
        a -> IF(a.e, 1, IF(a.c, 2, 0)))
    END)"""


def pip_code(s: str, px: str, py: str) -> Column:
    return F.expr(pip_sql(s, px, py))


def seg_distance_sql(xs: str, ys: str, rid: str, px: str, py: str) -> str:
    """Smallest planar distance from (px, py) to any edge of the vertex arrays; a line whose
    vertices are all equal (or a single vertex) acts as a point."""
    xi, yi, xj, yj = f"{xs}[i]", f"{ys}[i]", f"{xs}[i + 1]", f"{ys}[i + 1]"
    dx, dy = f"({xj} - {xi})", f"({yj} - {yi})"
    ll = f"({dx} * {dx} + {dy} * {dy})"
    t = f"greatest(0.0D, least(1.0D, (({px} - {xi}) * {dx} + ({py} - {yi}) * {dy}) / {ll}))"
    seg = (f"IF({ll} = 0.0D, hypot({px} - {xi}, {py} - {yi}), "
           f"hypot({px} - ({xi} + {t} * {dx}), {py} - ({yi} + {t} * {dy})))")
    return f"""(CASE WHEN {xs} IS NULL OR size({xs}) = 0 OR {px} IS NULL OR {py} IS NULL THEN NULL
      WHEN size({xs}) = 1 THEN hypot({px} - {xs}[0], {py} - {ys}[0])
      ELSE aggregate(sequence(0, size({xs}) - 2), CAST('Infinity' AS DOUBLE),
        (a, i) -> IF({rid}[i] != {rid}[i + 1], least(a, hypot({px} - {xi}, {py} - {yi})), least(a, {seg})),
        a -> least(a, hypot({px} - {xs}[size({xs}) - 1], {py} - {ys}[size({ys}) - 1])))
    END)"""


def project_shape_sql(s: str) -> tuple[str, str]:
    """Web-mercator vertex arrays of a shape, as SQL expressions."""
    return (f"transform({s}.xs, v -> 6378137.0D * radians(v))",
            f"transform({s}.ys, v -> 6378137.0D * ln(tan(pi() / 4.0D + radians(v) / 2.0D)))")


# ---------------------------------------------------------------- rendering and validity


@F.pandas_udf(T.StringType())
def _wkt_udf(s: pd.Series) -> pd.Series:
    out = []
    for b in s:
        try:
            out.append(W.to_wkt(*W.decode_wkb(b)) if b is not None else None)
        except W.GeometryError:
            out.append(None)
    return pd.Series(out, dtype=object)


def as_wkt(col) -> Column:
    return _wkt_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _geojson_udf(s: pd.Series) -> pd.Series:
    out = []
    for b in s:
        try:
            out.append(json.dumps(W.to_geojson_obj(*W.decode_wkb(b))) if b is not None else None)
        except W.GeometryError:
            out.append(None)
    return pd.Series(out, dtype=object)


def as_geojson(col) -> Column:
    return _geojson_udf(F.col(col) if isinstance(col, str) else col)


def validity_of(buf):
    """First failing check of a stored geometry, or None when it is valid."""
    if buf is None:
        return "null"
    try:
        kind, parts = W.decode_wkb(buf)
    except W.GeometryError:
        return "unreadable"
    return W.validity_reason(kind, parts)


def _validities(s: pd.Series) -> pd.Series:
    return pd.Series([validity_of(b) for b in s], dtype=object)


@F.pandas_udf(T.StringType())
def _validity_udf(s: pd.Series) -> pd.Series:
    return _validities(s)


_VALIDITY_ONCE = F.pandas_udf(_validities, T.StringType()).asNondeterministic()


def validity(col) -> Column:
    """'null', 'unreadable', 'empty', 'unclosed_ring', 'too_few_points', 'zero_length',
    'self_intersection', or null for a valid geometry."""
    return _validity_udf(F.col(col) if isinstance(col, str) else col)


def validity_once(col) -> Column:
    """As :func:`validity`, but the optimizer may neither repeat it nor move it, with a filter on its result, to before the
    rows are spread over the cluster."""
    return _VALIDITY_ONCE(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _kind_udf(s: pd.Series) -> pd.Series:
    out = []
    for b in s:
        if b is None:
            out.append(None)
            continue
        try:
            out.append(W.decode_wkb(b)[0])
        except W.GeometryError:
            out.append("UNREADABLE")
    return pd.Series(out, dtype=object)


def geometry_kind(col) -> Column:
    """Upper-case WKB type name, 'UNREADABLE' when the value does not decode, null for null."""
    return _kind_udf(F.col(col) if isinstance(col, str) else col)


def _refusal(buf) -> str | None:
    if buf is None:
        return "null"
    try:
        _, parts = W.decode_wkb(buf)
    except W.GeometryError:
        return "unreadable"
    vertices = [r for r in W.all_rings(parts) if len(r)]
    if not vertices:
        return "empty"
    return None if all(np.isfinite(r).all() for r in vertices) else "non_finite"


@F.pandas_udf(T.StringType())
def geometry_refusal(geometries: pd.Series) -> pd.Series:
    """Why a stored geometry can't be used: null, unreadable, empty or non_finite; null if it can."""
    return pd.Series([_refusal(b) for b in geometries], dtype=object)
