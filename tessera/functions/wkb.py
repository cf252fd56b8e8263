"""WKB / WKT codec and ring-validity rules, used inside Arrow batches by the Spark functions.

A decoded geometry is ``(kind, parts)``: ``kind`` is the upper-case type name and ``parts`` is a
list of parts, each a list of rings (or lines, or single points) held as ``(n, 2)`` float arrays
with x = lon and y = lat. Points are parts with one one-vertex ring.
"""

from __future__ import annotations

import math
import re
import struct

import numpy as np

from tessera.functions.sweep import touching_boxes

# WKB geometry type codes of the 2-D simple features (ISO 19125).
TYPE_NAMES = {
    1: "POINT",
    2: "LINESTRING",
    3: "POLYGON",
    4: "MULTIPOINT",
    5: "MULTILINESTRING",
    6: "MULTIPOLYGON",
    7: "GEOMETRYCOLLECTION",
}
TYPE_CODES = {v: k for k, v in TYPE_NAMES.items()}
_MEMBER = {4: 1, 5: 2, 6: 3}


class GeometryError(ValueError):
    """A value that is not an acceptable geometry; ``reason`` is a short code."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _read(buf: bytes, off: int, allow_collection: bool):
    if off + 5 > len(buf):
        raise GeometryError("truncated")
    bo = buf[off]
    if bo == 1:
        e = "<"
    elif bo == 0:
        e = ">"
    else:
        raise GeometryError("bad_byte_order")
    (code,) = struct.unpack_from(e + "I", buf, off + 1)
    off += 5
    if code not in TYPE_NAMES or (code == 7 and not allow_collection):
        raise GeometryError("bad_type")
    dt = np.dtype(e + "f8")
    if code == 1:
        if off + 16 > len(buf):
            raise GeometryError("truncated")
        pt = np.frombuffer(buf, dtype=dt, count=2, offset=off).astype(np.float64).reshape(1, 2)
        return code, [[pt]], off + 16
    if code == 2:
        line, off = _read_points(buf, off, e, dt)
        return code, [[line]], off
    if code == 3:
        if off + 4 > len(buf):
            raise GeometryError("truncated")
        (nr,) = struct.unpack_from(e + "I", buf, off)
        off += 4
        rings = []
        for _ in range(nr):
            ring, off = _read_points(buf, off, e, dt)
            rings.append(ring)
        return code, [rings], off
    if off + 4 > len(buf):
        raise GeometryError("truncated")
    (n,) = struct.unpack_from(e + "I", buf, off)
    off += 4
    parts = []
    for _ in range(n):
        sub, subparts, off = _read(buf, off, allow_collection=(code == 7))
        if code != 7 and sub != _MEMBER[code]:
            raise GeometryError("bad_member")
        parts.extend(subparts)
    return code, parts, off


def _read_points(buf, off, e, dt):
    if off + 4 > len(buf):
        raise GeometryError("truncated")
    (n,) = struct.unpack_from(e + "I", buf, off)
    off += 4
    if n > (len(buf) - off) // 16:
        raise GeometryError("truncated")
    arr = np.frombuffer(buf, dtype=dt, count=2 * n, offset=off).astype(np.float64).reshape(n, 2)
    return arr, off + 16 * n


def decode_wkb(buf: bytes):
    """Decode WKB (either byte order) into ``(kind, parts)``; raise GeometryError otherwise."""
    if buf is None:
        raise GeometryError("null")
    buf = bytes(buf)
    code, parts, off = _read(buf, 0, allow_collection=True)
    if off != len(buf):
        raise GeometryError("extra_bytes")
    return TYPE_NAMES[code], parts


def _pack_points(out: list, arr: np.ndarray):
    out.append(struct.pack("<I", len(arr)))
    out.append(np.ascontiguousarray(arr, dtype="<f8").tobytes())


def encode_wkb(kind: str, parts) -> bytes:
    """Little-endian WKB of ``(kind, parts)``."""
    code = TYPE_CODES[kind]
    out: list = []
    _encode(out, code, parts)
    return b"".join(out)


def _encode(out, code, parts):
    out.append(struct.pack("<BI", 1, code))
    if code == 1:
        out.append(np.ascontiguousarray(parts[0][0][0], dtype="<f8").tobytes())
    elif code == 2:
        _pack_points(out, parts[0][0])
    elif code == 3:
        out.append(struct.pack("<I", len(parts[0])))
        for ring in parts[0]:
            _pack_points(out, ring)
    else:
        member = _MEMBER.get(code)
        out.append(struct.pack("<I", len(parts)))
        for p in parts:
            _encode(out, member, [p])


def point_wkb(x: float, y: float) -> bytes:
    return struct.pack("<BIdd", 1, 1, x, y)


def polygon_wkb(rings) -> bytes:
    return encode_wkb("POLYGON", [rings])


# ---------------------------------------------------------------- WKT

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_TOKEN = re.compile(r"\s*(?:(\()|(\))|(,)|(" + _NUM + r")|([A-Za-z]+)|(\S))")


def _tokens(text: str):
    pos = 0
    out = []
    n = len(text)
    while pos < n:
        m = _TOKEN.match(text, pos)
        if m is None:
            if text[pos:].strip() == "":
                break
            raise GeometryError("syntax")
        if m.group(4) is not None and out and isinstance(out[-1], float) and m.start(4) == pos:
            raise GeometryError("syntax")  # two numbers without white space between them
        pos = m.end()
        if m.group(1):
            out.append("(")
        elif m.group(2):
            out.append(")")
        elif m.group(3):
            out.append(",")
        elif m.group(4) is not None:
            out.append(float(m.group(4)))
        elif m.group(5):
            out.append(m.group(5).upper())
        elif m.group(6):
            raise GeometryError("syntax")
    return out


class _Cursor:
    def __init__(self, toks):
        self.t = toks
        self.i = 0

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else None

    def take(self, want=None):
        tok = self.peek()
        if tok is None:
            raise GeometryError("truncated")
        if want is not None and tok != want:
            raise GeometryError("syntax")
        self.i += 1
        return tok


def _check_vertex(c: _Cursor, vals: list) -> None:
    nxt = c.peek()
    if nxt is None:
        raise GeometryError("truncated")
    if isinstance(nxt, str) and nxt not in ("(", ")", ","):
        raise GeometryError("non_numeric")
    if len(vals) != 2:
        raise GeometryError("dimension" if vals else "syntax")


def _coord_list(c: _Cursor) -> np.ndarray:
    c.take("(")
    pts = []
    while True:
        vals = []
        while isinstance(c.peek(), float):
            vals.append(c.take())
        _check_vertex(c, vals)
        pts.append(vals)
        tok = c.take()
        if tok == ")":
            break
        if tok != ",":
            raise GeometryError("syntax")
    return np.asarray(pts, dtype=np.float64)


def _nested(c: _Cursor, depth: int):
    if depth == 0:
        return _coord_list(c)
    c.take("(")
    items = []
    while True:
        items.append(_nested(c, depth - 1))
        tok = c.take()
        if tok == ")":
            break
        if tok != ",":
            raise GeometryError("syntax")
    return items


def _multipoint(c: _Cursor):
    # MULTIPOINT accepts both "(1 2, 3 4)" and "((1 2), (3 4))".
    c.take("(")
    parts = []
    while True:
        if c.peek() == "(":
            pt = _coord_list(c)
            if len(pt) != 1:
                raise GeometryError("syntax")
        else:
            vals = []
            while isinstance(c.peek(), float):
                vals.append(c.take())
            _check_vertex(c, vals)
            pt = np.asarray([vals], dtype=np.float64)
        parts.append([pt])
        tok = c.take()
        if tok == ")":
            break
        if tok != ",":
            raise GeometryError("syntax")
    return parts


def parse_wkt(text: str):
    """Parse 2-D WKT text (optional ``SRID=4326;`` prefix) into ``(kind, parts)``."""
    if text is None or text.strip() == "":
        raise GeometryError("blank")
    s = text.strip()
    m = re.match(r"(?i)^SRID\s*=\s*(\d+)\s*;", s)
    if m:
        if m.group(1) != "4326":
            raise GeometryError("srid")
        s = s[m.end():]
    toks = _tokens(s)
    c = _Cursor(toks)
    kind = c.take()
    if not isinstance(kind, str) or kind in ("(", ")", ","):
        raise GeometryError("syntax")
    if kind == "GEOMETRYCOLLECTION":
        raise GeometryError("collection")
    if kind not in TYPE_CODES:
        raise GeometryError("bad_type")
    nxt = c.peek()
    if nxt in ("Z", "M", "ZM"):
        raise GeometryError("dimension")
    if nxt == "EMPTY":
        raise GeometryError("empty")
    if kind == "POINT":
        pt = _coord_list(c)
        if len(pt) != 1:
            raise GeometryError("syntax")
        parts = [[pt]]
    elif kind == "LINESTRING":
        parts = [[_coord_list(c)]]
    elif kind == "POLYGON":
        parts = [_nested(c, 1)]
    elif kind == "MULTIPOINT":
        parts = _multipoint(c)
    elif kind == "MULTILINESTRING":
        parts = [[ln] for ln in _nested(c, 1)]
    else:
        parts = _nested(c, 2)
    if c.peek() is not None:
        raise GeometryError("syntax")
    return kind, parts


# ---------------------------------------------------------------- properties and rules


def all_rings(parts):
    for p in parts:
        for r in p:
            yield r


def vertex_count(parts) -> int:
    return int(sum(len(r) for r in all_rings(parts)))


def bbox(parts):
    """(xmin, ymin, xmax, ymax) over finite vertices, or None."""
    arrs = [r for r in all_rings(parts) if len(r)]
    if not arrs:
        return None
    v = np.concatenate(arrs)
    v = v[np.isfinite(v).all(axis=1)]
    if not len(v):
        return None
    return float(v[:, 0].min()), float(v[:, 1].min()), float(v[:, 0].max()), float(v[:, 1].max())


def is_empty(parts) -> bool:
    arrs = [r for r in all_rings(parts)]
    if not arrs or sum(len(r) for r in arrs) == 0:
        return True
    return any(not np.isfinite(r).all() for r in arrs)


def coordinate_range_ok(parts) -> bool:
    for r in all_rings(parts):
        if len(r) and (np.abs(r[:, 0]).max() > 180.0 or np.abs(r[:, 1]).max() > 90.0):
            return False
    return True


def _segments_touch(p1, p2, q1, q2):
    """Vectorised closed-segment intersection test; inputs are (m, 2) arrays."""
    def orient(a, b, c):
        return np.sign((b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1]) - (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0]))

    def on(a, b, c):
        return (
            (np.minimum(a[:, 0], b[:, 0]) <= c[:, 0]) & (c[:, 0] <= np.maximum(a[:, 0], b[:, 0]))
            & (np.minimum(a[:, 1], b[:, 1]) <= c[:, 1]) & (c[:, 1] <= np.maximum(a[:, 1], b[:, 1]))
        )

    o1, o2, o3, o4 = orient(p1, p2, q1), orient(p1, p2, q2), orient(q1, q2, p1), orient(q1, q2, p2)
    hit = (o1 * o2 < 0) & (o3 * o4 < 0)
    hit |= (o1 == 0) & on(p1, p2, q1)
    hit |= (o2 == 0) & on(p1, p2, q2)
    hit |= (o3 == 0) & on(q1, q2, p1)
    hit |= (o4 == 0) & on(q1, q2, p2)
    return hit


def ring_self_intersects(ring: np.ndarray) -> bool:
    """True when two non-adjacent edges of a closed ring share a point, or adjacent ones overlap."""
    v = ring
    m = len(v) - 1
    if m < 3:
        return False
    a, b = v[:-1], v[1:]
    # adjacent edges (i, i+1) and the wrap-around pair (last, first) overlap when they fold back.
    nxt = np.roll(np.arange(m), -1)
    ab = b - a
    bc = b[nxt] - a[nxt]
    cross = ab[:, 0] * bc[:, 1] - ab[:, 1] * bc[:, 0]
    dot = ab[:, 0] * bc[:, 0] + ab[:, 1] * bc[:, 1]
    nonzero = (np.abs(ab).sum(axis=1) > 0) & (np.abs(bc).sum(axis=1) > 0)
    if np.any((cross == 0) & (dot < 0) & nonzero):
        return True
    for i, j in touching_boxes(np.minimum(a, b), np.maximum(a, b)):
        i, j = np.minimum(i, j), np.maximum(i, j)
        apart = (j - i > 1) & ~((i == 0) & (j == m - 1))
        i, j = i[apart], j[apart]
        if len(i) and _segments_touch(a[i], b[i], a[j], b[j]).any():
            return True
    return False


def validity_reason(kind: str, parts):
    """First failed rule among empty / unclosed_ring / too_few_points / zero_length / self_intersection."""
    if is_empty(parts):
        return "empty"
    if kind in ("POLYGON", "MULTIPOLYGON"):
        rings = list(all_rings(parts))
        for r in rings:
            if not np.array_equal(r[0], r[-1]):
                return "unclosed_ring"
        for r in rings:
            if len(r) < 4:
                return "too_few_points"
        for r in rings:
            if ring_self_intersects(r):
                return "self_intersection"
        return None
    if kind in ("LINESTRING", "MULTILINESTRING"):
        lines = list(all_rings(parts))
        for ln in lines:
            if len(ln) < 2:
                return "too_few_points"
        for ln in lines:
            if np.all(ln == ln[0]):
                return "zero_length"
        return None
    return None


def close_rings(parts):
    """Rings with the closing vertex appended where it is missing (a ring read as closed)."""
    out = []
    for p in parts:
        rings = []
        for r in p:
            if len(r) and not np.array_equal(r[0], r[-1]):
                r = np.vstack([r, r[:1]])
            rings.append(r)
        out.append(rings)
    return out


def fmt_num(v: float) -> str:
    """Shortest text that reads back as the same double."""
    if math.isfinite(v) and v == int(v) and abs(v) < 1e16:
        return str(int(v))
    return repr(float(v))


def to_wkt(kind: str, parts) -> str:
    def coords(r):
        return "(" + ", ".join(f"{fmt_num(x)} {fmt_num(y)}" for x, y in r) + ")"

    if kind == "POINT":
        x, y = parts[0][0][0]
        return f"POINT ({fmt_num(x)} {fmt_num(y)})"
    if kind == "LINESTRING":
        return "LINESTRING " + coords(parts[0][0])
    if kind == "POLYGON":
        return "POLYGON (" + ", ".join(coords(r) for r in parts[0]) + ")"
    if kind == "MULTIPOINT":
        return "MULTIPOINT (" + ", ".join(coords(p[0]) for p in parts) + ")"
    if kind == "MULTILINESTRING":
        return "MULTILINESTRING (" + ", ".join(coords(p[0]) for p in parts) + ")"
    if kind == "MULTIPOLYGON":
        return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(coords(r) for r in p) + ")" for p in parts) + ")"
    raise GeometryError("bad_type")


def to_geojson_obj(kind: str, parts):
    def coords(r):
        return [[float(x), float(y)] for x, y in r]

    if kind == "POINT":
        x, y = parts[0][0][0]
        return {"type": "Point", "coordinates": [float(x), float(y)]}
    if kind == "LINESTRING":
        return {"type": "LineString", "coordinates": coords(parts[0][0])}
    if kind == "POLYGON":
        return {"type": "Polygon", "coordinates": [coords(r) for r in parts[0]]}
    if kind == "MULTIPOINT":
        return {"type": "MultiPoint", "coordinates": [coords(p[0])[0] for p in parts]}
    if kind == "MULTILINESTRING":
        return {"type": "MultiLineString", "coordinates": [coords(p[0]) for p in parts]}
    if kind == "MULTIPOLYGON":
        return {"type": "MultiPolygon", "coordinates": [[coords(r) for r in p] for p in parts]}
    raise GeometryError("bad_type")
