"""WKB / WKT codec round trips and validity rules (no Spark needed)."""

import numpy as np
import pytest

from tessera.functions import wkb as W


def test_point_roundtrip_both_byte_orders():
    le = W.point_wkb(-97.5, 30.25)
    assert len(le) == 21
    kind, parts = W.decode_wkb(le)
    assert kind == "POINT" and parts[0][0].tolist() == [[-97.5, 30.25]]
    be = bytes([0]) + (1).to_bytes(4, "big") + np.array([-97.5, 30.25], dtype=">f8").tobytes()
    assert W.decode_wkb(be)[1][0][0].tolist() == [[-97.5, 30.25]]


def test_polygon_roundtrip_and_bbox():
    ring = np.array([[0, 0], [4, 0], [4, 3], [0, 3], [0, 0]], dtype=float)
    hole = np.array([[1, 1], [2, 1], [2, 2], [1, 1]], dtype=float)
    b = W.polygon_wkb([ring, hole])
    kind, parts = W.decode_wkb(b)
    assert kind == "POLYGON" and len(parts[0]) == 2
    assert W.bbox(parts) == (0.0, 0.0, 4.0, 3.0)
    assert W.encode_wkb(kind, parts) == b


@pytest.mark.parametrize("bad", [b"", b"\x02\x01\x00\x00\x00", W.point_wkb(1, 2)[:-1], W.point_wkb(1, 2) + b"\x00"])
def test_undecodable(bad):
    with pytest.raises(W.GeometryError):
        W.decode_wkb(bad)


def test_wkt_parse_variants():
    k, p = W.parse_wkt("  srid=4326;point ( 1.5   2 ) ")
    assert k == "POINT" and p[0][0].tolist() == [[1.5, 2.0]]
    k, p = W.parse_wkt("MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))")
    assert k == "MULTIPOLYGON" and len(p) == 2
    k, p = W.parse_wkt("MULTIPOINT (1 2, 3 4)")
    assert k == "MULTIPOINT" and len(p) == 2
    for bad, reason in [("POINT EMPTY", "empty"), ("POINT Z (1 2 3)", "dimension"), ("POINT (1 2 3)", "dimension"),
                        ("LINESTRING (1 2, 3", "truncated"), ("GEOMETRYCOLLECTION (POINT (1 2))", "collection"),
                        ("POINT (a b)", "non_numeric"), ("", "blank")]:
        with pytest.raises(W.GeometryError) as e:
            W.parse_wkt(bad)
        assert e.value.reason == reason, bad


def test_wkt_render_reads_back():
    line = np.array([[-97.123456789012345, 30.1], [-97.2, 30.3]])
    text = W.to_wkt("LINESTRING", [[line]])
    k, p = W.parse_wkt(text)
    assert np.array_equal(p[0][0], line)


def test_validity_rules():
    sq = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]], dtype=float)
    assert W.validity_reason("POLYGON", [[sq]]) is None
    assert W.validity_reason("POLYGON", [[sq[:-1]]]) == "unclosed_ring"
    assert W.validity_reason("POLYGON", [[np.array([[0, 0], [1, 0], [0, 0]], float)]]) == "too_few_points"
    bow = np.array([[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]], dtype=float)
    assert W.validity_reason("POLYGON", [[bow]]) == "self_intersection"
    collinear = np.array([[0, 0], [0.5, 0], [1, 0], [1, 1], [0, 1], [0, 0]], dtype=float)
    assert W.validity_reason("POLYGON", [[collinear]]) is None
    assert W.validity_reason("LINESTRING", [[np.array([[1, 1], [1, 1]], float)]]) == "zero_length"
    assert W.validity_reason("POINT", [[np.array([[np.nan, np.nan]])]]) == "empty"
