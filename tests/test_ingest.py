"""Bulk ingest: made-up uploads with every kind of defect, and the partition law on real uploads."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.functions import wkb as W
from tessera.sources import ingest as I

SCHEMA = ("upload_id long, batch_id long, source string, format string, wkt string, wkb binary, "
          "lon double, lat double, props string, uploaded_at timestamp")

# Uploads made up for the test: valid and deliberately broken WKT, WKB and lon/lat values.
UPLOADS = [
    (1, "wkt", " srid=4326; point ( -97.5  30.25 )", None, None, None, '{"a": 1}'),
    (2, "WKT ", "POLYGON((0 0, 1 0, 1 1, 0 0))", None, None, None, None),
    (3, "wkt", "POLYGON((0 0, 1 0, 1 1, 0 1))", None, None, None, None),          # not closed
    (4, "wkt", "LINESTRING(0 0)", None, None, None, None),                        # one vertex
    (5, "wkt", "POINT Z (1 2 3)", None, None, None, None),
    (6, "wkt", "   ", None, None, None, None),
    (7, "wkt", "POINT (200 10)", None, None, None, None),                         # lon out of range
    (8, "wkb", None, W.point_wkb(-97.1, 30.2), None, None, None),
    (9, "wkb", None, bytes([0]) + (1).to_bytes(4, "big") + np.array([-97.1, 30.2], ">f8").tobytes(), None, None, None),
    (10, "wkb", None, W.point_wkb(-97.1, 30.2)[:-3], None, None, None),           # truncated
    (11, "wkb", None, bytes([2]) + W.point_wkb(1, 2)[1:], None, None, None),      # bad byte order
    (12, "wkb", None, W.point_wkb(float("nan"), float("nan")), None, None, None),  # POINT EMPTY
    (13, "lonlat", None, None, -97.3, 30.1, "not json"),
    (14, "lonlat", None, None, None, 30.1, None),
    (15, "lonlat", None, None, 0.0, 0.0, '{"k": "v"}'),
    (16, "lonlat", None, None, -97.3, 95.0, None),
    (17, "geojson", None, None, None, None, None),                                # unsupported format
    (1, "wkt", " srid=4326; point ( -97.5  30.25 )", None, None, None, '{"a": 1}'),  # repeated row
]


@pytest.fixture(scope="module")
def uploads(spark):
    import datetime as dt

    rows = [(u, 1, "test", f, t, b, lo, la, p, dt.datetime(2026, 1, 1)) for u, f, t, b, lo, la, p in UPLOADS]
    return spark.createDataFrame(rows, SCHEMA)


def test_accepted_and_refused(uploads):
    wkt = {r.upload_id: r for r in I.accepted_wkt(uploads).collect()}
    wkb = {r.upload_id: r for r in I.accepted_wkb(uploads).collect()}
    ll = {r.upload_id: r for r in I.accepted_lonlat(uploads).collect()}
    rej = {r.upload_id: r.reason for r in I.rejected_uploads(uploads).collect()}
    assert set(wkt) == {1, 2} and set(wkb) == {8, 9} and set(ll) == {13, 15}
    assert set(rej) == {3, 4, 5, 6, 7, 10, 11, 12, 14, 16, 17}
    assert all(rej.values())
    assert wkt[1].kind == "POINT" and wkt[1].geometry == W.point_wkb(-97.5, 30.25)
    assert wkt[2].n_vertices == 4 and (wkt[2].xmin, wkt[2].ymax) == (0.0, 1.0)
    assert wkb[9].geometry == W.point_wkb(-97.1, 30.2)  # big-endian input re-encoded little-endian
    assert ll[13].props is None and ll[15].props == '{"k": "v"}'
    assert ll[15].geometry == W.point_wkb(0.0, 0.0)


def test_partition_law_on_uploads(spark, sf01):
    up = spark.read.parquet(f"{sf01}/geo_uploads.parquet")
    ids = []
    for df in (I.accepted_wkt(up), I.accepted_wkb(up), I.accepted_lonlat(up), I.rejected_uploads(up)):
        ids += [r[0] for r in df.select("upload_id").collect()]
    every = set(pq.read_table(f"{sf01}/geo_uploads.parquet", columns=["upload_id"]).column(0).to_pylist())
    assert len(ids) == len(set(ids)) and set(ids) == every


def test_clean_pings_rules(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 23, 59)
    rows = [(1, 7, t, t, -97.5, 30.2, None, -1.0, None, " GPS "), (1, 7, t, t, -97.5, 30.2, None, -1.0, None, " GPS "),
            (2, 7, t, t, 0.0, 0.0, None, 5.0, None, "gps"), (3, 7, t, t, None, 30.0, None, 5.0, None, "gps"),
            (4, 7, t, t, -97.5, 95.0, None, 5.0, None, "gps")]
    pings = spark.createDataFrame(rows, "ping_id long, device_id long, ts timestamp, received_at timestamp, "
                                        "lon double, lat double, accuracy_m double, speed_kmh double, "
                                        "heading_deg double, provider string")
    out = I.clean_pings(pings).collect()
    assert [r.ping_id for r in out] == [1]
    assert out[0].provider == "gps" and out[0].speed_kmh is None and str(out[0].event_date) == "2026-03-01"
    assert out[0].x == pytest.approx(6378137.0 * np.radians(-97.5))
