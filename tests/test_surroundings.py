"""Distance, coverage and network jobs on small made-up maps, against loops over everything."""

import heapq
import math
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import numpy as np
import pytest
from tessera.functions import wkb as W
from tessera.functions.geometry import inverse_point, merc_point
from tessera.operators.changelog import history_as_of, state_as_of
from tessera.operators.spatial_join import count_points_within
from tessera.plans import cadastre, curated

X, Y = merc_point(-97.65, 30.27)


def geometry(kind, *parts):
    """WKB in lon / lat of parts given in metres around the middle of the map."""
    return W.encode_wkb(kind, [[np.array([inverse_point(X + x, Y + y) for x, y in ring]) for ring in part] for part in parts])


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def segment_distance(p, a, b):
    d = b - a
    t = 0.0 if not d.any() else min(1.0, max(0.0, float((p - a) @ d / (d @ d))))
    return math.hypot(*(a + t * d - p))


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def apart(s, t):
    if cross(*s, t[0]) * cross(*s, t[1]) < 0 and cross(*t, s[0]) * cross(*t, s[1]) < 0:
        return 0.0
    return min(segment_distance(s[0], *t), segment_distance(s[1], *t), segment_distance(t[0], *s), segment_distance(t[1], *s))


def flat(buf):
    """(is polygon, segments in metres) of a stored geometry, None without a place."""
    try:
        kind, parts = W.decode_wkb(buf)
    except (W.GeometryError, TypeError):
        return None
    rings = [np.array([merc_point(*v) for v in r]) for r in W.all_rings(parts) if len(r) and np.isfinite(r).all()]
    closed = [np.vstack([r, r[:1]]) for r in rings] if kind.endswith("POLYGON") else rings
    segments = [(a, b) for r in closed for a, b in (pairwise(r) if len(r) > 1 else [(r[0], r[0])])]
    return (kind.endswith("POLYGON"), segments) if segments else None


def holds(segments, p):
    odd = False
    for a, b in segments:
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]):
            odd = not odd
    return odd


def distance(shape, segments):
    polygon, own = shape
    if polygon and any(holds(own, s[0]) for s in segments):
        return 0.0
    return min(apart(s, t) for s in own for t in segments)


ODD_SHAPES = [None, b"junk", W.encode_wkb("POLYGON", [[]]), W.encode_wkb("POINT", [[np.array([[np.nan, np.nan]])]])]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """A made-up map with holes, unclosed rings, several parts, points as lines, repeated and unreadable rows."""
    rng = np.random.default_rng(8)
    folder = tmp_path_factory.mktemp("town")

    def spot(reach=3000):
        return tuple(rng.uniform(-reach, reach, 2))

    parcels = [(i, geometry("POLYGON", [square(*spot(), rng.uniform(20, 400))])) for i in range(40)]
    parcels += [(50, geometry("POLYGON", [square(-300, -300, 600), square(-200, -200, 400)])), (51, geometry("POLYGON", [square(10, 10, 80)[:-1]])),
                (52, geometry("MULTIPOLYGON", [square(-900, 0, 50)], [square(900, 0, 50)])), *((60 + i, g) for i, g in enumerate(ODD_SHAPES))]
    lines = []
    for i in range(40):
        line = np.cumsum(np.vstack([spot(), rng.normal(0, 150, (rng.integers(1, 9), 2))]), axis=0)
        lines.append((i, ["highway", " Arterial", "track ", "residential"][int(rng.integers(4)) if i else 0], geometry("LINESTRING", [line])))
    lines += [(50, "track", geometry("LINESTRING", [[(5, 5), (5, 5)]])), (51, "track", geometry("MULTILINESTRING", [[(0, 0), (90, 0)]], [[(0, 700), (90, 700)]]))]
    lines += [(60 + i, "track", g) for i, g in enumerate(ODD_SHAPES)]
    zones = [(1, "residential", geometry("POLYGON", [square(-1500, -1500, 1500)])), (2, " Flood_Zone", geometry("POLYGON", [square(-400, -400, 300)])),
             (3, "industrial", geometry("POLYGON", [square(0, -1500, 1500)])), (4, "park", geometry("POLYGON", [square(-9000, -9000, 50)])), (5, None, None)]
    buildings = [(i, geometry("POINT", [[spot(900)]])) for i in range(60)] + [(70, None), (3, geometry("POINT", [[(0, 0)]]))]
    stamp = datetime(2026, 1, 1, tzinfo=timezone.utc)
    spark.createDataFrame(parcels * 2, "parcel_id long, geometry binary").write.parquet(f"{folder}/parcels.parquet")
    spark.createDataFrame(lines * 2, "road_id long, road_class string, geometry binary").selectExpr("*", "50 as speed_limit_kmh").write.parquet(
        f"{folder}/roads.parquet")
    spark.createDataFrame(zones * 2, "zone_id long, zone_type string, geometry binary").write.parquet(f"{folder}/zones.parquet")
    spark.createDataFrame([(i, g, stamp) for i, g in buildings], "building_id long, geometry binary, updated_at timestamp").write.parquet(
        f"{folder}/buildings.parquet")
    return str(folder), {"parcels": parcels, "roads": lines, "zones": zones, "buildings": buildings}


JUNCTIONS = [
    ([[(0, 0), (2, 0)]], [[(1, -1), (1, 1)]], ("crosses", False)),
    ([[(0, 0), (1, 0), (2, 0)]], [[(1, -1), (1, 0), (1, 1)]], ("crosses", True)),
    ([[(0, 0), (2, 0)]], [[(1, 0), (1, 1)]], ("touches", False)),
    ([[(0, 0), (2, 0)]], [[(2, 0), (3, 1)]], ("touches", True)),
    ([[(0, 0), (2, 0)]], [[(1, 0), (3, 0)]], ("overlaps", False)),
    ([[(0, 0), (4, 0)]], [[(1, 0), (2, 0), (3, 0)]], ("covers", False)),
    ([[(0, 0), (4, 0)]], [[(4, 0), (2, 0), (0, 0)]], ("covers", True)),
    ([[(0, 0), (4, 0)]], [[(1, 0), (2, 0)], [(0, 5), (1, 5)]], ("overlaps", False)),
    # a ring has no end, nor has a point where two parts of a line meet
    ([[(0, 0), (1, 0), (1, 1), (0, 0)]], [[(0, 0), (-1, -1)]], ("touches", True)),
    ([[(0, 0), (1, 0), (1, 1), (0, 0)]], [[(-1, 1), (0, 0), (1, -1)]], ("crosses", True)),
    ([[(0, 0), (1, 0)], [(1, 0), (2, 0)]], [[(1, -1), (1, 0), (1, 1)]], ("crosses", True)),
    ([[(0, 0), (1, 0)], [(1, 0), (2, 0)], [(1, 0), (1, 5)]], [[(0, -1), (1, 0), (2, -1)]], ("touches", True)),
    ([[(0, 0), (1, 0)]], [[(0, 1), (1, 1)]], None),
    ([[(0, 0), (0, 0)]], [[(0, 0), (1, 1)]], None),
]


def test_parcel_history_gives_every_past_state(spark, sf001):
    base, changes = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("parcels", "parcel_changes"))
    history = cadastre.parcel_history(spark, sf001).cache()
    columns = ["parcel_id", "apn", "land_use", "assessed_value", "year_built", "geometry"]
    for sequence in (1, 7, 20, 41):
        past, state = (sorted(map(tuple, t.select(columns).collect()), key=repr)
                       for t in (history_as_of(history, sequence), state_as_of(base, changes, max_sequence=sequence)))
        assert past == state
    assert history.count() == history.select("parcel_id", "from_sequence").distinct().count()


def test_curated_tables_can_be_refreshed_again(spark, sf001):
    def run():
        report = {r.table_name: tuple(r)[1:] for r in curated.refresh_curated_tables(spark, sf001, "refreshed").collect()}
        return report, {t: sorted(map(repr, spark.table(f"refreshed.{t}").collect())) for t in (*report, "rejects")}

    report, tables = run()
    assert run() == (report, tables)
    assert set(report) == set(curated.SOURCES)
    for table, raw, key in (("pings", "pings", "ping_id"), ("roads", "roads", "road_id"), ("zones", "zones", "zone_id"), ("uploads", "geo_uploads", "upload_id")):
        rows = spark.read.parquet(f"{sf001}/{raw}.parquet")
        read, written, refused = report[table]
        assert (read, written + refused) == (rows.count(), rows.select(key).distinct().count())
        assert written == len(tables[table])


@pytest.fixture(scope="module")
def trails(spark, tmp_path_factory):
    """Made-up pings of 40 devices, most of them in one street, some at the poles, repeated and unusable ones too."""
    rng = np.random.default_rng(9)
    start, rows = datetime(2026, 3, 1, 20, tzinfo=timezone.utc), []
    for i in range(1500):
        reach = 400 if i % 3 else 40_000
        place = inverse_point(X + rng.normal(0, reach), Y + rng.normal(0, reach))
        rows.append((i, int(rng.integers(40)), start + timedelta(seconds=int(rng.integers(0, 40_000))), *place))
    rows += [(2000 + i, i, start, 10.0, 90.0 if i % 2 else -90.0) for i in range(24)] + [(3000, 1, start, None, 1.0), (3001, 2, start, 0.0, 0.0)]
    folder = tmp_path_factory.mktemp("trails")
    table = [(i, d, ts, ts, x, y, "gps", 1.0) for i, d, ts, x, y in rows]
    spark.createDataFrame(table + table[:100], "ping_id long, device_id long, ts timestamp, received_at timestamp, lon double, lat double, "
                          "provider string, speed_kmh double").write.parquet(f"{folder}/pings.parquet")
    return str(folder), rows[:-2]


def test_cells_around_spots_are_not_broadcast(spark):
    spots = spark.range(50).selectExpr("id AS spot", "id * 100.0D AS x", "0.0D AS y")
    near = count_points_within(spots, "spot", spots.select("x", "y"), 250.0)
    assert {r.spot: r.n for r in near.collect()} == {i: min(i, 2) + min(49 - i, 2) + 1 for i in range(50)}
    assert "BroadcastExchange" not in near._jdf.queryExecution().executedPlan().toString()
