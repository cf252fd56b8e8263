"""Named jobs on the smallest tables against straightforward loops over all candidates."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.functions import wkb as W
from tessera.functions.geometry import merc_point, point_record
from tessera.plans import buildings


def _merc(lon, lat):
    return merc_point(lon, lat)


def test_pairs_within_distance(spark, sf001):
    d = 25.0
    got = sorted((r.building_id, r.right_building_id) for r in buildings.building_pairs_within(spark, sf001, d).collect())
    rows = pq.read_table(f"{sf001}/buildings.parquet", columns=["building_id", "geometry"]).to_pylist()
    pts = [(r["building_id"], point_record(r["geometry"])) for r in rows]
    pts = [(i, _merc(*p)) for i, p in pts if p is not None]
    want = sorted((a, b) for a, pa in pts for b, pb in pts
                  if a < b and math.hypot(pa[0] - pb[0], pa[1] - pb[1]) <= d)
    assert got == want


def test_road_length_by_class(spark, sf001):
    from tessera.plans.summaries import road_length_by_class

    got = {r.road_class: (r.n_roads, r.length_m) for r in road_length_by_class(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/roads.parquet", columns=["road_id", "road_class", "geometry"]).to_pylist()
    want, seen = {}, set()
    for r in rows:
        if r["geometry"] is None or r["road_id"] in seen:
            continue
        try:
            kind, parts = W.decode_wkb(r["geometry"])
        except W.GeometryError:
            continue
        if W.is_empty(parts):
            continue
        seen.add(r["road_id"])
        cls = r["road_class"].strip().lower()
        length = sum(math.hypot(*(np.array(_merc(*b)) - np.array(_merc(*a))))
                     for ln in W.all_rings(parts) for a, b in zip(ln[:-1], ln[1:]))
        n, tot = want.get(cls, (0, 0.0))
        want[cls] = (n + 1, tot + length)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-9)
