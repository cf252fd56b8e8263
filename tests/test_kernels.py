"""Exact predicates and intersection areas on hand-built shapes."""

import numpy as np
import pytest

from tessera.functions import wkb as W
from tessera.functions.kernels import polygon_area, relate_rings
from tessera.functions.sweep import touching_boxes


def sq(x0, y0, x1, y1, cw=False):
    r = np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], dtype=float)
    return r[::-1].copy() if cw else r


def rel(a, b, **kw):
    return relate_rings([a] if isinstance(a, np.ndarray) else a, [b] if isinstance(b, np.ndarray) else b, **kw)


def test_shared_edge_touches():
    r = rel(sq(0, 0, 1, 1), sq(1, 0, 2, 1))
    assert r["intersects"] and r["touches"] and not r["overlaps"] and not r["interiors_meet"]


def test_shared_edge_with_extra_collinear_vertices():
    a = np.array([[0, 0], [1, 0], [1, 0.25], [1, 0.5], [1, 0.75], [1, 1], [0, 1], [0, 0]], dtype=float)
    r = rel(a, sq(1, 0, 2, 1, cw=True))
    assert r["touches"] and not r["overlaps"]


def test_corner_touch():
    r = rel(sq(0, 0, 1, 1), sq(1, 1, 2, 2))
    assert r["touches"] and r["intersects"]


def test_disjoint():
    r = rel(sq(0, 0, 1, 1), sq(2, 2, 3, 3))
    assert not r["intersects"] and not r["touches"]


def test_overlap_and_area():
    r = rel(sq(0, 0, 2, 2), sq(1, 1, 3, 3), want_area=True)
    assert r["overlaps"] and not r["touches"] and r["inter_area"] == pytest.approx(1.0)


def test_within_and_contains_with_shared_boundary():
    r = rel(sq(0, 0, 1, 1), sq(0, 0, 2, 2), want_area=True)
    assert r["a_within_b"] and not r["b_within_a"] and not r["overlaps"]
    assert r["inter_area"] == pytest.approx(1.0)


def test_identical_do_not_overlap():
    r = rel(sq(0, 0, 1, 1), sq(0, 0, 1, 1, cw=True), want_area=True)
    assert r["a_within_b"] and r["b_within_a"] and not r["overlaps"] and not r["touches"]
    assert r["inter_area"] == pytest.approx(1.0)


def test_hole_excludes_within():
    outer, hole = sq(0, 0, 4, 4), sq(1, 1, 3, 3)
    r = rel(sq(1.5, 1.5, 2.5, 2.5), [outer, hole])
    assert not r["intersects"]
    r2 = rel(sq(0.5, 0.5, 3.5, 3.5), [outer, hole], want_area=True)
    assert r2["overlaps"] and r2["inter_area"] == pytest.approx(9.0 - 4.0)
    assert polygon_area([outer, hole]) == pytest.approx(12.0)


def test_line_crosses_polygon():
    line = np.array([[-1, 0.5], [2, 0.5]])
    assert rel(line, sq(0, 0, 1, 1), a_is_line=True)["crosses"]
    along = np.array([[0, 0], [1, 0]], dtype=float)
    assert not rel(along, sq(0, 0, 1, 1), a_is_line=True)["crosses"]
    inside = np.array([[0.2, 0.5], [0.8, 0.5]])
    assert not rel(inside, sq(0, 0, 1, 1), a_is_line=True)["crosses"]


def test_ring_of_many_vertices():
    """Work grows with the edges that come near each other, not with all pairs of edges."""
    angle = 2 * np.pi * np.arange(100_000) / 100_000
    radius = 1 + 0.1 * np.sin(50 * angle)
    ring = np.column_stack([radius * np.cos(angle), radius * np.sin(angle)])
    ring = np.vstack([ring, ring[:1]])
    assert W.validity_reason("POLYGON", [[ring]]) is None
    found = relate_rings([ring], [ring + [0.5, 0]], want_area=True)
    assert found["overlaps"] and not found["touches"]
    assert found["inter_area"] == pytest.approx(relate_rings([ring[::50]], [ring[::50] + [0.5, 0]], want_area=True)["inter_area"], rel=1e-2)


@pytest.mark.parametrize("count", [1, 2, 40, 300])
def test_touching_boxes_equal_all_pairs(count):
    rng = np.random.default_rng(count)
    low = rng.integers(0, 30, (count, 2)).astype(float)
    high = low + rng.integers(0, 6, (count, 2))
    got = {(min(i, j), max(i, j)) for a, b in touching_boxes(low, high) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    assert got == {(i, j) for i in range(count) for j in range(i + 1, count) if (low[i] <= high[j]).all() and (low[j] <= high[i]).all()}


def _blob(rng, size):
    """A ring on a coarse grid, so that many share corners and stretches, or now and then a star with many corners."""
    x, y, w, h = rng.integers(0, 4, 4) + [0, 0, 1, 1]
    if size == 4:
        return np.array([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)], dtype=float)
    angle = np.linspace(0, 2 * np.pi, size + 1)
    ring = np.column_stack([x + np.cos(angle) * w, y + np.sin(angle) * h])
    return np.vstack([ring[:-1], ring[:1]])
