"""Exact-predicate kernels for pairs of line / polygon geometries (numpy, one candidate pair at a time).

Method: split the boundary of each geometry at every point where it meets the other's boundary,
then classify the midpoint of every piece as inside (2), on the boundary (1) or outside (0) of the
other geometry (even-odd rule over all rings and parts). The named predicates follow from which
classes occur; pieces lying on the other boundary are resolved by testing points just off each side.
Intersection areas use Green's theorem over the pieces that bound the intersection, with rings
oriented so that the region lies to their left (orientation chosen by ring nesting depth).

These kernels only ever see candidate pairs produced by a grid equi-join in Spark.
"""

from __future__ import annotations

import numpy as np

from tessera.functions import wkb as W
from tessera.functions.sweep import touching_boxes


def _edges(rings, closed: bool):
    """(m, 4) edge array and the ring index of each edge, zero-length edges dropped."""
    segs, rid = [], []
    for i, r in enumerate(rings):
        if len(r) < 2:
            continue
        a, b = r[:-1], r[1:]
        keep = np.any(a != b, axis=1)
        segs.append(np.hstack([a[keep], b[keep]]))
        rid.append(np.full(int(keep.sum()), i))
    if not segs:
        return np.zeros((0, 4)), np.zeros(0, dtype=int)
    return np.vstack(segs), np.concatenate(rid)


def _scale(*arrs) -> float:
    m = 1.0
    for a in arrs:
        if len(a):
            m = max(m, float(np.abs(a).max()))
    return m


def classify_points(px: np.ndarray, py: np.ndarray, edges: np.ndarray, tol: float) -> np.ndarray:
    """Even-odd class of many points against an edge set: 2 inside, 1 within ``tol`` of an edge, 0 outside."""
    if not len(px):
        return np.zeros(0, dtype=np.int8)
    if len(px) > 128:
        # points of similar height together: only edges that reach their height can hold them or cross their ray
        low, high = np.minimum(edges[:, 1], edges[:, 3]) - tol, np.maximum(edges[:, 1], edges[:, 3]) + tol
        by_low = np.argsort(low)
        lows, tallest = low[by_low], (high - low).max(initial=0)
        order, out = np.argsort(py), np.zeros(len(px), dtype=np.int8)
        for start in range(0, len(px), 128):
            mine = order[start:start + 128]
            bottom, top = py[mine[0]], py[mine[-1]]
            near = by_low[np.searchsorted(lows, bottom - tallest):np.searchsorted(lows, top, side="right")]
            out[mine] = classify_points(px[mine], py[mine], edges[near[high[near] >= bottom]], tol)
        return out
    x1, y1, x2, y2 = (edges[:, k][None, :] for k in range(4))
    X, Y = px[:, None], py[:, None]
    dx, dy = x2 - x1, y2 - y1
    ll = dx * dx + dy * dy
    t = np.clip(((X - x1) * dx + (Y - y1) * dy) / np.where(ll == 0, 1, ll), 0, 1)
    dist = np.hypot(X - (x1 + t * dx), Y - (y1 + t * dy))
    on = (dist <= tol).any(axis=1)
    cross = dx * (Y - y1) - (X - x1) * dy
    hit = ((y1 > Y) != (y2 > Y)) & (cross * np.sign(dy) > 0)
    inside = (np.count_nonzero(hit, axis=1) % 2) == 1
    return np.where(on, 1, np.where(inside, 2, 0)).astype(np.int8)


def _split_params(ea: np.ndarray, eb: np.ndarray, tol: float):
    """Split parameters on each edge of A and of B where the two edge sets meet, and whether they meet."""
    na, nb = len(ea), len(eb)
    sa = [[0.0, 1.0] for _ in range(na)]
    sb = [[0.0, 1.0] for _ in range(nb)]
    if not na or not nb:
        return sa, sb, False
    ax0, ax1 = np.minimum(ea[:, 0], ea[:, 2]), np.maximum(ea[:, 0], ea[:, 2])
    ay0, ay1 = np.minimum(ea[:, 1], ea[:, 3]), np.maximum(ea[:, 1], ea[:, 3])
    bx0, bx1 = np.minimum(eb[:, 0], eb[:, 2]), np.maximum(eb[:, 0], eb[:, 2])
    by0, by1 = np.minimum(eb[:, 1], eb[:, 3]), np.maximum(eb[:, 1], eb[:, 3])
    if na * nb <= 1 << 16:
        i, j = np.nonzero((ax0[:, None] <= bx1[None, :] + tol) & (bx0[None, :] <= ax1[:, None] + tol)
                          & (ay0[:, None] <= by1[None, :] + tol) & (by0[None, :] <= ay1[:, None] + tol))
    else:
        low = np.column_stack([np.concatenate([ax0, bx0]), np.concatenate([ay0, by0])]) - tol
        high = np.column_stack([np.concatenate([ax1, bx1]), np.concatenate([ay1, by1])]) + tol
        found = [np.zeros((2, 0), dtype=np.int64)]
        for p, q in touching_boxes(low, high):
            apart = (p < na) != (q < na)
            found.append(np.stack([np.minimum(p, q)[apart], np.maximum(p, q)[apart] - na]))
        i, j = np.unique(np.concatenate(found, axis=1), axis=1)
    if not len(i):
        return sa, sb, False
    p, r = ea[i, :2], ea[i, 2:] - ea[i, :2]
    q, s = eb[j, :2], eb[j, 2:] - eb[j, :2]
    rxs = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0]
    qp = q - p
    rr = (r * r).sum(1)
    ss = (s * s).sum(1)
    met = False
    # distance-based parallel test: the sine of the angle times both lengths
    par = np.abs(rxs) <= 1e-12 * np.sqrt(rr * ss)
    npar = ~par
    if npar.any():
        t = (qp[npar, 0] * s[npar, 1] - qp[npar, 1] * s[npar, 0]) / rxs[npar]
        u = (qp[npar, 0] * r[npar, 1] - qp[npar, 1] * r[npar, 0]) / rxs[npar]
        la, lb = np.sqrt(rr[npar]), np.sqrt(ss[npar])
        ok = (t >= -tol / la) & (t <= 1 + tol / la) & (u >= -tol / lb) & (u <= 1 + tol / lb)
        for ii, jj, tt, uu in zip(i[npar][ok], j[npar][ok], t[ok], u[ok]):
            sa[ii].append(min(max(tt, 0.0), 1.0))
            sb[jj].append(min(max(uu, 0.0), 1.0))
            met = True
    if par.any():
        # collinear when B's start lies on A's line
        cr = qp[par, 0] * r[par, 1] - qp[par, 1] * r[par, 0]
        col = np.abs(cr) <= tol * np.sqrt(rr[par])
        for ii, jj in zip(i[par][col], j[par][col]):
            a0, a1 = ea[ii, :2], ea[ii, 2:]
            b0, b1 = eb[jj, :2], eb[jj, 2:]
            da, db = a1 - a0, b1 - b0
            tb = sorted((float(np.dot(b0 - a0, da) / np.dot(da, da)), float(np.dot(b1 - a0, da) / np.dot(da, da))))
            ta = sorted((float(np.dot(a0 - b0, db) / np.dot(db, db)), float(np.dot(a1 - b0, db) / np.dot(db, db))))
            lo, hi = max(tb[0], 0.0), min(tb[1], 1.0)
            if lo <= hi + tol / np.sqrt(np.dot(da, da)):
                met = True
                sa[ii] += [min(max(lo, 0.0), 1.0), min(max(hi, 0.0), 1.0)]
                sb[jj] += [min(max(ta[0], 0.0), 1.0), min(max(ta[1], 0.0), 1.0)]
    return sa, sb, met


def _pieces(edges: np.ndarray, rid: np.ndarray, params, tol: float):
    """Pieces (x1, y1, x2, y2, ring) of every edge between consecutive split parameters."""
    if not len(edges):
        return np.zeros((0, 5))
    split = np.array([len(ps) > 2 for ps in params], dtype=bool)
    whole = ~split & (np.hypot(edges[:, 2] - edges[:, 0], edges[:, 3] - edges[:, 1]) > tol)
    out = [tuple(r) for r in np.column_stack([edges[whole], rid[whole]])]
    for k in np.nonzero(split)[0]:
        ps = params[k]
        ts = np.unique(np.asarray(ps))
        a, b = edges[k, :2], edges[k, 2:]
        d = b - a
        length = float(np.hypot(*d))
        pts = a[None, :] + ts[:, None] * d[None, :]
        pts[0], pts[-1] = a, b
        for m in range(len(ts) - 1):
            if (ts[m + 1] - ts[m]) * length > tol:
                out.append((pts[m, 0], pts[m, 1], pts[m + 1, 0], pts[m + 1, 1], rid[k]))
    if not out:
        return np.zeros((0, 5))
    return np.asarray(out, dtype=np.float64)


def _ring_orientation(rings, tol: float) -> np.ndarray:
    """+1 / -1 per ring so that, after multiplying, the polygon region lies left of every ring:
    rings at even nesting depth counter-clockwise, at odd depth clockwise."""
    signs = []
    for i, r in enumerate(rings):
        area2 = float(np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1]))
        # a probe point on the ring: midpoint of its first edge
        px, py = (r[0, 0] + r[1, 0]) / 2, (r[0, 1] + r[1, 1]) / 2
        depth = 0
        for j, other in enumerate(rings):
            if j == i:
                continue
            e, _ = _edges([other], True)
            if len(e) and classify_points(np.array([px]), np.array([py]), e, tol)[0] == 2:
                depth += 1
        want = 1.0 if depth % 2 == 0 else -1.0
        signs.append(want * (1.0 if area2 >= 0 else -1.0))
    return np.asarray(signs)


def polygon_area(rings, tol: float | None = None) -> float:
    """Area of an even-odd polygon given as closed rings."""
    if tol is None:
        tol = 1e-12 * _scale(*rings)
    total = 0.0
    for r, o in zip(rings, _ring_orientation(rings, tol)):
        total += o * 0.5 * float(np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1]))
    return abs(total)


def relate_rings(ra, rb, a_is_line: bool = False, want_area: bool = False):
    """Relation of A (closed rings, or open lines when ``a_is_line``) and polygon B (closed rings)."""
    tol = 1e-12 * _scale(*ra, *rb)
    delta = 1e3 * tol
    ea, rida = _edges(ra, not a_is_line)
    eb, ridb = _edges(rb, True)
    sa, sb, met = _split_params(ea, eb, tol)
    pa = _pieces(ea, rida, sa, tol)
    pb = _pieces(eb, ridb, sb, tol)
    ca = classify_points((pa[:, 0] + pa[:, 2]) / 2, (pa[:, 1] + pa[:, 3]) / 2, eb, tol) if len(pa) else np.zeros(0)
    res = {"met": bool(met), "a_in": bool((ca == 2).any()), "a_out": bool((ca == 0).any()),
           "a_on": bool((ca == 1).any())}
    if a_is_line:
        res["crosses"] = res["a_in"] and res["a_out"]
        res["intersects"] = met or res["a_in"] or res["a_on"]
        return res
    cb = classify_points((pb[:, 0] + pb[:, 2]) / 2, (pb[:, 1] + pb[:, 3]) / 2, ea, tol) if len(pb) else np.zeros(0)
    res.update({"b_in": bool((cb == 2).any()), "b_out": bool((cb == 0).any())})
    shared = False
    on = pa[ca == 1] if len(pa) else pa
    if len(on):
        mx, my = (on[:, 0] + on[:, 2]) / 2, (on[:, 1] + on[:, 3]) / 2
        dx, dy = on[:, 2] - on[:, 0], on[:, 3] - on[:, 1]
        ln = np.hypot(dx, dy)
        nx, ny = -dy / ln * delta, dx / ln * delta
        for sgn in (1.0, -1.0):
            qx, qy = mx + sgn * nx, my + sgn * ny
            both = (classify_points(qx, qy, ea, tol) == 2) & (classify_points(qx, qy, eb, tol) == 2)
            if both.any():
                shared = True
                break
    meet = res["a_in"] or res["b_in"] or shared
    inter = met or res["a_in"] or res["b_in"] or res["a_on"]
    res.update({
        "interiors_meet": meet,
        "intersects": inter,
        "touches": inter and not meet,
        "a_within_b": (not res["a_out"]) and (not res["b_in"]) and meet,
        "b_within_a": (not res["b_out"]) and (not res["a_in"]) and meet,
        "overlaps": meet and (res["a_out"] or res["b_in"]) and (res["b_out"] or res["a_in"]),
    })
    if want_area:
        res["inter_area"] = _intersection_area(ra, rb, pa, ca, pb, cb, ea, eb, tol, delta) if meet else 0.0
    return res


# Pairs of edges compared together; a pair of geometries with more than LARGE of them is related on its own.
BLOCK, LARGE = 1 << 16, 1 << 14


def prepared(rings) -> tuple[np.ndarray, float]:
    """The edges of rings or lines and the size of their coordinates, for :func:`relate_many`."""
    return _edges(rings, True)[0], _scale(*rings)


def edge_products(owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index arrays (i, j) of items and edges: every item i of the pair ``owner[i]`` with each of the pair's edges, of which
    there are ``sizes``."""
    times = sizes[owner]
    i = np.repeat(np.arange(len(owner)), times)
    first = (np.cumsum(sizes) - sizes)[owner] - (np.cumsum(times) - times)
    return i, np.arange(len(i)) + first[i]


def blocks(work: np.ndarray):
    """Slices of pairs of geometries with about BLOCK pairs of edges together."""
    total, start = np.cumsum(work), 0
    while start < len(work):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + BLOCK, side="right")))
        yield slice(start, end)
        start = end


def _classify_many(px, py, owner, edges, sizes, tol) -> np.ndarray:
    """:func:`classify_points` for the points of many pairs, each against the edges of its own pair (at least one)."""
    if not len(px):
        return np.zeros(0, dtype=np.int8)
    i, j = edge_products(owner, sizes)
    # only edges that reach a point's height, and not all to its left, can hold it or cross its ray
    space = np.repeat(tol, sizes)
    for low, high, at in ((np.minimum(edges[:, 1], edges[:, 3]) - space, np.maximum(edges[:, 1], edges[:, 3]) + space, py),
                          (None, np.maximum(edges[:, 0], edges[:, 2]) + space, px)):
        near = high[j] >= at[i]
        if low is not None:
            near &= low[j] <= at[i]
        i, j = i[near], j[near]
    x1, y1, x2, y2 = edges[j].T
    x, y = px[i], py[i]
    dx, dy = x2 - x1, y2 - y1
    t = np.clip(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy), 0, 1)
    on = np.hypot(x - (x1 + t * dx), y - (y1 + t * dy)) <= tol[owner][i]
    hit = ((y1 > y) != (y2 > y)) & ((dx * (y - y1) - (x - x1) * dy) * np.sign(dy) > 0)
    inside = np.bincount(i[hit], minlength=len(px)) % 2 == 1
    return np.where(np.bincount(i[on], minlength=len(px)) > 0, 1, np.where(inside, 2, 0)).astype(np.int8)


def _meeting_places(ea, eb, i, j, tol):
    """Where edges i of A and j of B meet: (edge, parameter) for either side, and for which of (i, j) they do."""
    p, r, q, s = ea[i, :2], ea[i, 2:] - ea[i, :2], eb[j, :2], eb[j, 2:] - eb[j, :2]
    rxs, qp = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0], q - p
    rr, ss = (r * r).sum(1), (s * s).sum(1)
    la, lb = np.sqrt(rr), np.sqrt(ss)
    par = np.abs(rxs) <= 1e-12 * np.sqrt(rr * ss)
    safe = np.where(par, 1, rxs)
    t, u = (qp[:, 0] * s[:, 1] - qp[:, 1] * s[:, 0]) / safe, (qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) / safe
    cross = ~par & (t >= -tol / la) & (t <= 1 + tol / la) & (u >= -tol / lb) & (u <= 1 + tol / lb)
    # collinear edges share the stretch between the inner two of their ends
    t0, t1 = (qp * r).sum(1) / rr, ((qp + s) * r).sum(1) / rr
    u0, u1 = (-qp * s).sum(1) / ss, ((r - qp) * s).sum(1) / ss
    low, high = np.maximum(np.minimum(t0, t1), 0), np.minimum(np.maximum(t0, t1), 1)
    along = par & (np.abs(qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) <= tol * la) & (low <= high + tol / la)
    on_a = np.concatenate([i[cross], i[along], i[along]]), np.concatenate([t[cross], low[along], high[along]])
    on_b = np.concatenate([j[cross], j[along], j[along]]), np.concatenate([u[cross], np.minimum(u0, u1)[along], np.maximum(u0, u1)[along]])
    return on_a, on_b, cross | along


def _pieces_many(edges, owner, places, tol) -> tuple[np.ndarray, np.ndarray]:
    """Pieces (x1, y1, x2, y2) of every edge between the places where it is split, and their pairs."""
    every = np.arange(len(edges))
    edge = np.concatenate([every, every, places[0]])
    t = np.concatenate([np.zeros(len(edges)), np.ones(len(edges)), np.clip(places[1], 0, 1)])
    order = np.lexsort((t, edge))
    edge, t = edge[order], t[order]
    way = edges[:, 2:] - edges[:, :2]
    points = np.where((t == 1)[:, None], edges[edge, 2:], edges[edge, :2] + t[:, None] * way[edge])
    keep = (edge[1:] == edge[:-1]) & ((t[1:] - t[:-1]) * np.hypot(*way.T)[edge[1:]] > tol[owner[edge[1:]]])
    return np.hstack([points[:-1], points[1:]])[keep], owner[edge[1:]][keep]


def relate_many(a: list, b: list, a_is_line: bool) -> dict[str, np.ndarray]:
    """What :func:`relate_rings` says of many pairs of geometries (each as :func:`prepared`, with at least one edge), found
    with array operations over all their edges together."""
    n = len(a)
    ea, eb = (np.concatenate([g[0] for g in side]) for side in (a, b))
    na, nb = (np.array([len(g[0]) for g in side]) for side in (a, b))
    oa, ob = np.repeat(np.arange(n), na), np.repeat(np.arange(n), nb)
    tol = 1e-12 * np.maximum([g[1] for g in a], [g[1] for g in b])
    i, j = edge_products(oa, nb)
    (alow, ahigh), (blow, bhigh) = ((np.minimum(e[:, :2], e[:, 2:]), np.maximum(e[:, :2], e[:, 2:])) for e in (ea, eb))
    alow, ahigh = alow - tol[oa][:, None], ahigh + tol[oa][:, None]
    near = (alow[i, 0] <= bhigh[j, 0]) & (blow[j, 0] <= ahigh[i, 0]) & (alow[i, 1] <= bhigh[j, 1]) & (blow[j, 1] <= ahigh[i, 1])
    i, j = i[near], j[near]
    on_a, on_b, meet = _meeting_places(ea, eb, i, j, tol[oa[i]])

    def some(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=n) > 0

    def middle(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (pieces[:, 0] + pieces[:, 2]) / 2, (pieces[:, 1] + pieces[:, 3]) / 2

    met = some(oa[i[meet]])
    pa, ka = _pieces_many(ea, oa, on_a, tol)
    ca = _classify_many(*middle(pa), ka, eb, nb, tol)
    a_out, a_on, a_in = (some(ka[ca == c]) for c in (0, 1, 2))
    if a_is_line:
        return {"crosses": a_in & a_out, "intersects": met | a_in | a_on}
    pb, kb = _pieces_many(eb, ob, on_b, tol)
    cb = _classify_many(*middle(pb), kb, ea, na, tol)
    b_out, b_in = some(kb[cb == 0]), some(kb[cb == 2])
    on, owner = pa[ca == 1], ka[ca == 1]
    (x, y), way = middle(on), on[:, 2:] - on[:, :2]
    off = way / np.hypot(*way.T)[:, None] * (1e3 * tol[owner])[:, None]
    shared = np.zeros(n, dtype=bool)
    for sign in (1.0, -1.0):
        beside = x - sign * off[:, 1], y + sign * off[:, 0], owner
        shared |= some(owner[(_classify_many(*beside, ea, na, tol) == 2) & (_classify_many(*beside, eb, nb, tol) == 2)])
    inside = a_in | b_in | shared
    inter = met | a_in | b_in | a_on
    return {"interiors_meet": inside, "intersects": inter, "touches": inter & ~inside, "a_within_b": ~a_out & ~b_in & inside,
            "b_within_a": ~b_out & ~a_in & inside, "overlaps": inside & (a_out | b_in) & (b_out | a_in)}


def _intersection_area(ra, rb, pa, ca, pb, cb, ea, eb, tol, delta) -> float:
    oa = _ring_orientation(ra, tol)
    ob = _ring_orientation(rb, tol)

    def contrib(p, orient):
        o = orient[p[:, 4].astype(int)]
        return o * 0.5 * (p[:, 0] * p[:, 3] - p[:, 2] * p[:, 1])

    total = 0.0
    if len(pa):
        total += float(contrib(pa[ca == 2], oa).sum())
    if len(pb):
        total += float(contrib(pb[cb == 2], ob).sum())
    on = pa[ca == 1] if len(pa) else pa
    if len(on):
        o = oa[on[:, 4].astype(int)]
        mx, my = (on[:, 0] + on[:, 2]) / 2, (on[:, 1] + on[:, 3]) / 2
        dx, dy = (on[:, 2] - on[:, 0]) * o, (on[:, 3] - on[:, 1]) * o
        ln = np.hypot(dx, dy)
        qx, qy = mx - dy / ln * delta, my + dx / ln * delta
        keep = classify_points(qx, qy, eb, tol) == 2
        total += float(contrib(on[keep], oa).sum())
    return abs(total)


def _rings_of(kind, parts):
    if kind in ("POLYGON", "MULTIPOLYGON"):
        return list(W.all_rings(W.close_rings(parts)))
    return list(W.all_rings(parts))


def relate_parts(kind_a, parts_a, kind_b, parts_b, want_area: bool = False):
    """Relation of two decoded geometries; lines are supported on the left side only."""
    a_line = kind_a in ("LINESTRING", "MULTILINESTRING")
    return relate_rings(_rings_of(kind_a, parts_a), _rings_of(kind_b, parts_b), a_is_line=a_line, want_area=want_area)


def point_segments_distance(rings, px: float, py: float) -> float:
    """Smallest planar distance from a point to the edges of rings / lines (a single vertex counts)."""
    best = np.inf
    for r in rings:
        if len(r) == 1:
            best = min(best, float(np.hypot(r[0, 0] - px, r[0, 1] - py)))
            continue
        a, b = r[:-1], r[1:]
        d = b - a
        ll = (d * d).sum(1)
        t = np.clip(((px - a[:, 0]) * d[:, 0] + (py - a[:, 1]) * d[:, 1]) / np.where(ll == 0, 1, ll), 0, 1)
        best = min(best, float(np.hypot(a[:, 0] + t * d[:, 0] - px, a[:, 1] + t * d[:, 1] - py).min()))
    return best


def mercator_rings(rings):
    R = 6378137.0
    return [np.column_stack([R * np.radians(r[:, 0]), R * np.log(np.tan(np.pi / 4 + np.radians(r[:, 1]) / 2))])
            for r in rings]
