"""Spatial joins as grid equi-joins.

A theta join on a spatial predicate would plan as a nested loop. Instead every geometry is given
grid-cell keys and the join is an ordinary equi-join on the key, which Spark runs as a broadcast
hash join (small side, size checked) or a sort-merge join (AQE splits skewed cells). The exact
predicate is then evaluated on candidate pairs only.

Points x polygons: each polygon is registered at one grid level, chosen so that it covers at most
``max_cells`` cells; each point gets one key per level in use. A (point, polygon) pair therefore
meets in exactly one cell and needs no de-duplication.

Boxes x boxes: both sides cover cells at the level that suits the larger box of a pair; a pair is kept only in the
cell holding the lower-left corner of the boxes' intersection (reference-point de-duplication).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import pip_sql
from tessera.session import spread

# Broadcast bounds for the polygon side: checked on the data before a broadcast hint is given. A polygon is registered
# in up to 64 cells, and an edge in all cells of its band, so the index is far larger than the polygons.
BROADCAST_MAX_ROWS = 10_000
BROADCAST_MAX_VERTICES = 100_000


def side_stats(df: DataFrame, shape_col: str) -> dict:
    """Row count, vertex count and median / max box extent of a shape column (one pass)."""
    s = F.col(shape_col)
    ext = F.greatest(s.xmax - s.xmin, s.ymax - s.ymin)
    r = (df.where(s.isNotNull() & s.kind.isNotNull() & s.xmin.isNotNull())
         .agg(F.count(F.lit(1)).alias("n"), F.sum(s.nverts).alias("v"),
              F.percentile_approx(ext, 0.5).alias("med"), F.max(ext).alias("mx"),
              F.collect_set(F.floor(F.log2(F.greatest(ext, F.lit(1e-300))))).alias("octaves"))
         .collect()[0])
    return {"rows": r["n"] or 0, "vertices": r["v"] or 0, "median_extent": r["med"] or 0.0,
            "max_extent": r["mx"] or 0.0, "octaves": sorted(r["octaves"] or [])}


def candidate_levels(stats: dict, cell: float, max_cells: int) -> list[int]:
    """Grid levels that polygons can be registered at, from the octaves of their extents (a superset
    of the levels in use, found without another pass over the polygons)."""
    def level(span: int) -> int:
        return max(0, math.ceil(math.log2(span / math.sqrt(max_cells))))

    out = set()
    for e in stats.get("octaves") or [0]:
        # a box of extent w covers floor(w / cell) + 1 or + 2 cells per axis
        out.update(range(level(math.floor(2.0 ** e / cell) + 1), level(math.floor(2.0 ** (e + 1) / cell) + 2) + 1))
    return sorted(out) or [0]


def pick_cell(stats: dict, floor: float = 1e-6) -> float:
    """Cell size so that a median geometry covers about four cells."""
    med = stats.get("median_extent") or 0.0
    return max(med / 2.0, floor) if med > 0 else max(stats.get("max_extent") or 0.01, floor)


def fits_broadcast(stats: dict) -> bool:
    return stats["rows"] <= BROADCAST_MAX_ROWS and stats["vertices"] <= BROADCAST_MAX_VERTICES


def _level_expr(shape_col: str, cell: float, max_cells: int) -> Column:
    s = F.col(shape_col)
    span = F.greatest(F.floor(s.xmax / cell) - F.floor(s.xmin / cell) + 1,
                      F.floor(s.ymax / cell) - F.floor(s.ymin / cell) + 1)
    lvl = F.ceil(F.log2(span.cast("double") / F.lit(math.sqrt(max_cells))))
    return F.greatest(F.lit(0), lvl).cast("int")


def _cover(shape_col: str, cell_col: Column) -> Column:
    """All (cx, cy) cells of size ``cell_col`` that the shape's box touches."""
    s = F.col(shape_col)
    x0, x1 = F.floor(s.xmin / cell_col), F.floor(s.xmax / cell_col)
    y0, y1 = F.floor(s.ymin / cell_col), F.floor(s.ymax / cell_col)
    return F.flatten(F.transform(F.sequence(x0, x1),
                                 lambda cx: F.transform(F.sequence(y0, y1),
                                                        lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


EDGES_SQL = """filter(transform(sequence(0, greatest(size({s}.xs) - 2, 0)), i ->
    IF(size({s}.xs) > 1 AND {s}.rid[i] = {s}.rid[i + 1],
       named_struct('xa', {s}.xs[i], 'ya', {s}.ys[i], 'xb', {s}.xs[i + 1], 'yb', {s}.ys[i + 1]), NULL)),
    e -> e IS NOT NULL)"""

# Edges that can cross a rightward ray from a point of the cell: inside the cell's horizontal band and
# reaching at least its left side.
BAND_SQL = """filter(_edges, e -> greatest(e.ya, e.yb) >= _y0 AND least(e.ya, e.yb) <= _y1
    AND greatest(e.xa, e.xb) >= _x0)"""

# Does an edge meet the closed cell box? Box overlap, and the four corners not all on one side.
TOUCH_SQL = """exists(_band, e -> least(e.xa, e.xb) <= _x1 AND greatest(e.xa, e.xb) >= _x0
    AND least(e.ya, e.yb) <= _y1 AND greatest(e.ya, e.yb) >= _y0
    AND NOT (
      ((e.xb - e.xa) * (_y0 - e.ya) - (_x0 - e.xa) * (e.yb - e.ya) > 0 AND (e.xb - e.xa) * (_y0 - e.ya) - (_x1 - e.xa) * (e.yb - e.ya) > 0
       AND (e.xb - e.xa) * (_y1 - e.ya) - (_x0 - e.xa) * (e.yb - e.ya) > 0 AND (e.xb - e.xa) * (_y1 - e.ya) - (_x1 - e.xa) * (e.yb - e.ya) > 0)
      OR
      ((e.xb - e.xa) * (_y0 - e.ya) - (_x0 - e.xa) * (e.yb - e.ya) < 0 AND (e.xb - e.xa) * (_y0 - e.ya) - (_x1 - e.xa) * (e.yb - e.ya) < 0
       AND (e.xb - e.xa) * (_y1 - e.ya) - (_x0 - e.xa) * (e.yb - e.ya) < 0 AND (e.xb - e.xa) * (_y1 - e.ya) - (_x1 - e.xa) * (e.yb - e.ya) < 0)))"""


def band_pip_sql(px: str, py: str) -> str:
    """Point-in-polygon code (2 inside, 1 on an edge, 0 outside) from a cell's band edges: a rightward
    ray from a point of the cell can only cross edges of the cell's band that reach its left side, so
    the even-odd count over the band is exact. Cells no edge touches carry their answer in _inside."""
    cross = f"((e.xb - e.xa) * ({py} - e.ya) - ({px} - e.xa) * (e.yb - e.ya))"
    return f"""(CASE WHEN NOT _touch THEN IF(_inside, 2, 0)
      ELSE aggregate(_band, named_struct('c', false, 'e', false), (a, e) -> named_struct(
          'c', a.c != (((e.ya > {py}) != (e.yb > {py})) AND ({cross} * signum(e.yb - e.ya) > 0)),
          'e', a.e OR ({cross} = 0 AND {px} BETWEEN least(e.xa, e.xb) AND greatest(e.xa, e.xb)
                       AND {py} BETWEEN least(e.ya, e.yb) AND greatest(e.ya, e.yb))),
        a -> IF(a.e, 1, IF(a.c, 2, 0))) END)"""


def polygon_cell_index(polys: DataFrame, shape_col: str, cell: float, max_cells: int) -> DataFrame:
    """(polygon row, level, cx, cy) for every grid cell its box touches, with the cell's band edges.
    A cell that no edge touches is wholly inside or wholly outside: inside cells keep only a flag,
    outside cells are dropped, so interior points need no edge loop at all."""
    s = F.col(shape_col)
    valid = polys.where(s.isNotNull() & s.kind.isNotNull() & s.status.isNull() & s.xmin.isNotNull())
    lvl = _level_expr(shape_col, cell, max_cells)
    idx = (valid.withColumn("_lvl", lvl)
           .withColumn("_edges", F.expr(EDGES_SQL.format(s=shape_col)))
           .withColumn("_cell", F.explode(_cover(shape_col, F.lit(cell) * F.pow(F.lit(2.0), F.col("_lvl")))))
           .withColumn("_cx", F.col("_cell.cx")).withColumn("_cy", F.col("_cell.cy")).drop("_cell")
           .withColumn("_cs", F.lit(cell) * F.pow(F.lit(2.0), F.col("_lvl")))
           .withColumn("_x0", F.col("_cx") * F.col("_cs")).withColumn("_x1", (F.col("_cx") + 1) * F.col("_cs"))
           .withColumn("_y0", F.col("_cy") * F.col("_cs")).withColumn("_y1", (F.col("_cy") + 1) * F.col("_cs"))
           # a point's cell comes from a division, the cell's sides from a product: rounding can leave a point
           # on an edge just outside them, so edges are selected for a slightly larger box
           .withColumn("_pad", F.col("_cs") * 1e-6 + F.greatest(*(F.abs(c) for c in ("_x0", "_x1", "_y0", "_y1"))) * 1e-15)
           .withColumns({c: F.col(c) - F.col("_pad") for c in ("_x0", "_y0")} | {c: F.col(c) + F.col("_pad") for c in ("_x1", "_y1")})
           .withColumn("_band", F.expr(BAND_SQL)).drop("_edges", "_pad")
           .withColumn("_touch", F.expr(TOUCH_SQL)))
    centre = F.expr(pip_sql(shape_col, "(_x0 + _x1) / 2.0D", "(_y0 + _y1) / 2.0D"))
    idx = idx.withColumn("_inside", F.when(~F.col("_touch"), centre == 2).otherwise(F.lit(False)))
    idx = idx.where(F.col("_touch") | F.col("_inside"))
    idx = idx.withColumn("_band", F.when(F.col("_touch"), F.col("_band")).otherwise(F.array().cast(
        "array<struct<xa:double,ya:double,xb:double,yb:double>>")))
    return idx.drop(shape_col, "_cs", "_x0", "_x1", "_y0", "_y1")


def points_in_polygons(points: DataFrame, x: str, y: str, polys: DataFrame, shape_col: str = "shape",
                       mode: str = "interior", cell: float | None = None, max_cells: int = 64,
                       stats: dict | None = None) -> DataFrame:
    """Pairs (point row, polygon row) where the point is in the polygon.

    ``mode='interior'``: strictly inside by the even-odd rule, not on an edge.
    ``mode='region'``: inside or on an edge. Column names of the two sides must not clash; the
    polygon side's shape column is not carried into the output. Null, empty and undecodable shapes,
    and null coordinates, never match.
    """
    stats = stats or side_stats(polys, shape_col)
    cell = cell or pick_cell(stats)
    indexed = polygon_cell_index(polys, shape_col, cell, max_cells)
    levels = candidate_levels(stats, cell, max_cells)
    keys = F.array(*[
        F.struct(F.lit(L).alias("lvl"),
                 F.floor(F.col(x) / F.lit(cell * 2.0 ** L)).alias("cx"),
                 F.floor(F.col(y) / F.lit(cell * 2.0 ** L)).alias("cy"))
        for L in levels])
    pts = (spread(points).where(F.col(x).isNotNull() & F.col(y).isNotNull()
                                & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y)))
           .withColumn("_k", F.explode(keys))
           .withColumn("_lvl", F.col("_k.lvl")).withColumn("_cx", F.col("_k.cx")).withColumn("_cy", F.col("_k.cy"))
           .drop("_k"))
    right = indexed.hint("broadcast" if fits_broadcast(stats) else "merge")
    joined = pts.join(right, ["_lvl", "_cx", "_cy"], "inner").drop("_lvl", "_cx", "_cy")
    code = F.expr(band_pip_sql(x, y))
    cond = code == 2 if mode == "interior" else code >= 1
    return joined.where(cond).drop("_band", "_touch", "_inside")


# Cells that a box may span along an axis at its own grid level.
SPAN = 4


def _needed_level(box: tuple[str, str, str, str], cell: float, grow: float = 0.0) -> str:
    x0, y0, x1, y1 = box
    extent = f"greatest({x1} - {x0}, {y1} - {y0}) + {2 * grow!r}D"
    return f"greatest(0, CAST(ceil(log2(greatest({extent}, 1e-300D) / {SPAN * cell!r}D)) AS INT))"


def box_levels(sides: list[tuple[DataFrame, tuple[str, str, str, str]]], cell: float) -> tuple[int, ...]:
    """The grid levels that suit the boxes of some tables, for :func:`box_pairs`; one pass over each table."""
    cell, found = float(cell), {0}
    for rows, box in sides:
        found.update(rows.agg(F.collect_set(F.expr(_needed_level(box, cell)))).first()[0])
    return tuple(sorted(found))


def box_pairs(left: DataFrame, right: DataFrame, lbox: tuple[str, str, str, str], rbox: tuple[str, str, str, str],
              cell: float, grow: float = 0.0, on: tuple[str, ...] = (), levels: tuple[int, ...] = (0,)) -> DataFrame:
    """Pairs of rows whose boxes (grown by ``grow`` on the left) share a point and that are equal in the columns
    ``on``, via a grid equi-join with reference-point de-duplication. Boxes are given as column names (xmin, ymin,
    xmax, ymax).

    Cells of level n have the size ``cell`` * 2^n. With several ``levels`` every box is cut at one that suits its size,
    and two boxes meet at the level of the larger one, so that a large box among small ones covers few cells."""
    every, cell = f"array({', '.join(map(str, levels))})", float(cell)

    def prep(df, box, g, tag):
        x0, y0, x1, y1 = box
        own = f"coalesce(get(filter({every}, l -> l >= {_needed_level(box, cell, g)}), 0), {max(levels)})"
        # side 0: the left box is at its own level, side 1: the right one is, and the left one is smaller
        alone, met = ("0", "filter({e}, l -> l > _own)") if tag == "l" else ("1", "filter({e}, l -> l >= _own)")
        places = (f"filter(concat(array(struct({alone} AS side, _own AS lvl)), "
                  f"transform({met.format(e=every)}, l -> struct({1 - int(alone)} AS side, l AS lvl))), "
                  f"p -> p.side = 0 OR p.lvl > {min(levels)})")
        size = f"({cell!r}D * pow(2.0D, _lvl))"
        return (df.where(" AND ".join(f"{c} IS NOT NULL" for c in box))
                .selectExpr("*", f"{own} AS _own", *(f"{c} {sign} {g!r}D AS _{tag}_{n}" for c, sign, n in (
                    (x0, "-", "x0"), (y0, "-", "y0"), (x1, "+", "x1"), (y1, "+", "y1"))))
                .withColumn("_p", F.explode(F.expr(places))).withColumn("_side", F.col("_p.side")).withColumn("_lvl", F.col("_p.lvl"))
                .withColumn("_cx", F.explode(F.expr(f"sequence(floor(_{tag}_x0 / {size}), floor(_{tag}_x1 / {size}))")))
                .withColumn("_cy", F.explode(F.expr(f"sequence(floor(_{tag}_y0 / {size}), floor(_{tag}_y1 / {size}))")))
                .drop("_p", "_own"))

    # the optimizer doesn't know how many cells a row covers, and might broadcast far more than it expects
    j = prep(left, lbox, float(grow), "l").join(prep(right, rbox, 0.0, "r").hint("merge"), ["_side", "_lvl", "_cx", "_cy", *on])
    size = f"({cell!r}D * pow(2.0D, _lvl))"
    inter = "_l_x0 <= _r_x1 AND _r_x0 <= _l_x1 AND _l_y0 <= _r_y1 AND _r_y0 <= _l_y1"
    home = f"floor(greatest(_l_x0, _r_x0) / {size}) = _cx AND floor(greatest(_l_y0, _r_y0) / {size}) = _cy"
    return j.where(f"{inter} AND {home}").drop("_side", "_lvl", "_cx", "_cy", *(f"_{t}_{c}" for t in "lr" for c in ("x0", "y0", "x1", "y1")))


def point_pairs_within(left: DataFrame, right: DataFrame, lxy: tuple[str, str], rxy: tuple[str, str],
                       d: float) -> DataFrame:
    """Pairs of point rows within planar distance ``d`` (inclusive), via cells of size ``d``:
    the right side is keyed by its own cell, the left side by the 3 x 3 block around its cell."""
    lx, ly = (F.col(c) for c in lxy)
    rx, ry = (F.col(c) for c in rxy)
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    lk = (left.where(lx.isNotNull() & ly.isNotNull())
          .withColumn("_o", F.explode(offs))
          .withColumn("_cx", F.floor(lx / d) + F.col("_o.i")).withColumn("_cy", F.floor(ly / d) + F.col("_o.j"))
          .drop("_o"))
    rk = (right.where(rx.isNotNull() & ry.isNotNull())
          .withColumn("_cx", F.floor(rx / d)).withColumn("_cy", F.floor(ry / d)))
    j = lk.join(rk, ["_cx", "_cy"], "inner").drop("_cx", "_cy")
    return j.where(F.hypot(lx - rx, ly - ry) <= F.lit(d))


def count_points_within(spots: DataFrame, key: str, points: DataFrame, d: float, parts: int = 10) -> DataFrame:
    """(``key``, n): how many ``points`` (x, y) lie within planar distance ``d`` (inclusive) of each of the distinct
    ``spots`` (``key``, x, y); spots without any are left out.

    Points are counted by cells of size ``d / parts`` first. Cells wholly within reach add their count; only the points
    of cells on the rim are compared one by one, so a crowded place makes few pairs."""
    c = d / parts
    edge = 1e-6  # cells within a micrometre of the rim are compared as well, whatever the rounding
    placed = points.where("x is not null and y is not null").select("x", "y", F.floor(F.col("x") / c).alias("cx"), F.floor(F.col("y") / c).alias("cy"))
    cells = spots.select(key, F.col("x").alias("px"), F.col("y").alias("py")).select("*", F.explode(F.expr(
        f"sequence(floor((px - {d}D) / {c}D), floor((px + {d}D) / {c}D))")).alias("cx")).select("*", F.explode(F.expr(
            f"sequence(floor((py - {d}D) / {c}D), floor((py + {d}D) / {c}D))")).alias("cy"))
    near_x, near_y = (F.greatest(F.col(a) * c - F.col(p), F.col(p) - (F.col(a) + 1) * c, F.lit(0.0)) for a, p in (("cx", "px"), ("cy", "py")))
    far_x, far_y = (F.greatest(F.col(p) - F.col(a) * c, (F.col(a) + 1) * c - F.col(p)) for a, p in (("cx", "px"), ("cy", "py")))
    cells = cells.where(F.hypot(near_x, near_y) <= d + edge).withColumn("whole", F.hypot(far_x, far_y) < d - edge)
    counts = placed.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    # the optimizer doesn't know how many cells a spot has, and might broadcast them all
    inner = cells.where("whole").join(counts.hint("merge"), ["cx", "cy"]).select(key, "n")
    rim = cells.where("not whole").join(placed.hint("merge"), ["cx", "cy"]).where(F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py")) <= d)
    return inner.unionByName(rim.select(key, F.lit(1).cast("long").alias("n"))).groupBy(key).agg(F.sum("n").alias("n"))
