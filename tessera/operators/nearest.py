"""Nearest-neighbour search in web-mercator space."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import merc_point


def k_nearest_to_point(df: DataFrame, x: str, y: str, lon: float, lat: float, k: int = 5,
                       max_distance: float | None = None) -> DataFrame:
    """The ``k`` rows nearest to one point (mercator columns ``x``, ``y``), ranked 1..k; rows without
    a location have null distance and come after all located rows. Planned as a per-partition top-k
    (``TakeOrderedAndProject``), so no full sort of the table happens."""
    if not 1 <= k <= 100:
        raise ValueError("k must be from 1 to 100")
    px, py = merc_point(lon, lat)
    d = df.withColumn("distance_meters", F.hypot(F.col(x) - F.lit(px), F.col(y) - F.lit(py)))
    if max_distance is not None:
        if max_distance <= 0:
            raise ValueError("max_distance must be > 0")
        d = d.where(F.col("distance_meters") <= F.lit(float(max_distance)))
    top = d.orderBy(F.col("distance_meters").asc_nulls_last()).limit(k)
    # k rows at most: ranking them needs no partitioning
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("distance_meters").asc_nulls_last()))
                          .cast("int"))


def _k_nearest_keys(points: DataFrame, key: str, x: str, y: str, k: int = 5, cell: float | None = None) -> DataFrame:
    """For every point, its ``k`` nearest other points (never itself), ties by smaller neighbour key.

    Grid rounds: a point looks at the 3 x 3 block of cells of size ``c`` around it, which holds every
    point within distance ``c``; if its k-th candidate is within ``c`` its answer is final, otherwise
    it goes to the next round with cells twice as large. Only unfinished points are carried forward,
    and every round is an equi-join on the cell key (no cross join).
    """
    sp = points.sparkSession
    pts = points.select(F.col(key).alias("_id"), F.col(x).alias("_x"), F.col(y).alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    st = pts.agg(F.count(F.lit(1)).alias("n"), (F.max("_x") - F.min("_x")).alias("w"),
                 (F.max("_y") - F.min("_y")).alias("h")).collect()[0]
    if cell is None:
        n = max(st["n"] or 1, 1)
        area = max((st["w"] or 0.0) * (st["h"] or 0.0), 1.0)
        avg_cell = max((area * k / n) ** 0.5, 1e-6)
        # start where the densest cell holds about k points, so a dense core (or a hot spot) never
        # makes large candidate blocks; sparse points reach their scale in a few doubling rounds
        busiest = (pts.groupBy(F.floor(F.col("_x") / avg_cell), F.floor(F.col("_y") / avg_cell)).count()
                   .agg(F.max("count")).collect()[0][0] or 1)
        cell = max(avg_cell * min(1.0, (k / busiest) ** 0.5), 1e-6)
    span = max(st["w"] or 0.0, st["h"] or 0.0, cell)
    pending = pts
    results = []
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    c = cell
    while True:
        last = c >= 2 * span  # the block then covers all points, so every answer is final
        left = (pending.withColumn("_o", F.explode(offs))
                .withColumn("_cx", F.floor(F.col("_x") / c) + F.col("_o.i"))
                .withColumn("_cy", F.floor(F.col("_y") / c) + F.col("_o.j")).drop("_o"))
        right = pts.select(F.col("_id").alias("_nid"), F.col("_x").alias("_nx"), F.col("_y").alias("_ny"),
                           F.floor(F.col("_x") / c).alias("_cx"), F.floor(F.col("_y") / c).alias("_cy"))
        cand = (left.join(right, ["_cx", "_cy"]).where(F.col("_nid") != F.col("_id"))
                .withColumn("_d", F.hypot(F.col("_x") - F.col("_nx"), F.col("_y") - F.col("_ny"))))
        w = Window.partitionBy("_id").orderBy("_d", "_nid")
        ranked = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        stats = ranked.groupBy("_id").agg(F.max("_r").alias("_n"), F.max("_d").alias("_kd"))
        if last:
            results.append(ranked)
            break
        ranked = ranked.checkpoint()
        stats = ranked.groupBy("_id").agg(F.max("_r").alias("_n"), F.max("_d").alias("_kd"))
        done = stats.where((F.col("_n") == k) & (F.col("_kd") <= F.lit(c))).select("_id")
        results.append(ranked.join(done, "_id", "left_semi"))
        pending = pending.join(done, "_id", "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
        c *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("_id").alias(key), F.col("_r").cast("int").alias("rank"),
                      F.col("_nid").alias("neighbor_id"), F.col("_d").alias("distance_meters"))


def smallest_keys_per_location(points: DataFrame, key: str, x: str, y: str, n: int, salts: int = 32) -> DataFrame:
    """(x, y, ids): the ``n`` smallest keys at every distinct location. Two-phase top-n: first per
    (location, salt) and then per location, so a location holding a large share of all rows is
    sorted in ``salts`` pieces and never gathered whole."""
    salted = points.select(F.col(key).alias("_id"), F.col(x).alias("_x"), F.col(y).alias("_y")) \
        .withColumn("_s", F.pmod(F.xxhash64("_id"), F.lit(salts)))
    w1 = Window.partitionBy("_x", "_y", "_s").orderBy("_id")
    t1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy("_x", "_y").orderBy("_id")
    t2 = t1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= n)
    return t2.groupBy("_x", "_y").agg(F.array_sort(F.collect_list("_id")).alias("_ids"),
                                      F.min("_id").alias("_lid"))


def k_nearest_join(points: DataFrame, key: str, x: str, y: str, k: int = 5, cell: float | None = None) -> DataFrame:
    """For every point, its ``k`` nearest other points (never itself), ties by smaller neighbour key.

    Points are first collapsed to distinct locations keeping each location's k+1 smallest keys (the
    only ones that can be chosen at a tied distance). The grid rounds run over locations; a point's
    answer is then the best k among the other keys at its own location (distance 0) and the keys of
    its location's k nearest locations, so every candidate list is bounded by about k * k, even when
    one location holds a large share of all points."""
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    locs = smallest_keys_per_location(pts, key, x, y, k + 1).checkpoint()
    near = _k_nearest_keys(locs.select("_lid", "_x", "_y"), "_lid", "_x", "_y", k, cell)
    ids = locs.select(F.col("_lid").alias("neighbor_id"), F.col("_ids").alias("_nids"))
    cand = (near.join(ids, "neighbor_id")
            .select(F.col("_lid"), F.explode("_nids").alias("_cid"), F.col("distance_meters").alias("_cd"))
            .unionByName(locs.select("_lid", F.explode("_ids").alias("_cid"), F.lit(0.0).alias("_cd")))
            .groupBy("_lid").agg(F.collect_list(F.struct(F.col("_cd").alias("d"), F.col("_cid").alias("id")))
                                 .alias("_cands")))
    located = pts.select(F.col(key).alias("_id"), F.col(x).alias("_x"), F.col(y).alias("_y")) \
        .join(locs.select("_x", "_y", "_lid"), ["_x", "_y"]).join(cand, "_lid")
    best = F.slice(F.array_sort(F.filter("_cands", lambda c: c["id"] != F.col("_id"))), 1, k)
    return (located.select("_id", F.posexplode(best).alias("_pos", "_c"))
            .select(F.col("_id").alias(key), (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_c.id").alias("neighbor_id"), F.col("_c.d").alias("distance_meters")))
