"""Point-in-polygon aggregation and extents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.spatial_join import points_in_polygons

AGG_FUNCTIONS = ("count", "sum", "avg", "min", "max", "stddev")


def _agg_expr(fn: str, value: str | None):
    if fn == "count":
        return F.count(F.col("_m")).cast("int")
    if value is None:
        raise ValueError(f"agg_function '{fn}' needs a value column")
    v = F.col(value)
    return {"sum": F.sum(v), "avg": F.avg(v), "min": F.min(v), "max": F.max(v),
            "stddev": F.stddev_samp(v)}[fn]


def aggregate_within(points: DataFrame, x: str, y: str, polys: DataFrame, group_cols: list[str],
                     agg_function: str = "count", agg_column: str | None = None,
                     shape_col: str = "shape", mode: str = "interior", cell: float | None = None) -> DataFrame:
    """Aggregate the points lying in each polygon; every polygon group appears, 0 / null when empty.

    Each polygon row joins on its own (so identical repeated rows double their pairs); groups are the
    distinct values of ``group_cols``. Points are counted through a marker column, so a point with
    null attributes still counts. The partial aggregate runs before the shuffle on the group key, and
    the empty groups come from a left join of the distinct groups to the aggregated pairs.
    """
    if agg_function not in AGG_FUNCTIONS:
        raise ValueError(f"agg_function must be one of {AGG_FUNCTIONS}")
    keep = [x, y] + ([agg_column] if agg_column else [])
    pts = points.select(*keep).withColumn("_m", F.lit(1))
    pairs = points_in_polygons(pts, x, y, polys.select(*group_cols, shape_col), shape_col=shape_col,
                               mode=mode, cell=cell)
    agg = pairs.groupBy(*group_cols).agg(_agg_expr(agg_function, agg_column).alias("agg_value"))
    groups = polys.select(*group_cols).distinct()
    out = _null_safe_left(groups, agg, group_cols)
    if agg_function == "count":
        out = out.withColumn("agg_value", F.coalesce(F.col("agg_value"), F.lit(0)).cast("int"))
    return out


def _null_safe_left(groups: DataFrame, agg: DataFrame, cols: list[str]) -> DataFrame:
    g = groups.alias("g")
    a = agg.alias("a")
    cond = None
    for c in cols:
        e = F.col(f"g.{c}").eqNullSafe(F.col(f"a.{c}"))
        cond = e if cond is None else cond & e
    return g.join(a, cond, "left").select(*[F.col(f"g.{c}").alias(c) for c in cols], F.col("a.agg_value"))


def extent(df: DataFrame, shape_col: str = "shape") -> DataFrame:
    """One row: min_lon, min_lat, max_lon, max_lat over all decodable, finite geometries.
    A single aggregate: partial min/max per task, one tiny final merge."""
    s = F.col(shape_col)
    ok = s.isNotNull() & s.kind.isNotNull()
    return df.agg(F.min(F.when(ok, s.xmin)).alias("min_lon"), F.min(F.when(ok, s.ymin)).alias("min_lat"),
                  F.max(F.when(ok, s.xmax)).alias("max_lon"), F.max(F.when(ok, s.ymax)).alias("max_lat"))
