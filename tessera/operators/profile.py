"""Dataset profile: one row per (namespace, table, column) computed from the data in one job.

Discovery lookups (namespaces, tables, columns, search) are plain queries over this profile instead
of per-table catalog calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import shape

# Column names that mark a geometry column regardless of type (compared lower-cased).
GEOMETRY_NAMES = ("geometry", "geom", "wkb_geometry", "shape", "the_geom")


def is_geometry_field(field: T.StructField) -> bool:
    return field.name.lower() in GEOMETRY_NAMES or isinstance(field.dataType, T.BinaryType)


def geometry_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_geometry_field(f)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_rows(namespace: str, table: str, df: DataFrame, with_geometry: bool) -> DataFrame:
    """One aggregate pass over a table, unpivoted to one row per column.

    The expressions are written as SQL text so that the plan is built with a handful of calls
    into the JVM however wide the table is."""
    fields = df.schema.fields
    geo = [i for i, f in enumerate(fields) if is_geometry_field(f)] if with_geometry else []
    d = df
    for i in geo:
        d = d.withColumn(f"_s{i}", shape(F.col(_q(fields[i].name))))
    aggs = ["count(1) AS _rows"] + [f"count({_q(f.name)}) AS _nn{i}" for i, f in enumerate(fields)]
    for i in geo:
        ok = f"_s{i} IS NOT NULL AND _s{i}.kind IS NOT NULL"
        aggs += [f"array_sort(collect_set(IF({ok}, _s{i}.kind, NULL))) AS _k{i}",
                 f"min(IF({ok}, _s{i}.xmin, NULL)) AS _x0{i}", f"min(IF({ok}, _s{i}.ymin, NULL)) AS _y0{i}",
                 f"max(IF({ok}, _s{i}.xmax, NULL)) AS _x1{i}", f"max(IF({ok}, _s{i}.ymax, NULL)) AS _y1{i}"]
    agg = d.agg(*[F.expr(a) for a in aggs])
    entries = []
    for i, f in enumerate(fields):
        g = i in geo
        ext = [f"_x0{i}", f"_y0{i}", f"_x1{i}", f"_y1{i}"] if g else ["CAST(NULL AS DOUBLE)"] * 4
        entries.append(
            "named_struct('column_name', " + _lit(f.name) + ", 'data_type', " + _lit(f.dataType.simpleString())
            + f", 'is_geometry', {str(is_geometry_field(f)).lower()}, 'position', {i + 1}"
            + f", 'null_count', _rows - _nn{i}"
            + ", 'kinds', " + (f"_k{i}" if g else "CAST(NULL AS ARRAY<STRING>)")
            + ", 'xmin', " + ext[0] + ", 'ymin', " + ext[1] + ", 'xmax', " + ext[2] + ", 'ymax', " + ext[3] + ")")
    return agg.selectExpr(
        f"{_lit(namespace)} AS namespace", f"{_lit(table)} AS table_name", "_rows AS row_count",
        "explode(array(" + ", ".join(entries) + ")) AS _e").selectExpr(
        "namespace", "table_name", "_e.column_name", "_e.data_type", "_e.is_geometry", "_e.position",
        "row_count", "_e.null_count", "_e.kinds", "_e.xmin", "_e.ymin", "_e.xmax", "_e.ymax")


def catalog_profile(tables: dict[tuple[str, str], DataFrame], with_geometry: bool = True) -> DataFrame:
    """Profile of every column of every table; ``tables`` maps (namespace, table) to a DataFrame."""
    parts = [_table_rows(ns, t, df, with_geometry) for (ns, t), df in sorted(tables.items())]
    return reduce(lambda a, b: a.unionByName(b), parts)


def namespaces(profile: DataFrame) -> DataFrame:
    return profile.select("namespace").distinct().orderBy("namespace")


def tables_in(profile: DataFrame, namespace: str = "") -> DataFrame:
    p = profile if not namespace else profile.where(F.col("namespace") == namespace)
    return (p.groupBy("namespace", "table_name")
            .agg(F.count(F.lit(1)).cast("int").alias("column_count"), F.max("row_count").alias("row_count"))
            .orderBy("namespace", "table_name"))


def columns_of(profile: DataFrame, namespace: str, table: str) -> DataFrame:
    return (profile.where((F.col("namespace") == namespace) & (F.col("table_name") == table))
            .select("column_name", "data_type", "is_geometry", F.col("position").cast("int"))
            .orderBy("position"))


def search(profile: DataFrame, pattern: str = "", column_pattern: str = "", geometry_only: bool = False) -> DataFrame:
    """Tables whose name contains ``pattern`` and with a column containing ``column_pattern``
    (case-insensitive), optionally only those holding a geometry column."""
    g = (profile.groupBy("namespace", "table_name")
         .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_cols"),
              F.max(F.col("is_geometry").cast("int")).alias("_g"),
              F.max(F.lower("column_name").contains(column_pattern.lower()).cast("int")).alias("_m")))
    g = g.where(F.lower("table_name").contains(pattern.lower()) & (F.col("_m") == 1))
    if geometry_only:
        g = g.where(F.col("_g") == 1)
    return g.select("namespace", "table_name", F.transform("_cols", lambda c: c["column_name"]).alias("columns"),
                    (F.col("_g") == 1).alias("has_geometry")).orderBy("namespace", "table_name")
