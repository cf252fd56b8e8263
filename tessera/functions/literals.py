"""Literal geometries (query parameters) parsed once on the driver and handed to Spark as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import wkb as W
from tessera.functions.geometry import shape_from_parts


def literal_shape(wkt: str) -> Column:
    """The ``shape`` struct of a WKT literal as a constant column (constant-folded by Catalyst)."""
    kind, parts = W.parse_wkt(wkt)
    rec = shape_from_parts(kind, parts)
    return F.struct(
        F.lit(rec["kind"]).alias("kind"),
        F.array(*[F.lit(float(v)) for v in rec["xs"]]).cast("array<double>").alias("xs"),
        F.array(*[F.lit(float(v)) for v in rec["ys"]]).cast("array<double>").alias("ys"),
        F.array(*[F.lit(int(v)) for v in rec["rid"]]).cast("array<int>").alias("rid"),
        F.array(*[F.lit(int(v)) for v in rec["rpart"]]).cast("array<int>").alias("rpart"),
        F.lit(rec["nverts"]).alias("nverts"),
        F.lit(rec["xmin"]).cast("double").alias("xmin"), F.lit(rec["ymin"]).cast("double").alias("ymin"),
        F.lit(rec["xmax"]).cast("double").alias("xmax"), F.lit(rec["ymax"]).cast("double").alias("ymax"),
        F.lit(None).cast("string").alias("status"),
    )


def literal_parts(wkt: str):
    return W.parse_wkt(wkt)
