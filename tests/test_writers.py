"""Jobs that write tables or files: what they write reads back as the job's result."""

import json
import os
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import wkb as W
from tessera.operators.sinks import materialize, shape_features
from tessera.plans import buildings, catalog, uploads
from tessera.sources import ingest as I


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_writes_canonical_and_rejects(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    up = spark.read.parquet(f"{sf001}/geo_uploads.parquet")
    I.write_ingest(up, out)
    geoms = spark.read.parquet(f"{out}/geometries").drop("format")
    assert _rows(geoms) == _rows(I.accepted_wkt(up).unionByName(I.accepted_wkb(up)))
    assert _rows(spark.read.parquet(f"{out}/rejects")) == _rows(I.rejected_uploads(up))
    assert _rows(spark.read.parquet(f"{out}/points")) == _rows(I.accepted_lonlat(up))


def test_clean_pings_written_by_event_date(spark, sf001):
    out = tempfile.mkdtemp(prefix="pings-")
    pings = spark.read.parquet(f"{sf001}/pings.parquet")
    I.write_clean_pings(pings, out)
    assert any(d.startswith("event_date=") for d in os.listdir(f"{out}/clean"))
    back = spark.read.parquet(f"{out}/clean").select(*I.CLEAN_PING_COLUMNS)
    assert _rows(back) == _rows(I.clean_pings(pings)) == _rows(uploads.clean_pings(spark, sf001))
    refused = spark.read.parquet(f"{out}/quarantine")
    assert refused.count() + back.count() == pings.select("ping_id").distinct().count()


def test_features_written_as_lines(spark, sf001):
    out = tempfile.mkdtemp(prefix="features-") + "/buildings"
    written = catalog.export_building_features(spark, sf001, out)
    assert _rows(written) == _rows(catalog.building_features(spark, sf001))
    lines = spark.read.text(out).collect()
    assert len(lines) == spark.read.parquet(f"{sf001}/buildings.parquet").count()
    feature = json.loads(lines[0].value)
    assert feature["type"] == "Feature" and "building_id" in feature["properties"]


def test_current_buildings_overwrite(spark, sf001):
    buildings.write_current_buildings(spark, sf001)
    table = buildings.write_current_buildings(spark, sf001)
    assert _rows(table) == _rows(buildings.current_buildings(spark, sf001))
    assert table.groupBy("building_id").count().where(F.col("count") > 1).count() == 0


def test_materialize_replaces_or_refuses(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS replaced")
    name = f"t{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(f"replaced.{name}")
    files = spark.table(f"replaced.{name}").inputFiles()
    with pytest.raises(ValueError, match="overwrite is false"):
        materialize(spark, spark.range(5), name, "replaced", overwrite=False)
    with pytest.raises(ValueError, match="other columns"):
        materialize(spark, spark.range(5).withColumn("more", F.lit(1)), name, "replaced")
    assert spark.table(f"replaced.{name}").count() == 3
    assert materialize(spark, spark.range(5), name, "replaced").collect() == [(f"replaced.{name}", 5)]
    assert spark.table(f"replaced.{name}").count() == 5
    assert spark.read.parquet(*files).count() == 3


def test_features_without_a_place_have_null_geometry(spark):
    square = W.encode_wkb("POLYGON", [[np.array([[0, 0], [1, 0], [1, 1], [0, 0]], dtype=float)]])
    rows = [(1, square), (2, W.encode_wkb("POLYGON", [[]])), (3, None), (4, b"junk")]
    table = spark.createDataFrame(rows, "zone_id long, geometry binary")
    features = [json.loads(r[0]) for r in table.orderBy("zone_id").select(shape_features(table)).collect()]
    assert [f["geometry"] and f["geometry"]["type"] for f in features] == ["Polygon", None, None, None]
