"""Dataset profile and discovery lookups against counts taken directly from the Parquet files."""

import pyarrow.parquet as pq

from tessera.functions import wkb as W
from tessera.plans import catalog


def test_profile_counts_kinds_and_extent(spark, sf001):
    prof = {(r.table_name, r.column_name): r for r in catalog.lakehouse_profile(spark, sf001).collect()}
    for table in ("buildings", "parcels", "roads", "zones", "geo_uploads", "pings", "parcel_changes"):
        t = pq.read_table(f"{sf001}/{table}.parquet")
        for name in t.column_names:
            r = prof[(table, name)]
            col = t.column(name)
            assert r.row_count == t.num_rows and r.null_count == col.null_count
            if r.is_geometry:
                kinds, boxes = set(), []
                for b in col.to_pylist():
                    if b is None:
                        continue
                    try:
                        kind, parts = W.decode_wkb(b)
                    except W.GeometryError:
                        continue
                    kinds.add(kind)
                    if W.bbox(parts):
                        boxes.append(W.bbox(parts))
                assert r.kinds == sorted(kinds)
                if boxes:
                    assert r.xmin == min(b[0] for b in boxes) and r.ymax == max(b[3] for b in boxes)
            else:
                assert r.kinds is None and r.xmin is None


def test_discovery_lookups(spark, sf001):
    assert [r.namespace for r in catalog.lakehouse_namespaces(spark, sf001).collect()] == ["raw"]
    tables = {r.table_name: r for r in catalog.raw_tables(spark, sf001).collect()}
    assert tables["zones"].column_count == 5 and tables["zones"].row_count == pq.read_metadata(
        f"{sf001}/zones.parquet").num_rows
    cols = catalog.upload_columns(spark, sf001).collect()
    assert [c.column_name for c in cols][:2] == ["upload_id", "batch_id"]
    assert [c.column_name for c in cols if c.is_geometry] == ["wkb"]
    found = {r.table_name for r in catalog.parcel_geometry_search(spark, sf001).collect()}
    assert found == {"parcels", "parcel_changes"}
