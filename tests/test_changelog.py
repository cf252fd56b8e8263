"""Change-log state, time travel and commit list: hand-built logs with odd rows, and the tables
against independent DuckDB SQL."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators import changelog as C
from tessera.plans import cadastre

T0 = dt.datetime(2025, 1, 1)
PARCEL_SCHEMA = ("parcel_id long, apn string, land_use string, assessed_value double, year_built int, "
                 "geometry binary, recorded_at timestamp")
CHANGE_SCHEMA = ("parcel_id long, snapshot_id long, sequence_number long, committed_at timestamp, op string, "
                 "apn string, land_use string, assessed_value double, year_built int, geometry binary, "
                 "ingested_at timestamp")


def _change(pid, seq, op, value, arrive=None):
    return (pid, 1000 + seq, seq, T0 + dt.timedelta(days=seq), op, f"A{pid}", "res", value, 2000, None,
            T0 + dt.timedelta(days=arrive if arrive is not None else seq))


@pytest.fixture(scope="module")
def small_log(spark):
    base = spark.createDataFrame([(1, "A1", "res", 10.0, 1990, None, T0), (1, "A1", "res", 10.0, 1990, None, T0),
                                  (2, "A2", None, None, None, None, T0), (3, "A3", "com", 30.0, 1980, None, T0)],
                                 PARCEL_SCHEMA)
    changes = spark.createDataFrame([
        _change(1, 2, "update", 11.0), _change(1, 2, "update", 11.0),         # repeated row
        _change(2, 3, " DELETE ", None), _change(2, 5, "Update", 25.0),        # delete, then brought back
        _change(3, 4, "delete", None),
        _change(4, 6, "insert", 40.0, arrive=1),                              # arrives before earlier commits
        _change(5, 7, "update", 50.0),                                        # update of a parcel never loaded
    ], CHANGE_SCHEMA)
    return base, changes


def test_last_change_wins(small_log):
    base, changes = small_log
    rows = {r.parcel_id: r for r in C.state_as_of(base, changes).collect()}
    assert set(rows) == {1, 2, 4, 5}
    assert rows[1].assessed_value == 11.0 and rows[1].last_sequence == 2
    assert rows[2].assessed_value == 25.0 and rows[2].last_sequence == 5
    assert rows[4].last_sequence == 6


def test_as_of_sequence_and_time(small_log):
    base, changes = small_log
    at3 = {r.parcel_id: r for r in C.state_as_of(base, changes, max_sequence=3).collect()}
    assert set(at3) == {1, 3}
    at_base = {r.parcel_id for r in C.state_as_of(base, changes, max_committed_at="2024-06-01T00:00:00Z").collect()}
    assert at_base == {1, 2, 3}
    assert at3[3].last_sequence == 1 and at3[3].updated_at == T0


def test_version_arguments_are_checked(small_log):
    _, changes = small_log
    with pytest.raises(ValueError):
        C.resolve_version(changes)
    with pytest.raises(ValueError):
        C.resolve_version(changes, snapshot_id=1002, timestamp="2025-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        C.resolve_version(changes, snapshot_id=999999)
    assert C.resolve_version(changes, snapshot_id=1005) == (5, None)


def test_snapshot_list_live_counts(small_log):
    base, changes = small_log
    rows = {r.sequence_number: r for r in C.snapshot_list(base, changes).collect()}
    assert [rows[s].live_parcels for s in sorted(rows)] == [3, 2, 1, 2, 3, 4]
    assert rows[3].deletes == 1 and rows[2].updates == 1


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("parcels", "parcel_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(rows):
    return sorted(tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r) for r in rows)


@pytest.mark.parametrize("max_seq", [20, 10**9])
def test_state_matches_reference_sql(spark, sf001, max_seq):
    got = C.state_as_of(cadastre.load(spark, sf001, "parcels"), cadastre.load(spark, sf001, "parcel_changes"),
                        max_sequence=max_seq)
    got = got.withColumn("updated_at", F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    sql = cadastre.PARCEL_STATE_REFERENCE_SQL.format(max_seq=max_seq, max_ts="TIMESTAMPTZ '2999-01-01'")
    ref = _duck(sf001).execute(
        f"SELECT * EXCLUDE (updated_at), strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') FROM ({sql})").fetchall()
    assert _norm(map(tuple, got.collect())) == _norm(ref)


def test_snapshots_match_reference_sql(spark, sf001):
    got = cadastre.parcel_snapshots(spark, sf001).select("snapshot_id", "sequence_number", "inserts", "updates",
                                                         "deletes", "live_parcels")
    ref = _duck(sf001).execute(
        "SELECT snapshot_id, sequence_number, inserts, updates, deletes, live_parcels FROM ("
        + cadastre.SNAPSHOT_LIST_REFERENCE_SQL + ")").fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(ref)


def test_merge_in_place_is_idempotent(spark, sf001):
    import tempfile

    from tessera.streaming.tables import KeyedTable

    path = tempfile.mkdtemp(prefix="parcels-table-") + "/current"
    cadastre.merge_change_log(spark, sf001, path)
    first = sorted(map(tuple, KeyedTable(path, ["parcel_id"]).read().select(*C.STATE_COLUMNS).collect()), key=repr)
    want = sorted(map(tuple, cadastre.current_parcels(spark, sf001).collect()), key=repr)
    assert first == want
    cadastre.merge_change_log(spark, sf001, path)
    again = sorted(map(tuple, KeyedTable(path, ["parcel_id"]).read().select(*C.STATE_COLUMNS).collect()), key=repr)
    assert again == first
