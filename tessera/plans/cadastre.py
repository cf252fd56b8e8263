"""Jobs over the versioned parcel table: current state, time travel, commit list, diffs, and the
SQL reports over the change log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changelog as C
from tessera.plans.common import load
from tessera.session import scratch_path

AS_OF_MOMENT = "2025-12-01T00:00:00Z"  # an instant in UTC


def current_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """The parcel table after applying the whole change log to the base (upsert / delete)."""
    return C.state_as_of(load(spark, folder, "parcels"), load(spark, folder, "parcel_changes"))


def parcels_as_of(spark: SparkSession, folder: str, snapshot_id=None, timestamp=None) -> DataFrame:
    """The parcel table at a snapshot id or at a moment (exactly one must be given)."""
    changes = load(spark, folder, "parcel_changes")
    max_seq, max_ts = C.resolve_version(changes, snapshot_id, timestamp)
    return C.state_as_of(load(spark, folder, "parcels"), changes, max_seq, max_ts)


def snapshot_at_sequence(spark: SparkSession, folder: str, max_sequence: int) -> int:
    """The snapshot id of the latest commit whose sequence number is at most ``max_sequence``."""
    r = (load(spark, folder, "parcel_changes").where(F.col("sequence_number") <= max_sequence)
         .agg(F.max_by("snapshot_id", "sequence_number").alias("s")).collect()[0]["s"])
    return int(r)


def parcels_at_commit_20(spark: SparkSession, folder: str) -> DataFrame:
    return parcels_as_of(spark, folder, snapshot_id=snapshot_at_sequence(spark, folder, 20))


def parcels_at_moment(spark: SparkSession, folder: str) -> DataFrame:
    return parcels_as_of(spark, folder, timestamp=AS_OF_MOMENT)


def parcel_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return C.snapshot_list(load(spark, folder, "parcels"), load(spark, folder, "parcel_changes"))


def parcel_diff(spark: SparkSession, folder: str, seq_a: int = 10, seq_b: int = 30) -> DataFrame:
    base, changes = load(spark, folder, "parcels"), load(spark, folder, "parcel_changes")
    return C.diff_states(C.state_as_of(base, changes, max_sequence=seq_a),
                         C.state_as_of(base, changes, max_sequence=seq_b))


def parcel_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the validity history of the parcel table to ``out`` (by default a new folder in the session's shared
    folder) and return it. Rows are ordered by commit within each file, so an as-of filter skips row groups."""
    out = out or scratch_path(spark, f"parcel-history-{uuid.uuid4().hex}")
    history = C.validity_history(load(spark, folder, "parcels"), load(spark, folder, "parcel_changes"))
    history.sortWithinPartitions("from_sequence").write.parquet(out)
    return spark.read.parquet(out)


# Each parcel's assessed value next to the value of its previous insert / update.
PREVIOUS_VALUE_SQL = """
WITH changes AS (
  SELECT DISTINCT parcel_id, sequence_number, assessed_value
  FROM (SELECT parcel_id, sequence_number, assessed_value, lower(trim(op)) AS op FROM parcel_changes)
  WHERE op IN ('insert', 'update')
)
SELECT parcel_id, sequence_number,
       CAST(row_number() OVER (PARTITION BY parcel_id ORDER BY sequence_number) AS INT) AS change_rank,
       assessed_value,
       lag(assessed_value) OVER (PARTITION BY parcel_id ORDER BY sequence_number) AS prev_value,
       assessed_value - lag(assessed_value) OVER (PARTITION BY parcel_id ORDER BY sequence_number) AS delta
FROM changes
"""

# Parcel ids by where they occur: only in the base table, only in the change log, or both.
ID_PRESENCE_SQL = """
SELECT parcel_id, 'base_only' AS status FROM (SELECT parcel_id FROM parcels EXCEPT SELECT parcel_id FROM parcel_changes)
UNION ALL
SELECT parcel_id, 'log_only' FROM (SELECT parcel_id FROM parcel_changes EXCEPT SELECT parcel_id FROM parcels)
UNION ALL
SELECT parcel_id, 'both' FROM (SELECT parcel_id FROM parcels INTERSECT SELECT parcel_id FROM parcel_changes)
"""


def parcel_value_history(spark: SparkSession, folder: str) -> DataFrame:
    load(spark, folder, "parcel_changes").createOrReplaceTempView("parcel_changes")
    return spark.sql(PREVIOUS_VALUE_SQL)


def parcel_id_presence(spark: SparkSession, folder: str) -> DataFrame:
    load(spark, folder, "parcels").createOrReplaceTempView("parcels")
    load(spark, folder, "parcel_changes").createOrReplaceTempView("parcel_changes")
    return spark.sql(ID_PRESENCE_SQL)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Independent formulations used by the tests: the same state written with window functions.

# The parcel table after all changes with sequence_number <= {max_seq} (use a large number for all).
PARCEL_STATE_REFERENCE_SQL = """
WITH ch AS (
  SELECT DISTINCT parcel_id, sequence_number, committed_at, lower(trim(op)) AS op,
         apn, land_use, assessed_value, year_built, geometry
  FROM parcel_changes WHERE sequence_number <= {max_seq} AND committed_at <= {max_ts}
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY sequence_number DESC) AS rn FROM ch)
  WHERE rn = 1
),
base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY recorded_at) AS rn FROM parcels)
  WHERE rn = 1
)
SELECT coalesce(l.parcel_id, b.parcel_id) AS parcel_id,
       CASE WHEN l.parcel_id IS NULL THEN b.apn ELSE l.apn END AS apn,
       CASE WHEN l.parcel_id IS NULL THEN b.land_use ELSE l.land_use END AS land_use,
       CASE WHEN l.parcel_id IS NULL THEN b.assessed_value ELSE l.assessed_value END AS assessed_value,
       CASE WHEN l.parcel_id IS NULL THEN b.year_built ELSE l.year_built END AS year_built,
       CASE WHEN l.parcel_id IS NULL THEN b.geometry ELSE l.geometry END AS geometry,
       CASE WHEN l.parcel_id IS NULL THEN 1 ELSE l.sequence_number END AS last_sequence,
       CASE WHEN l.parcel_id IS NULL THEN b.recorded_at ELSE l.committed_at END AS updated_at
FROM base b FULL OUTER JOIN last l ON b.parcel_id = l.parcel_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""

# Commits with distinct changed parcels per op and the live parcel count after each commit.
SNAPSHOT_LIST_REFERENCE_SQL = """
WITH ch AS (
  SELECT DISTINCT parcel_id, snapshot_id, sequence_number, committed_at, lower(trim(op)) AS op FROM parcel_changes
),
commits AS (
  SELECT snapshot_id, sequence_number, committed_at,
         count(DISTINCT CASE WHEN op = 'insert' THEN parcel_id END) AS inserts,
         count(DISTINCT CASE WHEN op = 'update' THEN parcel_id END) AS updates,
         count(DISTINCT CASE WHEN op = 'delete' THEN parcel_id END) AS deletes
  FROM ch GROUP BY snapshot_id, sequence_number, committed_at
),
keys AS (SELECT DISTINCT parcel_id FROM parcels UNION SELECT DISTINCT parcel_id FROM ch),
live AS (
  SELECT c.sequence_number, count(*) AS live_parcels
  FROM commits c CROSS JOIN keys k
  WHERE coalesce((SELECT x.op <> 'delete' FROM ch x WHERE x.parcel_id = k.parcel_id
                    AND x.sequence_number <= c.sequence_number ORDER BY x.sequence_number DESC LIMIT 1),
                 k.parcel_id IN (SELECT parcel_id FROM parcels))
  GROUP BY c.sequence_number
)
SELECT c.snapshot_id, c.sequence_number, c.committed_at, c.inserts, c.updates, c.deletes,
       coalesce(l.live_parcels, 0) AS live_parcels
FROM commits c LEFT JOIN live l USING (sequence_number)
"""

# Parcels added, removed or changed between the states at sequence numbers {seq_a} and {seq_b}.
SNAPSHOT_DIFF_REFERENCE_SQL = """
WITH a AS ({state_a}), b AS ({state_b})
SELECT coalesce(b.parcel_id, a.parcel_id) AS parcel_id,
       CASE WHEN a.parcel_id IS NULL THEN 'added' WHEN b.parcel_id IS NULL THEN 'removed' ELSE 'changed' END
         AS change_type,
       a.assessed_value AS old_value, b.assessed_value AS new_value
FROM a FULL OUTER JOIN b ON a.parcel_id = b.parcel_id
WHERE a.parcel_id IS NULL OR b.parcel_id IS NULL
   OR a.apn IS DISTINCT FROM b.apn OR a.land_use IS DISTINCT FROM b.land_use
   OR a.assessed_value IS DISTINCT FROM b.assessed_value OR a.year_built IS DISTINCT FROM b.year_built
   OR a.geometry IS DISTINCT FROM b.geometry
"""


def parcel_state_reference_sql(max_seq: str = "9223372036854775807",
                               max_ts: str = "TIMESTAMPTZ '9999-12-31 00:00:00+00'") -> str:
    return PARCEL_STATE_REFERENCE_SQL.format(max_seq=max_seq, max_ts=max_ts)


def snapshot_diff_reference_sql(seq_a: int = 10, seq_b: int = 30) -> str:
    return SNAPSHOT_DIFF_REFERENCE_SQL.format(state_a=parcel_state_reference_sql(str(seq_a)),
                                              state_b=parcel_state_reference_sql(str(seq_b)))


# The state at the latest commit whose sequence number is at most 20.
STATE_AT_COMMIT_20_REFERENCE_SQL = parcel_state_reference_sql(
    "(SELECT max(sequence_number) FROM parcel_changes WHERE sequence_number <= 20)")
# Every version of every parcel, its end found by a self-join on the next change.
PARCEL_HISTORY_REFERENCE_SQL = """
WITH ch AS (SELECT DISTINCT parcel_id, sequence_number, committed_at, lower(trim(op)) AS op, apn, land_use, assessed_value, year_built,
                   geometry FROM parcel_changes),
v AS (SELECT DISTINCT ON (parcel_id) parcel_id, 1 AS s, recorded_at AS t, apn, land_use, assessed_value, year_built, geometry FROM parcels
      UNION ALL
      SELECT parcel_id, sequence_number, committed_at, apn, land_use, assessed_value, year_built, geometry FROM ch WHERE op IN ('insert', 'update'))
SELECT v.parcel_id, s AS from_sequence, min(n.sequence_number) AS to_sequence, t AS valid_from, min(n.committed_at) AS valid_to,
       any_value(v.apn) AS apn, any_value(v.land_use) AS land_use, any_value(v.assessed_value) AS assessed_value,
       any_value(v.year_built) AS year_built, any_value(v.geometry) AS geometry
FROM v LEFT JOIN ch n ON n.parcel_id = v.parcel_id AND n.sequence_number > v.s
GROUP BY v.parcel_id, s, t
"""

STATE_AT_MOMENT_REFERENCE_SQL = parcel_state_reference_sql(max_ts="TIMESTAMPTZ '2025-12-01 00:00:00+00'")


def merge_change_log(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge the change log into the current parcel table at ``table_path`` (by default a new table in the
    session's shared folder) in place, and return it: the base table
    seeds it once; then every parcel whose last change is newer than the row in the table is
    updated, inserted or deleted. Running it again on the same log leaves the table unchanged."""
    from tessera.streaming.tables import KeyedTable

    table = KeyedTable(table_path or scratch_path(spark, f"parcels-{uuid.uuid4().hex}"), ["parcel_id"])
    if not table.exists():
        table.write(C.base_state(load(spark, folder, "parcels")))
    cur = table.read_all().select("parcel_id", F.col("last_sequence").alias("_cur_seq"))
    last = C.last_changes(load(spark, folder, "parcel_changes"))
    newer = last.join(cur, "parcel_id", "left").where(
        F.col("_cur_seq").isNull() | (F.col("sequence_number") > F.col("_cur_seq"))).checkpoint()
    upserts = newer.where(F.col("op") != "delete").select(
        "parcel_id", *C.VALUE_COLUMNS, F.col("sequence_number").alias("last_sequence"),
        F.col("committed_at").alias("updated_at"))
    table.upsert(upserts, deletes=newer.where(F.col("op") == "delete").select(
        "parcel_id", F.col("sequence_number").alias("last_sequence")))
    return table.read().select(*C.STATE_COLUMNS)
