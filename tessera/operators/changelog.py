"""Versioned tables kept as a base snapshot plus a change log (upsert / delete rows).

The state of a table at any version is "last applied change wins": for each key, the change with
the greatest sequence number at or below the cut-off decides; a delete removes the key, an insert
or update sets the row (upsert), and keys without changes keep their base row. The last change per
key is a ``max_by`` aggregate, which Spark combines on the map side before the shuffle, so a key with
many changes never lands whole in one task; the base is then joined on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ("apn", "land_use", "assessed_value", "year_built", "geometry")
STATE_COLUMNS = ("parcel_id",) + VALUE_COLUMNS + ("last_sequence", "updated_at")


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Distinct change rows with ``op`` trimmed and lower-cased."""
    return changes.dropDuplicates(["parcel_id", "sequence_number"]).withColumn("op", F.lower(F.trim("op")))


def base_state(base: DataFrame, key: str = "parcel_id") -> DataFrame:
    """One row per key of the base table (repeated rows are copies), at sequence 1."""
    one = base.dropDuplicates([key])
    return one.select(key, *VALUE_COLUMNS, F.lit(1).cast("long").alias("last_sequence"),
                      F.col("recorded_at").alias("updated_at"))


def last_changes(changes: DataFrame, max_sequence=None, max_committed_at=None, key: str = "parcel_id") -> DataFrame:
    """The last change per key within the cut-off: op, values, sequence and commit time."""
    c = changes.withColumn("op", F.lower(F.trim("op")))  # copies of a change don't alter which is the last
    if max_sequence is not None:
        c = c.where(F.col("sequence_number") <= F.lit(max_sequence))
    if max_committed_at is not None:
        c = c.where(F.col("committed_at") <= F.lit(max_committed_at).cast("timestamp"))
    payload = F.struct("op", *VALUE_COLUMNS, "sequence_number", "committed_at")
    return (c.groupBy(key).agg(F.max_by(payload, F.col("sequence_number")).alias("_c"))
            .select(key, "_c.*"))


def state_with_tombstones(base: DataFrame, changes: DataFrame, max_sequence=None, max_committed_at=None,
                          key: str = "parcel_id") -> DataFrame:
    """State rows plus a ``deleted`` flag (deleted keys are kept as tombstones with their sequence)."""
    b = base_state(base, key).alias("b")
    c = last_changes(changes, max_sequence, max_committed_at, key).alias("c")
    j = b.join(c, F.col(f"b.{key}") == F.col(f"c.{key}"), "full_outer")
    has_c = F.col("c.sequence_number").isNotNull()
    cols = [F.coalesce(F.col(f"c.{key}"), F.col(f"b.{key}")).alias(key)]
    cols += [F.when(has_c, F.col(f"c.{v}")).otherwise(F.col(f"b.{v}")).alias(v) for v in VALUE_COLUMNS]
    cols += [F.when(has_c, F.col("c.sequence_number")).otherwise(F.col("b.last_sequence")).alias("last_sequence"),
             F.when(has_c, F.col("c.committed_at")).otherwise(F.col("b.updated_at")).alias("updated_at"),
             (has_c & (F.col("c.op") == "delete")).alias("deleted")]
    return j.select(*cols)


def state_as_of(base: DataFrame, changes: DataFrame, max_sequence=None, max_committed_at=None,
                key: str = "parcel_id") -> DataFrame:
    """The table as it stood after every change up to the cut-off (all changes when none is given)."""
    s = state_with_tombstones(base, changes, max_sequence, max_committed_at, key)
    return s.where(~F.col("deleted")).select(*STATE_COLUMNS)


def resolve_version(changes: DataFrame, snapshot_id=None, timestamp=None):
    """Check the as-of arguments: exactly one of a snapshot id or a timestamp; an id must exist.
    Returns ``(max_sequence, max_committed_at)``."""
    if (snapshot_id is None) == (timestamp is None):
        raise ValueError("give exactly one of snapshot_id or timestamp")
    if snapshot_id is not None:
        hit = (changes.where(F.col("snapshot_id") == F.lit(snapshot_id))
               .agg(F.max("sequence_number").alias("s")).collect()[0]["s"])
        if hit is None:
            raise ValueError(f"unknown snapshot id {snapshot_id}")
        return int(hit), None
    return None, timestamp


def snapshot_list(base: DataFrame, changes: DataFrame, key: str = "parcel_id") -> DataFrame:
    """One row per commit: sequence, commit time, distinct keys inserted / updated / deleted, and the
    number of live keys after the commit.

    Live count without replaying the log per commit: each key contributes +1 at the sequence where it
    becomes live and -1 where it stops being live; a running sum over commits gives the count. The
    per-key transitions come from ``lag`` over that key's own changes (a window per key, bounded by
    the number of commits), and only the per-commit deltas (one row per commit) are summed in order.
    """
    c = normalized_changes(changes)
    commits = (c.groupBy("snapshot_id", "sequence_number", "committed_at")
               .agg(F.countDistinct(F.when(F.col("op") == "insert", F.col(key))).alias("inserts"),
                    F.countDistinct(F.when(F.col("op") == "update", F.col(key))).alias("updates"),
                    F.countDistinct(F.when(F.col("op") == "delete", F.col(key))).alias("deletes")))
    base_keys = base.select(key).distinct().select(key, F.lit(1).cast("long").alias("sequence_number"),
                                                   F.lit(True).alias("alive"))
    events = c.select(key, "sequence_number", (F.col("op") != "delete").alias("alive"))
    w = Window.partitionBy(key).orderBy("sequence_number")
    trans = (base_keys.unionByName(events)
             .withColumn("_prev", F.coalesce(F.lag("alive").over(w), F.lit(False)))
             .where(F.col("alive") != F.col("_prev"))
             .groupBy("sequence_number")
             .agg(F.sum(F.when(F.col("alive"), 1).otherwise(-1)).alias("_delta")))
    # one row per commit: small, ordered running sum is a single-partition window over commits only
    running = Window.orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, 0)
    seqs = commits.select("sequence_number").unionByName(trans.select("sequence_number")).distinct()
    live = (seqs.join(trans, "sequence_number", "left")
            .withColumn("live_parcels", F.sum(F.coalesce("_delta", F.lit(0))).over(running))
            .select("sequence_number", "live_parcels"))
    return (commits.join(live, "sequence_number", "left")
            .select("snapshot_id", "sequence_number", "committed_at",
                    F.col("inserts").cast("long"), F.col("updates").cast("long"), F.col("deletes").cast("long"),
                    F.col("live_parcels").cast("long")))


def validity_history(base: DataFrame, changes: DataFrame, key: str = "parcel_id") -> DataFrame:
    """Every version of every key with the span in which it held: from its own commit (``from_sequence``,
    ``valid_from``) up to the key's next change (``to_sequence``, ``valid_to``), both null while none follows.
    Deletes end a version and open none. The window per key is bounded by the number of commits."""
    one = base.dropDuplicates([key])
    first = one.select(key, F.lit(1).cast("long").alias("from_sequence"), F.col("recorded_at").alias("valid_from"),
                       F.lit("insert").alias("op"), *VALUE_COLUMNS)
    later = normalized_changes(changes).select(key, F.col("sequence_number").alias("from_sequence"),
                                               F.col("committed_at").alias("valid_from"), "op", *VALUE_COLUMNS)
    following = Window.partitionBy(key).orderBy("from_sequence")
    versions = (first.unionByName(later).withColumn("to_sequence", F.lead("from_sequence").over(following))
                .withColumn("valid_to", F.lead("valid_from").over(following)))
    return versions.where(F.col("op").isin("insert", "update")).select(
        key, "from_sequence", "to_sequence", "valid_from", "valid_to", *VALUE_COLUMNS)


def history_as_of(history: DataFrame, sequence: int) -> DataFrame:
    """The rows of a :func:`validity_history` that held after commit ``sequence``: a plain filter."""
    return history.where((F.col("from_sequence") <= sequence) & (F.col("to_sequence").isNull() | (F.col("to_sequence") > sequence)))


def diff_states(old: DataFrame, new: DataFrame, key: str = "parcel_id", value: str = "assessed_value") -> DataFrame:
    """Keys added, removed or changed between two states (null equals null)."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    same = None
    for v in VALUE_COLUMNS:
        e = F.col(f"o.{v}").eqNullSafe(F.col(f"n.{v}"))
        same = e if same is None else same & e
    kind = (F.when(F.col(f"o.{key}").isNull(), "added").when(F.col(f"n.{key}").isNull(), "removed")
            .when(~same, "changed"))
    return (j.select(F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key), kind.alias("change_type"),
                     F.col(f"o.{value}").alias("old_value"), F.col(f"n.{value}").alias("new_value"))
            .where(F.col("change_type").isNotNull()))
