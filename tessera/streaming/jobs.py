"""Continuous jobs on Structured Streaming.

Every job takes a streaming DataFrame (any source: a folder of arrival files, Kafka, ...) and output
and checkpoint locations. Progress lives in the checkpoint, so a stopped job resumes after the last
committed batch. Outputs are either Spark's file sink (exactly-once through its commit log) or a
table merged batch by batch with writes keyed by the batch id, so a replayed batch rewrites the same
version instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import changelog as C
from tessera.operators.spatial_join import points_in_polygons
from tessera.sources.ingest import CLEAN_PING_COLUMNS, classify_pings
from tessera.streaming.tables import KeyedTable

# Copies of one message are identical rows, so they carry the same arrival time; a one-day horizon
# keeps the de-duplication state bounded while covering any redelivery.
DEDUP_HORIZON = "1 day"


def deduplicated_pings(stream: DataFrame, time_col: str = "received_at", horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Classified pings with repeated messages dropped across batches; the state is bounded by the
    watermark on ``time_col`` (copies of a message are identical, so they share every timestamp)."""
    s = stream.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark(["ping_id"])
    return classify_pings(s, dedupe=False)


def clean_ping_stream(stream: DataFrame, out_path: str, quarantine_path: str, checkpoint: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Append clean pings (partitioned by event_date) and the quarantine of refused ping ids."""
    c = deduplicated_pings(stream)
    trig = trigger or {"availableNow": True}
    q1 = (c.where(F.col("reason").isNull()).select(*CLEAN_PING_COLUMNS).writeStream.format("parquet")
          .partitionBy("event_date").option("path", out_path).option("checkpointLocation", f"{checkpoint}/clean")
          .outputMode("append").trigger(**trig).start())
    q2 = (c.where(F.col("reason").isNotNull()).select("ping_id", "reason").writeStream.format("parquet")
          .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/quarantine")
          .outputMode("append").trigger(**trig).start())
    return [q1, q2]


def geofence_alert_stream(stream: DataFrame, fences: DataFrame, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per (ping, fence) for clean pings strictly inside a fence polygon.
    ``fences`` is static (zone_id, shape); it is broadcast after its size check."""
    c = deduplicated_pings(stream).where(F.col("reason").isNull()).select("ping_id", "device_id", "ts", "lon", "lat")
    hits = points_in_polygons(c, "lon", "lat", fences, "shape", mode="interior")
    return (hits.select("ping_id", "zone_id", "device_id", "ts").writeStream.format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


def zone_window_count_stream(stream: DataFrame, zones: DataFrame, out_path: str, checkpoint: str,
                             window: str = "15 minutes", lateness_minutes: int = 10,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-zone counts of pings in event-time windows, each window emitted once after it closes.

    A ping counts only if it arrived at most ``lateness_minutes`` after its window ended; that rule is a
    plain filter. The watermark on event time trails by the lateness plus one window, so no ping that
    passes the filter can be older than the watermark, and a window is only emitted once no further
    qualifying ping can arrive (the stream comes in arrival order)."""
    delay = f"{lateness_minutes + 15} minutes"
    c = deduplicated_pings(stream, "ts", delay).where(F.col("reason").isNull()) \
        .select("ping_id", "ts", "received_at", "lon", "lat")
    c = c.withColumn("w", F.window("ts", window))
    c = c.where(F.col("received_at") <= F.col("w.end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
    hits = points_in_polygons(c, "lon", "lat", zones, "shape", mode="interior")
    agg = (hits.groupBy("zone_id", F.window("ts", window).alias("win"))
           .agg(F.count(F.lit(1)).alias("n_pings")))
    out = agg.select("zone_id", F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"),
                     "n_pings")
    return (out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def device_position_stream(stream: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per device: its latest clean ping by (ts, ping_id). The streaming aggregate holds
    the newest fix per device in the state store, so a late older fix never wins; each batch's changed
    devices are merged into the position table."""
    c = deduplicated_pings(stream).where(F.col("reason").isNull())
    latest = c.groupBy("device_id").agg(F.max_by(F.struct("ping_id", "ts", "lon", "lat"),
                                                 F.struct("ts", "ping_id")).alias("p"))
    table = KeyedTable(table_path, key=["device_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        # a merge reads its rows several times, and each time would work out the stream's state anew
        table.upsert(batch.select("device_id", "p.ping_id", "p.ts", "p.lon", "p.lat").checkpoint())

    return (latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def parcel_change_stream(spark: SparkSession, base: DataFrame, changes_stream: DataFrame, table_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current parcel table up to date from a stream of change rows in arrival order.

    The streaming aggregate keeps, per parcel, the change with the highest sequence number seen so far
    (a late lower-sequence row or a repeated row cannot replace it). Each batch merges the parcels whose
    last change moved: deleted ones leave the table, others are upserted."""
    table = KeyedTable(table_path, key=["parcel_id"])
    if not table.exists():
        table.write(C.base_state(base))
    c = changes_stream.withColumn("op", F.lower(F.trim("op")))
    payload = F.struct("op", *C.VALUE_COLUMNS, "sequence_number", "committed_at")
    last = c.groupBy("parcel_id").agg(F.max_by(payload, F.col("sequence_number")).alias("c"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # a merge reads its rows several times, and each time would work out the stream's state anew
        rows = batch.select("parcel_id", "c.*").checkpoint()
        upserts = rows.where(F.col("op") != "delete").select(
            "parcel_id", *C.VALUE_COLUMNS, F.col("sequence_number").alias("last_sequence"),
            F.col("committed_at").alias("updated_at"))
        deletes = rows.where(F.col("op") == "delete").select("parcel_id", F.col("sequence_number").alias("last_sequence"))
        table.upsert(upserts, deletes=deletes)

    return (last.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
