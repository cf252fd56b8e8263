"""Deal a corpus into shards that are balanced in bytes, tokens and rows at once."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_rows, scan_rows
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

MEASURES = ("bytes", "tokens", "rows")
# Bytes decide how long a shard takes to read, so they weigh most when the three disagree.
WEIGHTS = np.array([8.0, 1.0, 1.0])
# The smallest groups, with this share of the bytes, level the shards' bytes alone.
LEVELLING = 0.25
# Groups packed by one task, and the largest number of such tasks.
BLOCK_GROUPS, MAX_BLOCKS = 100_000, 2_000
# Parts into which a group is cut that no shard could hold whole.
PARTS = 64


def _measured(ids: list, texts: list) -> dict:
    data = [(t or "").encode() for t in texts]
    return {"doc_id": ids, "size": [len(d) + 1 for d in data], "tokens": [len(d.split()) for d in data],
            "text_crc32": [zlib.crc32(d) for d in data], "text_key": [xxhash.xxh3_128_digest(d) for d in data]}


def pack_vectors(vectors: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Vector bin packing: each row of ``vectors``, largest first, goes to the bin whose residual
    capacity has the highest dot product with it. ``capacity`` (bins x measures) is updated in place."""
    chosen = np.empty(len(vectors), dtype=np.int32)
    weighted = vectors * WEIGHTS
    order = np.lexsort((-vectors.sum(axis=1), -weighted.max(axis=1)))
    placed = np.cumsum(vectors[order, 0])
    weighted[order[placed > (1 - LEVELLING) * placed[-1:].sum()], 1:] = 0
    for i in order:
        chosen[i] = b = int(np.argmax(capacity @ weighted[i]))
        capacity[b] -= vectors[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, tokens, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Rows with equal texts form a group and share a shard, unless the group alone outweighs one: then it
    is cut into parts by document id. Groups are vectors of bytes, tokens and rows. The few that are large beside
    a block's share of a shard (a bounded number, whatever the corpus) are packed first; the others are
    packed in hashed blocks, one per task, each block filling the shards in proportion to what the large
    groups left free. ``slot`` numbers the rows of a shard from 0 without gaps.

    A null text weighs as an empty one (one byte, no token); repeated rows are placed each; null ids are
    kept; an empty table gives an empty result."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = scan_rows(docs.select("doc_id", "text"), _measured,
                     "doc_id long, size long, tokens long, text_crc32 long, text_key binary")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).checkpoint()
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    parts = rows.groupBy("text_key", "part").agg(*sums)
    groups = parts.groupBy("text_key").agg(*(F.sum(m).alias(m) for m in MEASURES))
    total = groups.agg(*(F.sum(m).alias(m) for m in MEASURES), F.count(F.lit(1)).alias("groups")).first()
    totals = {m: max(total[m] or 0, 1) for m in MEASURES}
    blocks = min(MAX_BLOCKS, math.ceil(total["groups"] / BLOCK_GROUPS)) or 1

    def share(m: str) -> F.Column:
        return F.col(m) / F.lit(float(totals[m]))

    heaviest = F.greatest(*(share(m) for m in MEASURES))
    # at most `shards` groups for each measure can outweigh a shard, so this list is short
    cut = F.broadcast(groups.where(heaviest > 1 / shards).select("text_key"))
    units = (groups.where(heaviest <= 1 / shards).withColumn("part", F.lit(-1))
             .unionByName(parts.join(cut, "text_key")))
    units = units.select("text_key", "part", heaviest.alias("heaviest"), *(share(m).alias(m) for m in MEASURES)).checkpoint()

    # shares add up to 1, so no more than 3 / limit units are above the limit
    limit = 1 / (shards * max(64, 4 * blocks))
    large = units.where(F.col("heaviest") > limit).orderBy("text_key", "part").toPandas()
    free = np.full((shards, len(MEASURES)), 1 / shards)
    large["shard"] = pack_vectors(large[list(MEASURES)].to_numpy(dtype=float).reshape(-1, len(MEASURES)), free)
    free = np.maximum(free, 0)
    free /= np.maximum(free.sum(axis=0), 1e-300)

    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["text_key", "part"], ignore_index=True)
        vectors = block[list(MEASURES)].to_numpy()
        block["shard"] = pack_vectors(vectors, free * vectors.sum(axis=0))
        return block[["text_key", "part", "shard"]]

    placed_schema = "text_key binary, part int, shard int"
    small = (units.where(F.col("heaviest") <= limit)
             .groupBy(F.pmod(F.xxhash64("text_key", "part"), F.lit(blocks)).alias("block"))
             .applyInPandas(pack_block, placed_schema))
    first = spark.createDataFrame(
        [(bytes(k), int(p), int(s)) for k, p, s in large[["text_key", "part", "shard"]].itertuples(index=False)], placed_schema)
    placed = small.unionByName(first)
    whole = placed.where(F.col("part") < 0).select("text_key", F.col("shard").alias("whole"))
    in_parts = F.broadcast(placed.where(F.col("part") >= 0))
    dealt = (rows.join(whole, "text_key", "left").join(in_parts, ["text_key", "part"], "left")
             .select("doc_id", "size", "tokens", "text_crc32", F.coalesce("whole", "shard").alias("shard")).checkpoint())
    return number_rows(dealt, ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size in bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")
