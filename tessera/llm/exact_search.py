"""Exact nearest vectors by inner product, with most pairs ruled out by statistics of their segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import packed_vectors, usable_vectors
from tessera.session import ship_package, work_partitions
from tessera.sources.tables import read_table

# Segments into which vectors are cut, coarse to fine.
RESOLUTIONS = (4, 16)
QUERY_ROWS, STEP = 2048, 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two rows is an upper bound of the
    vectors' inner product: the means' product counts once per component, and what deviates from them
    can't add more than the product of the deviations' lengths."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int))
    width = np.diff(cuts)
    mean = np.add.reduceat(vectors, cuts[:-1], axis=1) / width
    spread = np.add.reduceat((vectors - np.repeat(mean, width, axis=1)) ** 2, cuts[:-1], axis=1)
    return np.hstack([mean * np.sqrt(width), np.sqrt(spread)])


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
               floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs (query, row, score) among which each query's ``k`` highest scores are, at or above its ``floor``.

    A query's ``floor`` is a score that ``k`` other rows are known to reach; it is raised in place."""
    out = []
    coarse, fine = ([segment_statistics(v, s) for s in RESOLUTIONS] for v in (queries, rows))
    for at in range(0, len(queries), STEP):
        step = slice(at, at + STEP)
        bound = coarse[0][step] @ fine[0].T
        bound[query_ids[step, None] == row_ids] = -np.inf
        if len(rows) > k:  # k exact scores of promising rows raise the floor
            likely = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            known = np.einsum("qd,qkd->qk", queries[step], rows[likely])
            known[np.take_along_axis(bound, likely, axis=1) == -np.inf] = -np.inf
            floor[step] = np.maximum(floor[step], known.min(axis=1))
        # bounds and the scores of this first pass are rounded, final scores are whole numbers
        slack = 1e-9 * np.abs(bound).max(initial=0, where=np.isfinite(bound)) + 0.5
        near = (bound >= floor[step, None] - slack) & (bound > -np.inf)
        for own, other in zip(coarse[1:], fine[1:], strict=True):
            near &= own[step] @ other.T >= floor[step, None] - slack
        score = np.where(near, queries[step] @ rows.T, -np.inf)
        if len(rows) > k:
            floor[step] = np.maximum(floor[step], np.partition(score, -k, axis=1)[:, -k] - slack)
        q, r = np.nonzero((score >= floor[step, None] - slack) & near)
        exact = np.einsum("ij,ij->i", queries[step][q].astype(np.int64), rows[r].astype(np.int64))
        order = np.lexsort((row_ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        first = np.searchsorted(q, q)
        top = np.arange(len(q)) - first < k
        out.append((q[top] + at, r[top], exact[top]))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def nearest_exact(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row of ``vectors`` that is a query.

    ``vectors`` is a table of :func:`usable_vectors`. Components become floor(scale * x), so scores are whole
    numbers, exact up to 64 bits. (query_id, rank, vec_id, score), ties to
    the smaller id; a query itself and vectors of another length are no candidates. Queries and rows are
    packed into matrices and meet on a grid: every block of queries visits every group of rows, and a task holds
    one block and one matrix of rows at a time."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    groups = work_partitions(spark)
    queries = whole.where(is_query)
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    left = (packed_vectors(queries.repartition(blocks), QUERY_ROWS)
            .select("size", F.col("ids").alias("query_ids"), F.col("data").alias("queries"),
                    F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    right = packed_vectors(whole).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for size, query_ids, query_data, ids, data in batch.itertuples(index=False):
                own = np.frombuffer(query_ids, dtype=np.int64)
                floor = floors.setdefault(bytes(query_ids), np.full(len(own), -np.inf))
                rows = np.frombuffer(ids, dtype=np.int64)
                q, r, score = best_pairs(np.frombuffer(query_data).reshape(-1, size), own,
                                         np.frombuffer(data).reshape(-1, size), rows, k, floor)
                yield pd.DataFrame({"query_id": own[q], "vec_id": rows[r], "score": score})

    # the optimizer doesn't know that queries are repeated for every group, and might broadcast all these copies
    found = (left.join(right.hint("merge"), ["size", "group"]).select("size", "query_ids", "queries", "ids", "data")
             .mapInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, by whole-number inner product, of every fiftieth vector among all others."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest_exact(vectors, F.col("vec_id") % 50 == 0, k=5)
