"""Vectors as the search operators take them: one usable vector for each id, packed for matrix work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, vector) without rows that have no id, no vector, or a null or non-finite component.

    An id stands for one vector: of repeated rows one counts, of several vectors the first in array order."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    kept = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    return kept.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def packed_vectors(vectors: DataFrame, rows: int = 4096) -> DataFrame:
    """(size, ids, data): up to ``rows`` vectors of one length in a row, as a matrix of doubles."""
    ship_package(vectors.sparkSession)
    schema = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            values, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for at in range(0, len(own), rows):
                    part = own[at:at + rows]
                    data = values[(ends[part] - size)[:, None] + np.arange(size)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), pa.array([ids[part].tobytes()]), pa.array([data.tobytes()])], schema=schema)

    return vectors.select("vec_id", "vector").mapInArrow(pack, "size int, ids binary, data binary")
