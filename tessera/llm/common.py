"""Helpers shared by the corpus operators: row scans in Arrow batches, column bookkeeping, numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package

# ASCII white space: the characters that separate words and are trimmed from lines.
SPACES = b" \t\n\x0b\x0c\r"

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "binary": pa.binary(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}


def scan_rows(df: DataFrame, function: Callable[..., dict], schema: str, rows: int = 512) -> DataFrame:
    """Apply ``function`` to slices of ``df``, each column given as a list; it returns the columns of
    ``schema`` ("name type, ..."), of any common length. Memory is bounded by ``rows`` rows at a time."""
    ship_package(df.sparkSession)
    arrow = pa.schema([(name, _ARROW[kind]) for name, kind in (part.split() for part in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(*(c.to_pylist() for c in batch.slice(start, rows).columns))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def packed_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that working columns can't clash with them."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")


def unpacked_row(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """The columns packed by :func:`packed_row` with ``outputs`` added; an output replaces a column of its name."""
    named = {k.lower(): v.alias(k) for k, v in outputs.items()}
    kept = df.schema["row"].dataType.names
    old = [named.pop(c.lower()) if c.lower() in named else F.col("row").getField(c).alias(c) for c in kept]
    return df.select(*old, *named.values())


def row_key(doc_id: str, text: str) -> Column:
    """A 128-bit key of a row's id and text, null or not; repeated rows share it."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.concat(F.hex(F.xxhash64(doc_id, whole)), F.lit("-"), F.hex(F.xxhash64(whole, doc_id)))


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str, cells: int = 256) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in column ``name``.

    A key's rows are dealt into hashed cells; each cell is numbered on its own and shifted by the
    sizes of the cells before it, so a key that holds most of the rows is spread over many tasks.
    ``df`` must be materialized: it is read twice and has to be the same both times. ``order`` should
    identify a row; rows equal in it are interchangeable."""
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    own = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(*order)) - 1
    return (dealt.withColumn("_own", own).join(starts, [*keys, "_cell"])
            .withColumn(name, (F.col("_own") + F.col("_start")).cast("long")).drop("_cell", "_own", "_start"))
