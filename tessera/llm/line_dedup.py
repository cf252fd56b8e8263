"""Remove lines that many documents share: navigation bars, licence lines, boilerplate."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, packed_row, row_key, scan_rows, unpacked_row
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table


def _line_keys(row_keys: list, doc_ids: list, texts: list) -> dict:
    out: dict = {"row_key": [], "doc_id": [], "pos": [], "line": []}
    for row_key, doc_id, text in zip(row_keys, doc_ids, texts, strict=True):
        for pos, line in enumerate(text.encode().split(b"\n")):
            if key := line.strip(SPACES).lower():
                out["row_key"].append(row_key)
                out["doc_id"].append(doc_id)
                out["pos"].append(pos)
                out["line"].append(xxhash.xxh3_128_digest(key))
    return out


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(text: str, drop) -> str:
        if drop is None:
            return text
        gone = set(drop)
        return "\n".join(line for pos, line in enumerate(text.split("\n")) if pos not in gone)

    return pd.Series([kept(t, d) for t, d in zip(texts, dropped, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents, plus ``n_lines`` (lines
    before) and ``n_dropped``.

    Lines are compared without white space at the ends and with A-Z in lower case; blank lines stay.
    Only 16-byte hashes of lines are shuffled and counted, with a partial count before the shuffle, so
    a line that most documents hold costs one row per task. The positions to drop go back to their
    document, where the other lines are put together again in order.

    A null or empty text is one empty line and comes back empty. Repeated rows get equal results;
    documents with one id count once, all those without id count as one document. Input columns named
    ``n_lines`` or ``n_dropped`` are replaced."""
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(packed_row(docs), whole.alias("text"), F.col(doc_id).cast("string").alias("doc_id"),
                       row_key(doc_id, text).alias("row_key"))
    lines = scan_rows(rows.select("row_key", "doc_id", "text"), _line_keys,
                      "row_key string, doc_id string, pos int, line binary").checkpoint()
    common = (lines.select("line", "doc_id").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_docs).select("line")
              .checkpoint())  # as a table of its own it can be joined with a very common line's rows in parts
    dropped = lines.join(common, "line").groupBy("row_key").agg(F.collect_set("pos").alias("dropped"))
    joined = rows.join(dropped, "row_key", "left")
    without_lines = F.pandas_udf(_without_lines, "string")
    return unpacked_row(joined, {
        text: without_lines("text", "dropped"),
        "n_lines": (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    })


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line dedup leaves of every document: counts of lines and the digest of the kept text."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
