"""A keyed table merged batch by batch, stored as Parquet partitioned by a hash bucket of the key.

Each merge rewrites only the buckets that the batch's keys fall in, with Spark's dynamic partition
overwrite; the merged buckets are first written to the shared checkpoint folder, because Spark cannot
overwrite a path it is reading from. Deleted keys stay as tombstone rows, so a bucket whose keys were
all deleted is still rewritten. Applying the same batch twice gives the same table, so a batch
replayed after a restart is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
DELETED = "_deleted"


class KeyedTable:
    def __init__(self, path: str, key: list[str], buckets: int = 64):
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession()

    def exists(self) -> bool:
        spark = self._spark()
        jpath = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return False
        return any(st.getPath().getName().startswith(BUCKET + "=") for st in fs.listStatus(jpath))

    def _bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def _write(self, df: DataFrame) -> None:
        # a bucket's rows come together first, else every task would write a file into every bucket; large buckets are
        # split over several tasks
        (df.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))

    def read_all(self) -> DataFrame | None:
        """Rows including tombstones, with the bucket and deletion columns."""
        return self._spark().read.parquet(self.path) if self.exists() else None

    def read(self) -> DataFrame | None:
        """The live rows of the table."""
        t = self.read_all()
        return None if t is None else t.where(~F.col(DELETED)).drop(BUCKET, DELETED)

    def write(self, df: DataFrame) -> None:
        """Replace the table with ``df`` (all buckets)."""
        self._write(self._bucket(df).withColumn(DELETED, F.lit(False)))

    def upsert(self, rows: DataFrame, deletes: DataFrame | None = None) -> None:
        """Rows replace the rows with the same key; keys in ``deletes`` become tombstones,
        which keep what other columns of the table ``deletes`` has, such as the sequence of the deletion."""
        cur = self.read_all()
        new = self._bucket(rows).withColumn(DELETED, F.lit(False))
        if cur is None:
            self._write(new)
            return
        payload = [c for c in cur.columns if c not in (BUCKET, DELETED) and c not in self.key]
        if deletes is not None:
            known = [c for c in payload if c in deletes.columns]
            tomb = self._bucket(deletes.select(*self.key, *known)).join(new.select(*self.key), self.key, "left_anti")
            tomb = tomb.select(*self.key, *[F.col(c) if c in known else F.lit(None).cast(cur.schema[c].dataType).alias(c)
                                           for c in payload],
                               BUCKET, F.lit(True).alias(DELETED))
            new = new.select(*cur.columns).unionByName(tomb.select(*cur.columns))
        else:
            new = new.select(*cur.columns)
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        if not touched:
            return
        kept = cur.where(F.col(BUCKET).isin(touched)).join(new.select(*self.key), self.key, "left_anti")
        merged = kept.select(*cur.columns).unionByName(new).checkpoint()
        self._write(merged)
