"""Spark session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution with skew splitting,
# Arrow batches for the few Python kernels.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A session for local runs and tests. On a cluster, pass the same settings to spark-submit."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TESSERA_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster names this folder in its configuration; the library only reads it. When it is
    unset (a local session or a test) a fresh private folder is made and set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables written by a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (the ``--py-files`` route), once per context."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tessera-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "tessera"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def work_partitions(spark: SparkSession) -> int:
    """Partitions for an expensive per-row stage: at least the shuffle setting and twice the cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 2)


def spread(df, force: bool = False):
    """Round-robin ``df`` over the cluster before an expensive per-row stage (Python kernels, long
    edge loops) when it is read from too few files to keep every core busy. Looking at the files runs
    no job. Inputs with enough files pass through without a shuffle unless ``force`` is set (used after joins whose small
    output adaptive execution would otherwise merge into a single task)."""
    if df.isStreaming:
        # micro-batches are partitioned by the source
        return df
    spark = df.sparkSession
    if force or 0 < len(df.inputFiles()) < spark.sparkContext.defaultParallelism:
        return df.repartition(work_partitions(spark))
    return df


def spread_rows(df, rows: int, per_task: int):
    """``df``, which has about so many ``rows``, dealt evenly over the cluster with at most about ``per_task`` of them to a
    task, for stages in which each row takes long."""
    return df.repartition(max(work_partitions(df.sparkSession), -(-rows // per_task)))
