"""Session helpers: recommended settings and the shared folders a job may write to."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.icurisk.output.dir"

# Settings these jobs are designed around.  Adaptive execution re-plans joins at run time:
# it turns a join into a broadcast only after measuring the small side, and splits
# skewed partitions (one admission can hold a tenth of all notes).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Running per-(admission, term) totals keep state for every pair ever seen; RocksDB
    # keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set with ``setCheckpointDir``).  Jobs cut
    long lineage (LDA iterations, streaming state) there, so it must be a folder every
    executor can reach.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder name not used before, below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def output_root(spark: SparkSession) -> str:
    """Folder for side outputs (topics, training sets, reports, curated tables).

    ``spark.icurisk.output.dir`` when set, else ``<checkpoint folder>/icurisk-output``.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return posixpath.join(checkpoint_root(spark), "icurisk-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
