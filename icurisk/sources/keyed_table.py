"""Parquet tables kept one row per key, with upserts that replace only touched buckets.

Rows live under ``bucket=<id div width>`` partitions, where ``id`` is the first key column: new
rows have new ids, so a batch touches few buckets however large the table is.  The width is
stored with the table, as metadata of that column.  An upsert reads only the buckets its
updates fall in (partition pruning), merges them, writes the merged buckets to a staging
folder, then swaps them in with a dynamic partition overwrite.  The staging folder is complete
before the table changes, so re-running a publish after a failure restores every touched
bucket.  A streaming micro-batch names its own staging folder inside the stream's checkpoint,
so a replayed batch only re-publishes it and batches of different streams never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.session import scratch_path
from icurisk.sources.sinks import latest_per_key

BUCKET = "bucket"
WIDTH = "bucket_width"
DEFAULT_WIDTH = 100_000


def bucket_of(key: list[str], width: int) -> Column:
    return F.coalesce(F.expr(f"`{key[0]}` div {int(width)}"), F.lit(-1))


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller made in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether any bucket was written to the table; one that took only empty batches has no file to read columns from."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and any(status.getPath().getName().startswith(f"{BUCKET}=") for status in fs.listStatus(hpath))


def _write(df: DataFrame, path: str, key: list[str], width: int, overwrite: str) -> None:
    """Write rows that have their bucket; all columns but the bucket keep their order."""
    marked = df.select(*[F.col(c).alias(c, metadata={WIDTH: int(width)}) if c == key[0] else F.col(c) for c in df.columns])
    marked.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(BUCKET).parquet(path)


def write_keyed(df: DataFrame, path: str, key: list[str], width: int = DEFAULT_WIDTH) -> None:
    """Replace the whole table at ``path`` with ``df`` (one row per key expected)."""
    _write(df.withColumn(BUCKET, bucket_of(key, width)).repartition(BUCKET), path, key, width, "static")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)


def batch_written(spark: SparkSession, staging: str) -> bool:
    """Whether a streaming batch has completed its staging folder before."""
    return _fs_exists(spark, staging + "/_SUCCESS")


def _agreed_width(target: DataFrame | None, key: list[str], width: int | None) -> int:
    """The table's own bucket width; a different one would look for keys in the wrong buckets."""
    if target is None:
        return width or DEFAULT_WIDTH
    stored = target.schema[key[0]].metadata.get(WIDTH)
    if stored is None or width not in (None, stored):
        raise ValueError(f"the table has buckets of {stored} ids by {key[0]}, not of {width}")
    return stored


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: list[str],
    version: str,
    width: int | None = None,
    staging: str | None = None,
    with_counts: bool = True,
) -> dict[str, int] | None:
    """Merge ``updates`` into the keyed table at ``path``: per key the greatest ``version`` wins.

    ``width`` is how many ids share a bucket; it is needed for a new table only and must agree
    with an existing one.  With ``with_counts`` returns ``inserted`` (new keys), ``updated``
    (keys replaced by a later version) and ``unchanged_target`` (existing keys left as they
    were); counting the untouched keys scans the whole table, so streaming batches skip it.
    Returns ``None`` without counts, or when a completed ``staging`` folder was only re-published.
    """
    stage = staging or scratch_path(spark, "upsert")
    target = spark.read.parquet(path) if has_rows(spark, path) else None
    width, counts = _agreed_width(target, key, width), None
    if staging is None or not batch_written(spark, staging):
        latest = latest_per_key(updates, key, version).withColumn(BUCKET, bucket_of(key, width)).persist()
        try:
            # One number for each bucket of many ids.
            touched = [r[BUCKET] for r in latest.select(BUCKET).distinct().collect()]
            current = latest.limit(0) if target is None else target.filter(F.col(BUCKET).isin(touched))
            if with_counts:
                counts = _merge_counts(latest, current, key, version, 0 if target is None else target.count())
            merged = latest if target is None else latest_per_key(current.unionByName(latest), key, version)
            _write(merged.repartition(BUCKET), stage, key, width, "static")
        finally:
            latest.unpersist()
    columns = updates.withColumn(BUCKET, F.lit(0).cast("bigint")).schema
    _write(spark.read.schema(columns).parquet(stage), path, key, width, "dynamic")
    if staging is None:
        remove_staging(spark, stage)
    return counts


def _merge_counts(latest: DataFrame, current: DataFrame, key: list[str], version: str, target_keys: int) -> dict[str, int]:
    joined = latest.select(*key, F.col(version).alias("_new")).join(
        current.select(*key, F.col(version).alias("_old")), key, "left"
    )
    c = joined.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull() & (F.col("_new") > F.col("_old"))).alias("updated"),
    ).first()
    return {
        "inserted": int(c["inserted"]),
        "updated": int(c["updated"]),
        "unchanged_target": int(target_keys - c["updated"]),
    }
