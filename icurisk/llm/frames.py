"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from icurisk.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def held_out(id_col: str) -> Column:
    """True for the third of all ids that no model may learn from (crc32 of the id as text, modulo 3, is 1)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


ROWS_AT_ONCE = 1000
BLOCK = 256
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ready the session for Python on the executors, once per application.

    This package goes to them, so that it need not be installed there.  Documents are long rows:
    Arrow batches hold at most ``ROWS_AT_ONCE`` of them unless the session says otherwise, since
    the default of ten times as many takes much memory outside the heap.
    """
    if spark.sparkContext.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), package.name), "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)
    if spark.conf.get(BATCH_CONF) == "10000":
        spark.conf.set(BATCH_CONF, str(ROWS_AT_ONCE))


def map_stream(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to the stream of Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to slices of at most ``ROWS_AT_ONCE`` rows, each by itself, which bounds memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (fn(batch.slice(at, ROWS_AT_ONCE)) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))

    return map_stream(df, run, schema)


def row_key(row_id: Column, digest: Column) -> Column:
    """What tells documents apart where ids repeat or are missing: the digest of the text with the id."""
    return F.concat(digest, F.lit(":"), F.coalesce(row_id.cast("long").cast("string"), F.lit("")))


def quoted(name: str) -> Column:
    """The column ``name`` of a table, also where the name holds dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, so that no working column clashes with them; ``select("row.*")`` gives them back."""
    return F.struct(*map(quoted, docs.columns)).alias("row")


def places(sizes: Column) -> Column:
    """``array<int>``: the sum of all sizes before each one.

    Sums are taken in blocks, so that the work does not grow with the square of the array.
    """

    def before(numbers: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(numbers, start, lambda done, n: F.struct((done["at"] + n).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")), lambda done: done["all"])

    blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK)), lambda at: F.slice(sizes, at, BLOCK))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
    shifted = F.zip_with(blocks, before(totals), lambda block, at: F.transform(before(block), lambda n: n + at))
    return F.when(F.size(sizes) > 0, F.flatten(shifted)).otherwise(F.array().cast("array<int>"))


def keep_keys(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """For each ``key`` in the only column of ``kept`` exactly one row of ``docs``, with all its columns.

    Rows that share a key are reduced before they are shuffled, so any number of them will do; the
    choice among them depends on their content only.
    """
    keyed = docs.select(key.alias("key"), whole_row(docs))
    single = keyed.groupBy("key").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return single.join(kept.toDF("key"), "key", "left_semi").select("row.*")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, below the checkpoint folder that all executors share."""
    return posixpath.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
