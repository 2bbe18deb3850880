"""Streaming versions of note curation, windowing and per-admission term totals.

Each job reads notes as a file stream, keeps its progress in a checkpoint folder and
writes with exactly-once semantics, so a stopped job resumes without losing or doubling
a row.  Nothing is dropped for arriving late: these jobs set no watermark, because a
note stored weeks after it was charted still belongs to its admission.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.functions.text import counted, scoring_tokens
from icurisk.operators.cohort import notes_in_window, window_cutoffs
from icurisk.operators.curation import NOTE_KEY_COLUMNS, NOTE_VERSION
from icurisk.sources import keyed_table
from icurisk.session import ensure_checkpoint_dir
from icurisk.sources.tables import NOTE_COLUMNS, SCHEMAS, table_files

TERM_KEY = ["hadm_id", "term"]
ADMISSIONS_PER_BUCKET = 1000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: folders as they are, a single file as an exact glob."""
    if any(ch in path for ch in "*?[{") or _is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def files_read(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    """The files that a file stream with this checkpoint has read, by name, with their change times."""
    log = f"{checkpoint.rstrip('/')}/sources/0"
    if not keyed_table.table_exists(spark, log):
        return {}
    entries = spark.read.text(log).where("value LIKE '{%'").select(F.from_json("value", "path string, timestamp long").alias("f"))
    return {unquote(r.path).rsplit("/", 1)[-1]: r.timestamp for r in entries.select("f.*").distinct().collect()}


def can_continue(spark: SparkSession, path: str, checkpoint: str) -> bool:
    """Whether every file that the stream has read still stands unchanged in ``path``.

    A stream reads new files only, so one that was changed or replaced would never be read again.
    """
    now = {name: changed for name, _, changed in table_files(spark, path)}
    return all(now.get(name) == changed for name, changed in files_read(spark, checkpoint).items())


def read_note_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notes arriving as Parquet files under ``path``, with the declared note schema."""
    reader = spark.readStream.schema(SCHEMAS["noteevents"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _staging(checkpoint: str, batch_id: int, table: str = "upserts") -> str:
    return f"{checkpoint.rstrip('/')}/{table}/batch={int(batch_id)}"


def _upserter(spark: SparkSession, target: str, checkpoint: str, key: list[str], version: str, width: int | None, table: str = "upserts"):
    """A function of a batch and its number that merges the batch into ``target``.

    A batch starts only when the one before is committed, so the staging folders that earlier
    batches of this run have left are removed then.
    """
    left: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        staging = _staging(checkpoint, batch_id, table)
        made_now = not keyed_table.batch_written(spark, staging)
        keyed_table.upsert(spark, batch, target, key, version, width=width, staging=staging, with_counts=False)
        for path in left:
            keyed_table.remove_staging(spark, path)
        left[:] = [staging] if made_now else []

    return merge


def stream_note_ingest(
    notes: DataFrame,
    target: str,
    checkpoint: str,
    width: int | None = None,
    available_now: bool = True,
):
    """Upsert each arriving batch into the curated notes table at ``target`` by ``row_id``.

    The latest ``storetime`` wins whether a newer version arrives before or after an older
    one; identical copies collapse.  Returns the streaming query (finished when
    ``available_now``).
    """
    merge = _upserter(notes.sparkSession, target, checkpoint, NOTE_KEY_COLUMNS, NOTE_VERSION, width)
    writer = notes.select(*NOTE_COLUMNS).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_notes_in_window(
    notes: DataFrame,
    stays: DataFrame,
    sink: str,
    checkpoint: str,
    hours: int = 24,
    available_now: bool = True,
):
    """Append arriving notes charted before hour H of their first ICU stay to ``sink``.

    ``stays`` is a static table: its per-admission cutoffs are computed once and
    checkpointed before the stream starts, so micro-batches only join against them.  The
    stream-static join needs no state, and the file sink commits each batch exactly once.
    """
    ensure_checkpoint_dir(notes.sparkSession)
    cutoffs = window_cutoffs(stays, hours).checkpoint(eager=True)
    windowed = notes_in_window(notes, stays, hours, cutoffs=cutoffs)
    writer = windowed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(writer.outputMode("append"), available_now)


def term_entries(notes: DataFrame) -> DataFrame:
    """Per note: one row for each distinct token, then one null-term note marker.

    Rows ``(hadm_id, term, occurrences, with_term, is_note)``; summing them per
    ``(hadm_id, term)`` yields TF-IDF's inputs in one aggregation.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("count")))
    entries = F.inline(F.concat(counted(scoring_tokens("text")), marker))
    return notes.filter(F.col("hadm_id").isNotNull()).select("hadm_id", entries).select(
        "hadm_id",
        "term",
        F.col("count").alias("occurrences"),
        F.col("term").isNotNull().cast("bigint").alias("with_term"),
        F.col("term").isNull().cast("bigint").alias("is_note"),
    )


def running_term_totals(notes: DataFrame) -> DataFrame:
    """Per ``(hadm_id, term)``: ``tf_total``, ``notes_with_term``, ``n_notes`` (null-term rows)."""
    return term_entries(notes).groupBy(*TERM_KEY).agg(
        F.sum("occurrences").alias("tf_total"),
        F.sum("with_term").alias("notes_with_term"),
        F.sum("is_note").alias("n_notes"),
    )


def _refuse_foreign(spark: SparkSession, target: str, checkpoint: str, batch_id: int) -> None:
    """Running totals start from nothing with a checkpoint, so its first batch must not find a table."""
    if batch_id == 0 and not keyed_table.batch_written(spark, _staging(checkpoint, 0)) and keyed_table.table_exists(spark, target):
        raise ValueError(f"{target} holds the totals of another checkpoint")


def with_earlier(spark: SparkSession, sums: DataFrame, target: str, key: list[str]) -> DataFrame:
    """A batch's ``sums`` by ``key`` plus what the totals table at ``target`` holds for the same keys.

    A batch that has completed its staging folder is only published again, so nothing is added twice.
    """
    if not keyed_table.has_rows(spark, target):
        return sums
    values = [c for c in sums.columns if c not in key]
    known = keyed_table.read_keyed(spark, target).select(*[F.col(c).alias(f"_old_{c}") for c in sums.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in key])
    return sums.join(known, same, "left").select(*key, *[(F.col(c) + F.coalesce(f"_old_{c}", F.lit(0))).alias(c) for c in values])


def stream_admission_term_counts(
    notes: DataFrame,
    target: str,
    checkpoint: str,
    width: int = ADMISSIONS_PER_BUCKET,
    available_now: bool = True,
):
    """Maintain running per-admission term totals across batches and restarts.

    The keyed table at ``target`` holds the totals; each batch is summed by itself and added to
    the rows that it changes.  A new checkpoint starts its totals from nothing, so it refuses a
    ``target`` that another one has filled.
    """
    spark = notes.sparkSession
    upsert = _upserter(spark, target, checkpoint, TERM_KEY, "_batch", width)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _refuse_foreign(spark, target, checkpoint, batch_id)
        totals = with_earlier(spark, running_term_totals(batch), target, TERM_KEY)
        upsert(totals.withColumn("_batch", F.lit(int(batch_id))), batch_id)

    writer = notes.select("hadm_id", "text").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def admission_term_counts(totals: DataFrame) -> DataFrame:
    """Term rows of a totals table with each admission's note count attached."""
    notes = totals.filter(F.col("term").isNull()).select("hadm_id", F.col("n_notes").alias("_n"))
    return (
        totals.filter(F.col("term").isNotNull())
        .join(notes, "hadm_id")
        .select("hadm_id", "term", "tf_total", "notes_with_term", F.col("_n").alias("n_notes"))
    )
