"""Death-risk scores that follow each admission's first ICU stay as its notes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icurisk.functions.clinical import micros_between
from icurisk.functions.text import counting_tokens
from icurisk.operators.cohort import first_stay
from icurisk.plans.risk import RiskModel
from icurisk.session import ensure_checkpoint_dir
from icurisk.sources import keyed_table
from icurisk.streaming.notes import ADMISSIONS_PER_BUCKET, _refuse_foreign, _run, _upserter, with_earlier

KEY = ["hadm_id", "hours"]


def observed_spans(stays: DataFrame, admissions: DataFrame, every: int = 12) -> DataFrame:
    """``(hadm_id, intime, last)``: entry and last horizon, a multiple of ``every`` hours, that the first stay outlasts."""
    step = F.lit(every * 3_600_000_000)
    spans = first_stay(stays).join(admissions.select("hadm_id"), "hadm_id", "left_semi").groupBy("hadm_id").agg(
        F.max("intime").alias("intime"), F.max("outtime").alias("outtime"))
    last = (F.ceil(micros_between("intime", "outtime") / step) - 1) * every
    return spans.select("hadm_id", "intime", last.cast("int").alias("last")).filter(F.col("last") >= every)


def note_totals(notes: DataFrame, spans: DataFrame, weights: DataFrame, every: int = 12) -> DataFrame:
    """``(hadm_id, hours, n_notes, total)``: notes and their term weights by the first horizon at which they count."""
    step = F.lit(every * 3_600_000_000)
    first = F.greatest(F.floor(micros_between("intime", "charttime") / step) + 1, F.lit(1)) * every
    placed = notes.filter(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull()).join(spans, "hadm_id").withColumn(
        "hours", first.cast("int")).filter(F.col("hours") <= F.col("last"))
    marker = F.array(F.lit(None).cast("string"))
    tokens = placed.select(*KEY, F.explode(F.concat(counting_tokens("text"), marker)).alias("term"))
    # Counted before they meet the weights, so that a frequent word costs no more than others.
    counts = tokens.groupBy(*KEY, "term").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(weights, "term", "left").groupBy(*KEY).agg(
        F.sum(F.when(F.col("term").isNull(), F.col("count")).otherwise(0)).alias("n_notes"),
        F.sum(F.col("count") * F.coalesce("weight", F.lit(0.0))).alias("total"))


def trajectory(totals: DataFrame, spans: DataFrame, model: RiskModel, every: int = 12) -> DataFrame:
    """``(hadm_id, hours, n_notes, score)`` for every horizon from the first with a note to the last of the stay.

    The running sums go over one row per horizon of an admission, not over its notes.
    """
    grid = spans.join(totals.select("hadm_id").distinct(), "hadm_id", "left_semi").select(
        "hadm_id", F.explode(F.sequence(F.lit(every), "last", F.lit(every))).alias("hours"))
    so_far = Window.partitionBy("hadm_id").orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(totals, KEY, "left")
        .select(*KEY, F.sum("n_notes").over(so_far).alias("n_notes"), F.sum("total").over(so_far).alias("_total"))
        .filter(F.col("n_notes") > 0)
        .select(*KEY, "n_notes", model.score("_total", "n_notes").alias("score"))
    )


def stream_risk_trajectory(
    notes: DataFrame, stays: DataFrame, admissions: DataFrame, model: RiskModel, totals: str, scores: str, checkpoint: str,
    width: int = ADMISSIONS_PER_BUCKET, available_now: bool = True,
):
    """Keep the table ``scores`` current for ``admissions`` after each batch of arriving notes.

    The table ``totals`` holds what each horizon's new notes add, so a late note changes every
    horizon after its charted time and a restart neither loses nor doubles one.  Each batch adds to
    its rows in ``totals`` and then replaces the scores of the admissions they belong to.  Neither table may belong to another checkpoint.
    """
    spark = notes.sparkSession
    ensure_checkpoint_dir(spark)
    spans, weights = observed_spans(stays, admissions).checkpoint(), model.term_weights().checkpoint()
    keep_totals = _upserter(spark, totals, checkpoint, KEY, "_batch", width)
    keep_scores = _upserter(spark, scores, checkpoint, KEY, "_batch", width, "scores")

    def merge(batch: DataFrame, batch_id: int) -> None:
        _refuse_foreign(spark, totals, checkpoint, batch_id)
        number = F.lit(int(batch_id)).alias("_batch")
        changed = note_totals(batch, spans, weights).persist()
        try:
            keep_totals(with_earlier(spark, changed, totals, KEY).select("*", number), batch_id)
            if not keyed_table.has_rows(spark, totals):
                return  # no note of these admissions has arrived
            known = keyed_table.read_keyed(spark, totals).join(changed.select("hadm_id").distinct(), "hadm_id", "left_semi")
            keep_scores(trajectory(known.drop("_batch"), spans, model).select("*", number), batch_id)
        finally:
            changed.unpersist()

    writer = notes.select("hadm_id", "charttime", "text").writeStream.foreachBatch(merge)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)
