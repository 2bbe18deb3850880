"""Mixing sources to target weights without sorting.

Every document has a fixed hash.  A source that needs a share of its words takes the documents
whose hash lies below a threshold.  The threshold comes from histograms of words by source and
hash bucket: find the bucket where the budget runs out, split only that bucket into finer ones,
and go on until it holds one document.  A larger budget always takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icurisk.llm.frames import whole_row
from icurisk.session import ensure_checkpoint_dir

LEVEL_BITS = 10
LEVELS = 6
HASH_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(totals: dict[str | None, int], repeats: int = 3) -> dict[str | None, float]:
    """Words each source should give, for a mix as large as all sources together.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  No target exceeds
    ``repeats`` times its source; what a source cannot give is shared again by weight.
    """
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(totals.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit >= repeats * totals[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: float(repeats * totals[s]) for s in full}
        left -= sum(repeats * totals[s] for s in full)
        free -= full
    return targets


def _document_hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col).cast("string")), 64 - HASH_BITS)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size, hash)`` of every row, checkpointed: texts are read once, the refinement reads only this."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       _document_hash(id_col).alias("hash")).checkpoint()


def plan_mix(sizes: DataFrame) -> DataFrame:
    """One row per source of ``document_sizes``: ``(source, source_size, target, passes, threshold)``.

    The mix takes every document of the source ``passes`` times, and those whose hash lies below
    ``threshold`` once more.  One row per source reaches the driver.
    """
    spark = sizes.sparkSession
    totals = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(totals)
    passes = {s: int(targets[s] // totals[s]) if totals[s] else 0 for s in totals}
    budget = {s: targets[s] - passes[s] * totals[s] for s in totals}
    thresholds, prefix = dict.fromkeys(totals, 0), dict.fromkeys(totals, 0)
    unsettled = {s for s in totals if budget[s] > 0}
    for level in range(LEVELS):
        if not unsettled:
            break
        shift = HASH_BITS - LEVEL_BITS * (level + 1)
        border = spark.createDataFrame([(s, prefix[s], budget[s]) for s in unsettled], "border string, prefix long, budget double")
        bucket = F.shiftright("hash", shift)
        inside = sizes.join(border, F.col("source").eqNullSafe(F.col("border")) & (F.shiftright(bucket, LEVEL_BITS) == F.col("prefix")))
        histogram = inside.groupBy("border", bucket.alias("bucket"), "budget").agg(
            F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("single"))
        upto = F.sum("size").over(Window.partitionBy("border").orderBy("bucket"))
        crossed = histogram.withColumn("upto", upto).where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("size") <= F.col("budget")))
        found = {r["border"]: r for r in crossed.collect()}
        for source in list(unsettled):
            row = found.get(source)
            if row is None:  # the budget covers the whole bucket
                thresholds[source] = (prefix[source] + 1) << (shift + LEVEL_BITS)
                unsettled.discard(source)
                continue
            budget[source] -= row["upto"] - row["size"]
            prefix[source] = row["bucket"]
            if row["single"] or level == LEVELS - 1:
                thresholds[source] = (row["bucket"] + (budget[source] * 2 > row["size"])) << shift
                unsettled.discard(source)
    return spark.createDataFrame(
        [(s, totals[s], targets[s], passes[s], thresholds[s]) for s in totals],
        "source string, source_size long, target double, passes int, threshold long")


def _with_copies(rows: DataFrame, plan: DataFrame, source: Column, document_hash: Column) -> DataFrame:
    """``rows`` with their source's plan in ``plan`` and the number of times the mix takes each in ``copies``."""
    planned = rows.join(plan.select(F.struct(*plan.columns).alias("plan")), source.eqNullSafe(F.col("plan.source")))
    return planned.withColumn("copies", F.col("plan.passes") + (document_hash < F.col("plan.threshold")).cast("int"))


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: ``(id, size, source_size, target, taken)``, sizes in words.

    ``taken`` counts repeats; a document the mix leaves out has 0.  Rows that repeat an id are
    taken together.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col)
    return _with_copies(sizes, plan_mix(sizes), F.col("source"), F.col("hash")).select(
        F.col("id").alias(id_col), "size", "plan.source_size", "plan.target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    plan = plan_mix(document_sizes(docs, id_col, text_col, source_col))
    rows = docs.select(whole_row(docs), F.col(source_col).alias("source"), _document_hash(id_col).alias("hash"))
    taken = _with_copies(rows, plan, F.col("source"), F.col("hash")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
