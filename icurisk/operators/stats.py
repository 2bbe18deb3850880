"""Corpus statistics for very large tables: approximate ones in one pass, and exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.functions.text import scoring_tokens
from icurisk.operators.ordering import running_totals


def approx_distinct_terms(notes: DataFrame, group: str = "category", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct scoring tokens per group (HyperLogLog++); 0 for groups without tokens."""
    return (
        notes.select(group, F.explode_outer(scoring_tokens("text")).alias("term"))
        .groupBy(group)
        .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
    )


def approx_note_length_quantiles(
    notes: DataFrame, group: str = "category", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of note length in characters per group."""
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return (
        notes.filter(F.col("text").isNotNull())
        .groupBy(group)
        .agg(q.alias("_q"))
        .select(
            group,
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def exact_medians(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``(*groups, median)``: the middle value of each group, or the mean of the middle two; nulls are skipped.

    Rows are counted per distinct value and the counts summed over a range-partitioned order,
    so a group's values are never gathered in one task.  Groups without a value have no row.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(counts, [*groups, value], {"_last": F.col("_n")}).withColumn("_before", F.col("_last") - F.col("_n"))
    spans = placed.groupBy(*groups).agg(F.min("_before").alias("_start"), F.sum("_n").alias("_size"))

    def at(position: str):
        place = F.col("_start") + F.expr(position)
        return F.max(F.when((F.col("_before") < place) & (place <= F.col("_last")), F.col(value)))

    middle = (at("(_size + 1) div 2") + at("_size div 2 + 1")) / F.lit(2.0)
    return placed.join(spans, groups).groupBy(*groups).agg(middle.alias("median"))
