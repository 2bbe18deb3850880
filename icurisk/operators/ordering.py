"""Running totals and dense positions over a global order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.  Instead the
rows are range-partitioned on the order, each range computes its own running totals, and
the per-range totals (one row per partition, a proven-small table) give the offsets.
The input is materialised once in the session's checkpoint folder (an action).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icurisk.session import ensure_checkpoint_dir

_PART = "_range_part"


def running_totals(
    df: DataFrame,
    order_cols: list[str],
    sums: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds, for each ``name -> expr`` in ``sums``, the inclusive running sum of ``expr``
    over all rows in ascending ``order_cols``.  Rows tied on ``order_cols`` get an arbitrary
    relative order, so callers pass distinct keys when ties matter.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    # Range bounds come from a sample of the input, so the partition assignment is
    # materialised once (reliably, in the checkpoint folder) before both uses below.
    ranged = (
        df.repartitionByRange(num_partitions, *order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = (
        Window.partitionBy(_PART)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(expr).over(local_w).alias(f"_local_{name}") for name, expr in sums.items()]
    )
    totals = ranged.groupBy(_PART).agg(*[F.sum(expr).alias(f"_total_{name}") for name, expr in sums.items()])
    before_w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        *[
            F.coalesce(F.sum(f"_total_{name}").over(before_w), F.lit(0)).alias(f"_offset_{name}")
            for name in sums
        ],
    )
    out = local.join(F.broadcast(offsets), _PART)
    for name in sums:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.col(f"_offset_{name}"))
    return out.drop(_PART, *[f"_local_{n}" for n in sums], *[f"_offset_{n}" for n in sums])


def dense_positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Adds ``name`` = 0-based position of each row in ascending ``order_cols`` (no gaps).

    Rows must be distinct on ``order_cols`` for the positions to be reproducible.
    """
    out = running_totals(df, order_cols, {name: F.lit(1)})
    return out.withColumn(name, F.col(name) - 1)
