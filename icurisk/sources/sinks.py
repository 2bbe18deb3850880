"""Writers for experiment outputs and keyed tables.

Every writer takes the destination path (and save mode where it matters) from the
caller.  Per-horizon outputs replace only their own horizon.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_lines(described: DataFrame) -> DataFrame:
    """One line per topic: ``term weight`` pairs in rank order, all separated by one space.

    Weights are plain decimals with up to twelve places, never in scientific notation.
    """
    weight = F.regexp_replace(F.format_string("%.12f", F.col("weight").cast("double")), r"(\.\d+?)0+$", "$1")
    pair = F.concat_ws(" ", F.col("term"), weight)
    ranked = F.array_sort(F.collect_list(F.struct("rank", pair.alias("pair"))))
    return described.groupBy("topic").agg(
        F.array_join(F.transform(ranked, lambda p: p["pair"]), " ").alias("line")
    )


def write_topics(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the topic lines as a text folder, in topic order."""
    lines.orderBy("topic").select("line").write.mode(mode).text(path)


def write_training_set(vectors: DataFrame, path: str, hours: int) -> None:
    """Save labelled vectors under ``hours=H``, replacing that partition only.

    Patient and stay are kept where the vectors have them, since an admission may have several rows.
    """
    keys = [c for c in ("hadm_id", "subject_id", "icustay_id") if c in vectors.columns]
    (
        vectors.select(F.lit(int(hours)).alias("hours"), *keys, "label", "features")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hours")
        .parquet(path)
    )


def report_path(root: str, hours: int) -> str:
    """Folder of the report for one horizon; it names the horizon."""
    return posixpath.join(root, f"hours={int(hours)}")


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Three text lines: the AUC, the dead count, the alive count, in that order."""
    auc = report.get("auc")
    lines = ["" if auc is None else repr(float(auc)), str(int(report["dead"])), str(int(report["alive"]))]
    df = spark.createDataFrame([(lines,)], "lines array<string>").select(F.posexplode("lines").alias("i", "value"))
    df.coalesce(1).orderBy("i").select("value").write.mode("overwrite").text(path)


def latest_per_key(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (rows tied on it are identical).

    Written as a ``max_by`` aggregate so duplicates collapse map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.max_by(F.struct(*others), F.col(version)).alias("_row")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )
