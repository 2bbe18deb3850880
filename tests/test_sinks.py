"""Writers: per-horizon partitions, the three-line report and topic lines."""

import os


from icurisk.sources import sinks


def test_training_set_replaces_only_its_horizon(spark, scratch):
    path = os.path.join(scratch, "training")
    rows = lambda ids: spark.createDataFrame([(i, float(i % 2), [1.0, 2.0]) for i in ids], "hadm_id bigint, label double, features array<double>")
    sinks.write_training_set(rows([1, 2]), path, 6)
    sinks.write_training_set(rows([3, 4, 5]), path, 24)
    sinks.write_training_set(rows([7]), path, 24)
    back = {(r.hours, r.hadm_id) for r in spark.read.parquet(path).collect()}
    assert back == {(6, 1), (6, 2), (24, 7)}


def test_report_has_three_ordered_lines(spark, scratch):
    path = sinks.report_path(os.path.join(scratch, "report"), 24)
    assert path.endswith("hours=24")
    sinks.write_report(spark, {"auc": 0.75, "dead": 12, "alive": 30}, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.splitlines() == ["0.75", "12", "30"]


def test_topic_lines(spark, scratch):
    described = spark.createDataFrame(
        [(0, 2, "fever", 0.25), (0, 1, "pain", 0.5), (1, 1, "stable", 1.0)], "topic int, rank int, term string, weight double"
    )
    lines = {r.topic: r.line for r in sinks.topic_lines(described).collect()}
    assert lines == {0: "pain 0.5 fever 0.25", 1: "stable 1.0"}
    path = os.path.join(scratch, "topics")
    sinks.write_topics(sinks.topic_lines(described), path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["pain 0.5 fever 0.25", "stable 1.0"]


def test_latest_per_key_collapses_copies(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 5, None)], "k bigint, v bigint, s string")
    got = sorted(tuple(r) for r in sinks.latest_per_key(df, ["k"], "v").collect())
    assert got == [(1, 2, "b"), (2, 5, None)]
    assert sinks.latest_per_key(df, ["k"], "v").columns == ["k", "v", "s"]
