"""Declared-schema readers and the JDBC option checks."""

import os

import pytest
from pyspark.sql import functions as F

from icurisk.sources import tables


def test_scan_fails_on_missing_or_retyped_column(spark, scratch, data_dir):
    src = tables.table_path(os.path.join(data_dir, "sf0.001"), "noteevents")
    notes = spark.read.parquet(src)
    missing = os.path.join(scratch, "missing.parquet")
    notes.drop("storetime").write.parquet(missing)
    with pytest.raises(tables.SchemaMismatch, match="storetime"):
        tables.scan_clinical_table(spark, missing, "noteevents")
    retyped = os.path.join(scratch, "retyped.parquet")
    notes.withColumn("row_id", F.col("row_id").cast("string")).write.parquet(retyped)
    with pytest.raises(tables.SchemaMismatch, match="row_id"):
        tables.scan_clinical_table(spark, retyped, "noteevents")


def test_scan_keeps_every_row_unchanged(spark, data_dir):
    src = tables.table_path(os.path.join(data_dir, "sf0.01"), "noteevents")
    got = tables.scan_clinical_table(spark, src)
    assert got.columns == tables.NOTE_COLUMNS
    raw = spark.read.parquet(src)
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_widening_only_when_asked(spark):
    df = spark.createDataFrame([(1, "x")], "term_id int, term string")
    schema = tables.T.StructType([tables.T.StructField("term_id", tables.T.LongType())])
    with pytest.raises(tables.SchemaMismatch):
        tables.conform(df, schema)
    assert tables.conform(df, schema, widen=True).schema == schema


def test_jdbc_tables_are_never_read_in_one_task(spark):
    with pytest.raises(TypeError, match="upper_bound"):
        tables.jdbc_scan(spark, "jdbc:unused", "t", partition_column="id", lower_bound=0)


def test_stopwords_taken_verbatim(spark):
    # Made up for the test: a dirty stop-word list.
    sw = spark.createDataFrame([("the",), ("The",), (" with",), ("the",), ("",), (None,)], "term string")
    assert sorted(r.term for r in tables.read_stopwords(sw).collect()) == ["", " with", "The", "the"]


def test_stopwords_from_text_file(spark, scratch):
    path = os.path.join(scratch, "stopwords.txt")
    with open(path, "w") as f:
        f.write("the\nThe\n with\nthe\nand\n")
    assert sorted(r.term for r in tables.read_stopwords_text(spark, path).collect()) == [" with", "The", "and", "the"]
