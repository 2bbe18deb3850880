"""Clinical tables with declared schemas.

Every reader checks the stored schema against the declaration and fails loudly on a
missing column or a different type, instead of silently reading nulls.  Only the declared
columns are selected, so Parquet scans prune the rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", _ID), ("gender", _STR), ("dob", _TS), ("dod", _TS)),
    "admissions": _schema(
        ("hadm_id", _ID),
        ("subject_id", _ID),
        ("admittime", _TS),
        ("dischtime", _TS),
        ("deathtime", _TS),
        ("admission_type", _STR),
    ),
    "icustays": _schema(
        ("row_id", _ID),
        ("subject_id", _ID),
        ("hadm_id", _ID),
        ("icustay_id", _ID),
        ("first_careunit", _STR),
        ("intime", _TS),
        ("outtime", _TS),
    ),
    "severity": _schema(
        ("subject_id", _ID),
        ("hadm_id", _ID),
        ("icustay_id", _ID),
        ("intime", _TS),
        ("outtime", _TS),
        ("sapsii", T.IntegerType()),
    ),
    "noteevents": _schema(
        ("row_id", _ID),
        ("subject_id", _ID),
        ("hadm_id", _ID),
        ("chartdate", _TS),
        ("charttime", _TS),
        ("storetime", _TS),
        ("category", _STR),
        ("description", _STR),
        ("text", _STR),
    ),
    "stopwords": _schema(("term", _STR)),
    "note_dump_lines": _schema(("dump_file", _STR), ("line_no", _ID), ("line", _STR)),
}

NOTE_COLUMNS = [f.name for f in SCHEMAS["noteevents"].fields]

# Types a reader may widen to the declared one when ``widen=True``.
_WIDENING = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.TimestampType(), T.TimestampNTZType()),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table", widen: bool = False) -> DataFrame:
    """Select the declared columns of ``df`` in order, failing on a missing or retyped column."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: declared column {field.name!r} is missing")
        have = stored[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif widen and (have, field.dataType) in _WIDENING:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return posixpath.join(tables_dir, f"{name}.parquet")


def table_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time of each file of the table at ``path``; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found]


def read_table(spark: SparkSession, path: str, name: str, widen: bool = False) -> DataFrame:
    """Read the Parquet table at ``path`` and conform it to the declared schema of ``name``."""
    return conform(spark.read.parquet(path), SCHEMAS[name], name, widen=widen)


def scan_clinical_table(spark: SparkSession, path: str, name: str = "noteevents") -> DataFrame:
    """Read a whole clinical table, every row unchanged, in parallel file splits.

    Fails when a declared column is missing or has another type.
    """
    return read_table(spark, path, name)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return read_table(spark, table_path(tables_dir, name), name)


def jdbc_scan(
    spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int, upper_bound: int, num_partitions: int, **options: str,
) -> DataFrame:
    """Read a whole database table over JDBC in ``num_partitions`` range queries on a numeric column.

    Rows outside the bounds are read too, by the first and the last query.  Credentials belong in
    ``options`` (``user``, ``password``) supplied by the caller, never in code.
    """
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, partitionColumn=partition_column, lowerBound=str(lower_bound), upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return reader.options(**options).load()


def read_stopwords(stopwords: DataFrame, column: str = "term") -> DataFrame:
    """The distinct stop words, verbatim: no trimming or case folding, '' kept as a term."""
    return stopwords.select(F.col(column).alias("term")).filter(F.col("term").isNotNull()).distinct()


def read_stopwords_text(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from a text file, one term per line, taken verbatim."""
    return spark.read.text(path).select(F.col("value").alias("term")).distinct()


# ---------------------------------------------------------------- expected results as DuckDB SQL

SCAN_CLINICAL_TABLE_SQL = """
SELECT row_id, subject_id, hadm_id, chartdate, charttime, storetime, category, description, text FROM noteevents
"""

READ_STOPWORDS_SQL = "SELECT DISTINCT term FROM stopwords WHERE term IS NOT NULL"
