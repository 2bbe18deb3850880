"""Compare a Spark result with DuckDB SQL stating the expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

CLINICAL_TABLES = ["patients", "admissions", "icustays", "severity", "noteevents", "stopwords", "note_dump_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in CLINICAL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), 6) + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (
        f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
        f"only in spark: {only_a[:limit]}; only in duckdb: {only_b[:limit]}"
    )
