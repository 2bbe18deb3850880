"""Repeatable pseudo-random draws keyed by a row's id.

``sample`` and ``randomSplit`` depend on how rows are partitioned.  A draw computed from a
hash of the key gives the same rows on any cluster size, and can be recomputed elsewhere:
``u = first 8 hex digits of md5('<salt>:<seed>:<key>') / 2^32``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from icurisk.functions.clinical import ColumnOrName, _col

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
DEFAULT_SEED = 11


def unit_draw(salt: str, key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) fixed by ``salt``, ``seed`` and the decimal text of ``key``.

    Use different salts for different decisions (sampling vs. splitting), otherwise the
    draws are correlated and, for example, every sampled row lands in training.
    """
    text = F.concat(F.lit(f"{salt}:{seed}:"), _col(key).cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / F.lit(4294967296.0)


def unit_draw_sql(salt: str, key: str, seed: int = DEFAULT_SEED) -> str:
    """The same draw as DuckDB SQL text, for expected-result queries in tests."""
    return f"(('0x' || substr(md5('{salt}:{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
