"""Exact deduplication that no group of copies can overload.

Copies are combined in three steps: within each slice of a thousand rows, then per digest and salt, then
per digest over all salts.  A group of copies, however large, reaches the second step with one
row per batch and the last with one row per salt.  Every step compares whole contents, not
only their digests; contents travel compressed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from icurisk.llm.frames import keep_keys, map_batches, map_stream, row_key, ship_package

BLANKS = re.compile(rb"[\x20\x09-\x0D]+")


def normalise(text: bytes) -> bytes:
    """Each run of ASCII white space becomes one space."""
    joined = b" ".join(text.split())
    if not joined:
        return b" " if text else b""
    return (b" " if BLANKS.match(text) else b"") + joined + (b" " if BLANKS.match(text[-1:]) else b"")


def _id_order(value: int | None) -> tuple[bool, int]:
    return value is None, value or 0


def _within_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    packer, groups = zstandard.ZstdCompressor(level=1), {}
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        groups.setdefault(normalise(text or b""), []).append(key)
    ids = [sorted(keys, key=_id_order) for keys in groups.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array([hashlib.sha256(text).digest() for text in groups], pa.binary()), pa.array([i[0] for i in ids], pa.int64()),
         pa.array(ids, pa.list_(pa.int64())), pa.array([packer.compress(text) for text in groups], pa.binary())],
        ["digest", "first", "ids", "content"])


MERGED = "digest binary, salt int, winner long, ids array<long>, n long, content binary"


def _merge_salted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (digest, salt, first): a member row for each, and a winner row with its content at each group's end."""
    key, winners = None, {}

    def closed() -> list[dict]:
        return [{"digest": key[0], "salt": key[1], "winner": w, "ids": None, "n": n, "content": c} for c, (w, n) in winners.items()]

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if (row["digest"], row["salt"]) != key:
                out += closed()
                key, winners = (row["digest"], row["salt"]), {}
            winner, n = winners.get(row["content"], (row["first"], 0))
            winners[row["content"]] = winner, n + len(row["ids"])
            out.append({"digest": key[0], "salt": key[1], "winner": winner, "ids": row["ids"], "n": None, "content": None})
        yield pa.RecordBatch.from_pylist(out, schema=_MERGED_ARROW)
    if winners:
        yield pa.RecordBatch.from_pylist(closed(), schema=_MERGED_ARROW)


_MERGED_ARROW = pa.schema([("digest", pa.binary()), ("salt", pa.int32()), ("winner", pa.int64()), ("ids", pa.list_(pa.int64())),
                           ("n", pa.int64()), ("content", pa.binary())])
_SETTLED_ARROW = pa.schema([("digest", pa.binary()), ("salt", pa.int32()), ("winner", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Winner rows sorted by (digest, winner): each learns the group's final winner and size; a digest has one row per salt."""
    digest, groups = None, {}

    def closed() -> list[dict]:
        return [{"digest": digest, "salt": salt, "winner": winner, "keep_id": rows[0][1], "group_size": sum(r[2] for r in rows)}
                for rows in groups.values() for salt, winner, _ in rows]

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["digest"] != digest:
                out += closed()
                digest, groups = row["digest"], {}
            groups.setdefault(row["content"], []).append((row["salt"], row["winner"], row["n"]))
        yield pa.RecordBatch.from_pylist(out, schema=_SETTLED_ARROW)
    if groups:
        yield pa.RecordBatch.from_pylist(closed(), schema=_SETTLED_ARROW)


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """One row per input row: ``(id, keep_id, group_size, kept, text_sha256)``.

    Texts are copies when equal after ``normalise``; null counts as empty.  The smallest id of a
    group stays.  Null ids sort last, so such a row stays only in a group without any id.  Rows
    that repeat an id with equal texts name the same document: both report it as kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    local = map_batches(rows, _within_batch, "digest binary, first long, ids array<long>, content binary")
    salted = local.withColumn("salt", F.pmod(F.xxhash64("first"), F.lit(salts)).cast("int"))
    in_order = [F.col("digest"), F.col("salt"), F.col("first").asc_nulls_last()]
    merged = map_stream(salted.repartition("digest", "salt").sortWithinPartitions(*in_order), _merge_salted, MERGED)
    winners = merged.where("content is not null").select("digest", "salt", "winner", "n", "content")
    settled = map_stream(
        winners.repartition("digest").sortWithinPartitions("digest", F.col("winner").asc_nulls_last(), "salt"),
        _settle, "digest binary, salt int, winner long, keep_id long, group_size long")
    members = merged.where("ids is not null").select("digest", "salt", "winner", "ids").alias("m")
    s = settled.alias("s")
    same = [F.col("m.digest") == F.col("s.digest"), F.col("m.salt") == F.col("s.salt"), F.col("m.winner").eqNullSafe(F.col("s.winner"))]
    found = members.join(s, same).select(F.explode("m.ids").alias("id"), "s.keep_id", "s.group_size", F.col("m.digest").alias("digest"))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(normalise(text or b"")).hexdigest() for text in texts.to_pylist()], pa.string())


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of each group of copies, with all its columns: one with the smallest id, or without any if none has one.

    Rows are told apart by id and text, so ids may repeat or be missing.
    """
    ship_package(docs.sparkSession)
    digest = F.arrow_udf(_digests, StringType())(F.col(text_col).cast("binary"))
    kept = group_copies(docs, id_col, text_col).where("kept").select(row_key(F.col(id_col), F.col("text_sha256")))
    return keep_keys(docs, row_key(F.col(id_col), digest), kept)
