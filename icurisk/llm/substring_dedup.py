"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the text's bytes and cuts wherever some of its bits are zero.  Cuts
depend only on the last few bytes, so equal passages fall into equal chunks whatever stands
before them.  Neighbouring chunks are taken together until they are long enough to report, and
these stretches are compared by digest: a document that shares one holds all of it, not only
single chunks.  Overlapping stretches from the same document join into passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icurisk.llm.frames import map_batches, whole_row

GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
WINDOW = 16  # bytes that decide on a cut
CUT_MASK = np.uint32(0xF000)  # a cut at one byte in 16
MIN_CHUNK = 16


def chunk_ends(data: np.ndarray) -> list[int]:
    """End of each chunk in the UTF-8 bytes ``data``: at a cut of the gear hash, moved to the end of its character."""
    rolling, span = GEAR[data], 1
    while span < WINDOW:
        rolling[span:] = rolling[span:] + (rolling[:-span] << np.uint32(span))
        span *= 2
    cuts = np.flatnonzero((rolling & CUT_MASK) == 0) + 1
    whole = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    ends, last = [], 0
    for end in whole[np.searchsorted(whole, cuts)].tolist():
        if end - last >= MIN_CHUNK:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


def stretches(bounds: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last index into ``bounds``, the ascending chunk bounds of a text, of its shortest stretches of ``min_chars``.

    From each chunk one goes forward, and to each chunk that ends none of these one goes back.  So
    the stretches inside any long enough row of chunks cover all of it, and depend on nothing outside.
    """
    count = len(bounds)
    until = np.searchsorted(bounds, bounds + max(min_chars, 1))
    since = np.searchsorted(bounds, bounds - max(min_chars, 1), side="right") - 1
    forward, back = np.flatnonzero(until < count), np.flatnonzero(since >= 0)
    back = back[until[since[back]] != back]
    return np.concatenate((forward, since[back])), np.concatenate((until[forward], back))


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 100) -> DataFrame:
    """``(id, digest, more, start, end)`` of each stretch, positions in characters; a text under ``min_chars`` has none.

    ``digest`` and ``more`` are 96 bits together.  Among 10^13 stretches, far beyond a corpus of 100 TB,
    two different ones agree in all of them with a chance under one in a thousand.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, found, starts, ends = [], [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not text:
                continue
            data = np.frombuffer(text, dtype=np.uint8)
            cuts = np.array([0, *chunk_ends(data)])
            bounds = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[cuts]
            first, last = stretches(bounds, min_chars)
            found += [xxhash.xxh3_128_digest(text[a:b])[:12] for a, b in zip(cuts[first].tolist(), cuts[last].tolist())]
            ids += [key] * len(first)
            starts.append(bounds[first])
            ends.append(bounds[last])
        join = lambda parts: pa.array(np.concatenate([np.empty(0, np.int32), *parts]).astype(np.int32))
        halves = np.frombuffer(b"".join(found), dtype=[("digest", "<i8"), ("more", "<i4")])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(halves["digest"]), pa.array(halves["more"]), join(starts), join(ends)],
            ["id", "digest", "more", "start", "end"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(rows, run, "id long, digest long, more int, start int, end int")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 100) -> DataFrame:
    """``(id, start, end, first_id)``: passages of at least ``min_chars`` that the document ``first_id``, of smaller id, holds too.

    Each stretch of a passage counts for the smallest id that holds it whole.  Where a part of a
    passage stands in a still earlier document, that part has a row of its own, and rows may overlap.
    Positions are in characters; ``end`` is exclusive.  Repeats inside one document, and rows
    without an id, are left alone.
    """
    found = digests(docs, id_col, text_col, min_chars)
    shared = found.groupBy("digest", "more").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    repeated = found.join(shared.select("digest", "more", "first_id"), ["digest", "more"]).where("id > first_id").select("id", "start", "end", "first_id")
    in_text = Window.partitionBy("id", "first_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")
    runs = repeated.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    passages = runs.groupBy("id", "first_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return passages.select(F.col("id").alias(id_col), "start", "end", "first_id")


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages, which may overlap, cut from their texts; other columns and untouched texts stay as they are."""
    spans = passages.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    text, start = F.col("text"), F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    kept = F.aggregate("spans", start, lambda done, s: F.struct(
        F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"])).alias("text"), F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    joined = docs.select(whole_row(docs), F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(spans, "id", "left")
    cut = joined.select("row", F.when(F.col("spans").isNull(), text).otherwise(kept).alias("text"))
    return cut.select(*[(F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
