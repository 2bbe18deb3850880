"""Web archives (WARC 1.1) that store each payload once.

The headers of all records are grouped by payload digest; of equal payloads one record stays a
``response`` and the others become ``revisit`` records that refer to it.  The archives are then
written with fresh headers, as gzip files through Spark, and can be read back.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.llm.frames import map_stream

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END = "\r\n"


def resolve_revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``(id, digest, refers_to)`` for each of ``headers(id, digest, bytes)`` whose payload another record holds.

    Of equal payloads of at least ``min_bytes`` the record with the largest id is the original.
    Records without an id are always stored in full.
    """
    large = headers.where((F.col("bytes") >= min_bytes) & F.col("id").isNotNull())
    originals = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    return large.join(originals, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()


def _fields(fields: dict[str, Column | str]) -> Column:
    """Header lines; a field with a null value is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields.items()]
    return F.concat_ws(LINE_END, *lines)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_bytes: int = 1000, records_per_file: int = 20_000) -> None:
    """Write a record per row below ``path``, a new folder; a null payload counts as empty.

    A revisit record keeps the HTTP header, so the length of the payload it stands for is known.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    digest, size = F.sha1(F.col("payload").cast("binary")), F.octet_length("payload")
    revisits = resolve_revisits(rows.select("id", digest.alias("digest"), size.alias("bytes")), min_bytes).select(
        F.col("id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to")
    resolved = rows.join(revisits, (F.col("id") == F.col("revisit_id")) & (digest == F.col("revisit_digest")), "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(LINE_END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:record:"), c.cast("string"), F.lit(">"))
    header = _fields({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name(F.coalesce(F.col("id").cast("string"), F.lit(""))),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Refers-To": name(F.col("refers_to")),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.octet_length(block).cast("string"),
    })
    record = F.concat(F.lit("WARC/1.1" + LINE_END), header, F.lit(LINE_END * 2), block)
    (resolved.select(record.alias("value")).write.option("lineSep", LINE_END * 2).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", records_per_file).text(path))


RECORDS = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def _record_number(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:record:").removesuffix(">")
    return int(number) if number else None


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file.  A payload that does not match its digest raises ``ValueError``."""
    with gzip.open(io.BytesIO(content)) as stream:
        while stream.readline():
            fields = _header(stream)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            stream.read(len(LINE_END) * 2)
            block.readline()
            size, payload = int(_header(block)["content-length"]), block.read()
            digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
            if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                raise ValueError(f"damaged record {fields['warc-record-id']}")
            yield {"id": _record_number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
                   "refers_to": _record_number(fields.get("warc-refers-to")), "payload_digest": digest, "payload_bytes": size,
                   "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records below ``path``: ``(id, url, record_type, refers_to, payload_digest, payload_bytes, payload)``.

    The payload of a revisit is null.  Without ``payloads`` that column is left out.
    """
    schema = RECORDS if payloads else pa.schema(list(RECORDS)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held = []
                for record in parse_archive(content.as_py()):
                    held.append(record)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    columns = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
    return map_stream(files, run, columns + ", payload binary" * payloads)
