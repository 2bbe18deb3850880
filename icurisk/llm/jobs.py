"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.llm import bpe, exact_dedup, language, mixing, quality, secrets, simhash, substring_dedup, warc, whitening
from icurisk.llm.frames import held_out, new_folder, read_table
from icurisk.session import ensure_checkpoint_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The multilingual byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out third."""
    ensure_checkpoint_dir(spark)
    measured = quality.document_statistics(read_table(spark, tables_dir, "documents")).checkpoint()
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    models = quality.train(measured.join(labels, "doc_id"))
    return quality.score(measured, models).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document holds too."""
    return substring_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document."""
    ranks = rank_file()
    decoded = bpe.decode(bpe.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.predict(docs, language.train(docs, ~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives that store equal payloads once, and list the records read back."""
    path = new_folder(spark, "page-archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    ensure_checkpoint_dir(spark)
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.group_copies(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components, from vectors quantized to 64 steps a unit around 1,000,000."""
    ensure_checkpoint_dir(spark)
    found = whitening.whitened_components(read_table(spark, tables_dir, "embeddings"), scale=64, zero_point=1_000_000)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    ensure_checkpoint_dir(spark)
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [secrets.count_of("spans", kind).alias(f"n_{kind}") for kind in secrets.FORMS]
    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *counts, F.sha2(secrets.listed(known).cast("binary"), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))
