"""Corpus preparation in five stages, each written as Parquet and read again by the next.

A stage takes the session, the rows its predecessor kept and the folder of tables, works on all
rows and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.llm import bpe, exact_dedup, language, mixing, simhash
from icurisk.llm.frames import held_out, new_folder, read_table
from icurisk.llm.jobs import rank_file
from icurisk.session import ensure_checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language and store the predicted one as ``lang``."""
    return language.keep_identified(docs, language.train(docs, ~held_out("doc_id")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    ensure_checkpoint_dir(spark)
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source by its weight; one that is taken twice gives two rows."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded_sha256)``: token ids of every document, and the digest of the bytes they decode to."""
    ranks = rank_file()
    return bpe.decode(bpe.encode(docs, ranks), ranks).select("doc_id", "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored below the shared checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
