"""Latent Dirichlet allocation by expectation maximisation, over blocks of documents.

Each round spreads the count of every term in every document over the topics, by

    (N[term] + b) / (N + b * terms) * (N[document] + a)

with N the counts that the last round gave to the term, to all terms and to the document, and sums
the shares anew.  Documents stay in blocks that are NumPy arrays.  Most entries of a note belong to a few
terms that many notes have: their part of a block is a dense matrix, so that a round multiplies matrices
there, and only the other terms are looked up one by one.  A block sends its sums by term to
ranges of terms and gets back the totals of its own terms, so no task and no driver holds the whole matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from icurisk.session import ensure_checkpoint_dir, remove_made

ENTRIES_PER_BLOCK = 2_000_000
LEAST_ENTRIES = 100_000  # smaller blocks cost more in tasks than they save
AT_ONCE = 1 << 13  # entries whose shares are held at the same time, so that they stay in the processor's cache
ROWS_AT_ONCE = 1 << 8  # documents whose dense part is held at the same time
OFTEN = 0.03  # share of a block's documents from which on a term is in the dense part


def block_steps(k: int, terms: int, ranges: int, document_prior: float, term_prior: float, seed: int) -> tuple[Callable, ...]:
    """The steps of a round.  Functions made here go to the executors by value, so this package need not be installed there."""
    width, at_once, rows_at_once, often = math.ceil(terms / ranges), AT_ONCE, ROWS_AT_ONCE, OFTEN

    def spread(entries: tuple, documents: int, shares: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Counts by topic and document, and by topic and term, when ``shares`` gives each entry's parts."""
        document, term, count, used = entries
        by_document, by_term = np.zeros((k, documents)), np.zeros((k, len(used)))
        for start in range(0, len(document), at_once):
            d, t, c = (column[start:start + at_once] for column in (document, term, count))
            parts = shares(d, t)
            parts *= c / parts.sum(axis=0)
            first = np.flatnonzero(np.diff(d, prepend=-1))
            by_document[:, d[first]] += np.add.reduceat(parts, first, axis=1)
            for total, part in zip(by_term, parts):
                total += np.bincount(t, part, len(used))
        return by_document, by_term

    def sorted_out(document: np.ndarray, term: np.ndarray, count: np.ndarray, used: np.ndarray, documents: int) -> tuple:
        """The entries as a round needs them: those of frequent terms by column of the dense part, the others by document and by term."""
        frequent = np.flatnonzero(np.bincount(term, minlength=len(used)) > often * documents)
        column = np.full(len(used), -1, dtype=np.int32)
        column[frequent] = np.arange(len(frequent))
        dense = column[term] >= 0
        rest = document[~dense], term[~dense], count[~dense]
        return used, frequent, (document[dense], column[term[dense]], count[dense]), rest, np.argsort(rest[1], kind="stable").astype(np.int32)

    def add_sums(totals: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> None:
        """Adds ``rows`` to the totals of their keys; equal keys stand together."""
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        totals[keys[first]] += np.add.reduceat(rows, first, axis=0)

    def respread(entries: tuple, term_part: np.ndarray, document_part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:func:`spread` for shares that are products of a part by term and a part by document, both with a row for each.

        An entry's count over the sum of its products is all that is its own; the parts are multiplied in at the end.
        """
        _, frequent, (document, column, count), (d, t, c), by_term_order = entries
        by_document, by_term = np.zeros_like(document_part), np.zeros_like(term_part)
        frequent_part, frequent_sums = term_part[frequent], np.zeros((len(frequent), k))
        ends = np.searchsorted(document, np.arange(0, len(document_part) + rows_at_once, rows_at_once))
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            rows = slice(i * rows_at_once, (i + 1) * rows_at_once)
            part = document_part[rows]
            ratio = np.zeros((len(part), len(frequent)))
            ratio[document[a:b] - rows.start, column[a:b]] = count[a:b]
            ratio /= part @ frequent_part.T
            by_document[rows] = ratio @ frequent_part
            frequent_sums += ratio.T @ part
        by_term[frequent] = frequent_sums
        ratio = np.empty(len(d))
        pieces = [slice(a, a + at_once // 8) for a in range(0, len(d), at_once // 8)]
        for piece in pieces:
            parts = term_part.take(t[piece], axis=0)
            ratio[piece] = c[piece] / np.einsum("ij,ij->i", parts, document_part.take(d[piece], axis=0))
            add_sums(by_document, d[piece], parts * ratio[piece, None])
        for piece in pieces:
            own = by_term_order[piece]
            add_sums(by_term, t[own], document_part.take(d[own], axis=0) * ratio[own, None])
        return np.ascontiguousarray((by_document * document_part).T), np.ascontiguousarray((by_term * term_part).T)

    def start(index: int, rows: Iterable[Row]) -> Iterator[tuple]:
        """A block with random shares that follow from each document's content, wherever it is."""
        held = [(np.array(r.indices, dtype=np.int64), np.array(r["values"]), r.content) for r in rows]
        none = [np.zeros(0, dtype=np.int64)]
        used, term = np.unique(np.concatenate([i for i, _, _ in held] or none), return_inverse=True)
        document = np.repeat(np.arange(len(held), dtype=np.int32), [len(i) for i, _, _ in held])
        entries = document, term.astype(np.int32), np.concatenate([v for _, v, _ in held] or none).astype(np.float64), used
        content = np.array([c for _, _, c in held], dtype=np.int64).astype(np.uint64)
        topic = (np.arange(k, dtype=np.uint64)[:, None] + np.uint64(k * (seed + 1))) * np.uint64(0x9E3779B97F4A7C15)

        def drawn(d: np.ndarray, t: np.ndarray) -> np.ndarray:
            own = content[d] + (used[t].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)
            shares = np.empty((k, len(d)))
            for row, salt in zip(shares, topic):  # a topic at a time stays in the processor's cache
                x = own + salt
                for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                    x ^= x >> np.uint64(30)
                    x *= np.uint64(factor)
                x >>= np.uint64(11)
                np.add(x, 1.0, out=row)
                row /= 2.0**53
            return shares

        yield index, sorted_out(*entries, len(held)), *spread(entries, len(held), drawn)

    def send(block: tuple) -> Iterator[tuple]:
        index, (used, *_), _, by_term = block
        ends = np.searchsorted(used, np.arange(ranges + 1) * width)
        for r in range(ranges):  # a range without a term of the block still has to tell its total
            own = slice(ends[r], ends[r + 1])
            yield r, (index, used[own] - r * width, by_term[:, own])

    def total(sent: Iterable[tuple]) -> tuple[np.ndarray, list[tuple]]:
        totals, asked = np.zeros((k, width)), []
        for _, (index, rows, sums) in sent:
            totals[:, rows] += sums
            asked.append((index, rows))
        return totals, asked

    def answer(r: int, sent: Iterable[tuple]) -> Iterator[tuple]:
        totals, asked = total(sent)
        for index, rows in asked:
            yield index, (r, totals[:, rows], totals.sum(axis=1))

    def improve(pair: tuple) -> tuple:
        (index, entries, by_document, _), answers = pair
        answers = sorted(answers, key=lambda a: a[0])
        every = sum(a[2] for a in answers) + term_prior * terms
        term_part = (np.concatenate([a[1] for a in answers], axis=1) + term_prior) / every[:, None]
        return index, entries, *respread(entries, np.ascontiguousarray(term_part.T), np.ascontiguousarray(by_document.T) + document_prior)

    def matrix(r: int, sent: Iterable[tuple]) -> Iterator[tuple]:
        totals, _ = total(sent)
        for term in range(r * width, min(terms, (r + 1) * width)):
            yield term, totals[:, term - r * width].tolist()

    return start, send, answer, improve, matrix


def packing() -> tuple[Callable, Callable]:
    """``pack`` turns batches of rows into one value each, ``unpack`` gives the rows back with arrays: far faster than row by row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["packed"])

    def unpack(packed: Iterable[Row]) -> Iterator[Row]:
        for row in packed:
            for batch in pa.ipc.open_stream(row.packed):
                indices, values, content = batch.columns
                ends = np.append(0, np.cumsum(indices.value_lengths().to_numpy()))
                indices, values = indices.flatten().to_numpy(), values.flatten().to_numpy()
                for a, b, c in zip(ends, ends[1:], content.to_pylist()):
                    yield Row(indices=indices[a:b], values=values[a:b], content=c)

    return pack, unpack


def topic_counts(documents: DataFrame, k: int, max_iter: int, seed: int, features: str = "vector", checkpoint_interval: int = 10) -> DataFrame:
    """``(term_id, weights)``: each term's expected count by topic after ``max_iter`` rounds over sparse count vectors.

    The priors ``a`` = 50 / k and ``b`` = 0.1 are concentrations less one.  Blocks are checkpointed every
    ``checkpoint_interval`` rounds so the lineage stays short.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.select(F.unwrap_udt(features).alias("v")).select("v.size", "v.indices", "v.values", F.xxhash64("v.indices", "v.values").alias("content"))
    known = rows.agg(F.max("size").alias("terms"), F.sum(F.size("indices")).alias("entries")).first()
    terms, entries = int(known["terms"] or 0), int(known["entries"] or 0)
    if not terms:
        return spark.createDataFrame([], "term_id int, weights array<double>")
    blocks = max(math.ceil(entries / ENTRIES_PER_BLOCK), min(spark.sparkContext.defaultParallelism, math.ceil(entries / LEAST_ENTRIES)), 1)
    ranges = min(blocks, terms)
    start, send, answer, improve, matrix = block_steps(k, terms, ranges, 50.0 / k, 0.1, seed)

    def by_range(held: RDD) -> RDD:
        return held.flatMap(send).partitionBy(ranges, int)

    def improved(part: Iterable[tuple]) -> Iterator[tuple]:
        block, *answers = part
        yield improve((block, [answer for _, answer in answers]))

    pack, unpack = packing()
    packed = rows.drop("size").repartition(blocks).mapInArrow(pack, "packed binary")
    first = packed.rdd.mapPartitionsWithIndex(lambda index, part: start(index, unpack(part)))
    # Blocks and answers are partitioned alike, so that their union puts each block before its answers without moving it.
    held = first.keyBy(lambda block: block[0]).partitionBy(blocks, int).mapPartitions(lambda part: (block for _, block in part), preservesPartitioning=True)
    held.persist(StorageLevel.MEMORY_AND_DISK)
    saved = []
    try:
        for i in range(1, max_iter + 1):
            answers = by_range(held).mapPartitionsWithIndex(answer).partitionBy(blocks, int).mapPartitions(iter, preservesPartitioning=True)
            better = held.union(answers).mapPartitions(improved, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
            if i % checkpoint_interval == 0 and i < max_iter:
                better.checkpoint()
                saved.append(better)
            better.count()
            held.unpersist()
            held = better
        found = by_range(held).mapPartitionsWithIndex(matrix)
        return spark.createDataFrame(found, "term_id int, weights array<double>").checkpoint()
    finally:
        held.unpersist()
        for made in filter(None, (rdd.getCheckpointFile() for rdd in saved)):
            remove_made(spark, made)
