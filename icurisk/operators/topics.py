"""Topic model: LDA fitted by expectation maximisation, projection and pooling.

Topic features are *not* topic proportions: a note's feature j is
``sum_t count(t) * W[t, j]`` with ``W`` the unnormalised term-topic matrix of the EM fit
(expected token counts), so features grow with note length.  Vocabulary and matrix are
tables throughout; projection brings the matrix to blocks of long-form counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icurisk.operators.lda import topic_counts
from icurisk.operators.ordering import dense_positions
from icurisk.operators.text import NOTE_KEY, count_vectors
from icurisk.session import ensure_checkpoint_dir, scratch_path

DEFAULT_TOPICS = 35
DEFAULT_LDA_ITERATIONS = 50
DEFAULT_SEED = 11
KEYS_PER_BLOCK = 100_000  # notes or admissions whose counts meet one copy of the matrix
LEAST_KEYS = 5_000  # smaller blocks cost more in copies than they save
AT_ONCE = 1 << 13  # counts that are multiplied at the same time


def _note_entries() -> Callable:
    """Puts each note's entries, which stand together, into one row.  Goes to the executors by value, like all functions made in one."""

    def begins(table: pa.Table) -> np.ndarray:
        note, admission = table[0].to_numpy(), table[1].to_numpy()
        return np.flatnonzero(np.append(True, (note[1:] != note[:-1]) | (admission[1:] != admission[:-1])))

    def listed(table: pa.Table) -> pa.RecordBatch:
        first = begins(table)
        ends = pa.array(np.append(first, len(table)), pa.int32())
        columns = [column.combine_chunks() for column in table.columns]
        keys = [column.take(pa.array(first)) for column in columns[:2]]
        return pa.RecordBatch.from_arrays([*keys, *(pa.ListArray.from_arrays(ends, column) for column in columns[2:])], [*table.column_names[:2], "indices", "values"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the entries of the last note, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table])
                last = int(begins(table)[-1])
                if last:
                    yield listed(table.slice(0, last))
                held = table.slice(last)
        if held is not None:
            yield listed(held)

    return gather


def document_vectors(notes: DataFrame, vocabulary: DataFrame, lowercase: bool = False, path: str | None = None) -> DataFrame:
    """One sparse count vector per note with vocabulary tokens: ``(note_key, hadm_id, vector)``, stored at ``path``, a new folder.

    Notes without such a token have no part in a topic model and get no row.  Vectors are
    written in the stored form of ML vectors and read back as such, so the vocabulary is
    joined like any table and never held by the driver.
    """
    spark = notes.sparkSession
    entries = count_vectors(notes, vocabulary, lowercase).select(
        NOTE_KEY, F.col("hadm_id").cast("long"), F.col("term_id").cast("int"), F.col("count").cast("double"))
    per_note = entries.repartition(NOTE_KEY).sortWithinPartitions(NOTE_KEY, "hadm_id", "term_id").mapInArrow(
        _note_entries(), f"{NOTE_KEY} long, hadm_id long, indices array<int>, values array<double>")
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(vocabulary.count()).cast("int").alias("size"), "indices", "values")
    path = path or scratch_path(spark, "note-vectors")
    per_note.select(NOTE_KEY, "hadm_id", sparse.alias("vector")).write.parquet(path)
    schema = T.StructType([T.StructField(NOTE_KEY, T.LongType()), T.StructField("hadm_id", T.LongType()), T.StructField("vector", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def stored_term_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(hadm_id, term_id, count)``: totals per admission of the note vectors that :func:`document_vectors` stored at ``path``."""
    entries = F.explode(F.arrays_zip(F.col("vector.indices").alias("term_id"), F.col("vector.values").alias("count")))
    return spark.read.parquet(path).select("hadm_id", entries.alias("e")).groupBy("hadm_id", "e.term_id").agg(F.sum("e.count").alias("count"))


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: each counted term's expected counts by topic, as rows ``(term_id, weights array<double>)``."""

    counts: DataFrame
    k: int

    def topicsMatrix(self) -> DenseMatrix:
        """The term-topic matrix on the driver, for small vocabularies."""
        rows = [r["weights"] for r in self.counts.orderBy("term_id").collect()]
        return DenseMatrix(len(rows), self.k, [v for row in rows for v in row], isTransposed=True)


def fit_topics(
    documents: DataFrame,
    k: int = DEFAULT_TOPICS,
    max_iter: int = DEFAULT_LDA_ITERATIONS,
    seed: int = DEFAULT_SEED,
    features: str = "vector",
    checkpoint_interval: int = 10,
) -> TopicModel:
    """LDA by expectation maximisation, one document per row (see :mod:`icurisk.operators.lda`).

    Concentrations are 50/k + 1 for documents and 1.1 for topics.  The same documents give the
    same topics however they are partitioned.
    """
    return TopicModel(topic_counts(documents, k, max_iter, seed, features, checkpoint_interval), k)


def topic_matrix(model: TopicModel, vocabulary: DataFrame) -> DataFrame:
    """The fitted term-topic matrix as rows ``(term_id, weights array<double>)``; zeros for terms that no note counts."""
    ensure_checkpoint_dir(vocabulary.sparkSession)
    every = vocabulary.select(F.col("term_id").cast("int").alias("term_id"))
    # Checkpointed, since several later steps read the matrix.
    return every.join(model.counts, "term_id", "left").select("term_id", F.coalesce("weights", _zeros(model.k)).alias("weights")).checkpoint()


def matrix_long(matrix: DataFrame) -> DataFrame:
    """``(term_id, weights)`` rows to ``(term_id, topic, weight)``."""
    return matrix.select("term_id", F.posexplode("weights").alias("topic", "weight")).select(
        "term_id", F.col("topic").cast("int").alias("topic"), "weight"
    )


def describe_topics(matrix: DataFrame, vocabulary: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` heaviest terms of each topic, weights normalised by the topic's total.

    Ties go to the smaller ``term_id``.  Rows ``(topic, rank, term, weight)``.
    """
    long = matrix_long(matrix)
    totals = long.groupBy("topic").agg(F.sum("weight").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_id").asc())
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(int(n)))
    return (
        ranked.join(F.broadcast(totals), "topic")
        .join(vocabulary.select("term_id", "term"), "term_id")
        .select(
            "topic",
            F.col("rank").cast("int").alias("rank"),
            "term",
            (F.col("weight") / F.col("_total")).alias("weight"),
        )
    )


def _block_sums(key: str, k: int) -> Callable:
    """The sums of one block of keys.  A function made here goes to the executors by value, so this package need not be installed there."""
    at_once = AT_ONCE

    def sums(counts: pa.Table, matrix: pa.Table) -> pa.Table:
        keys = counts[key].combine_chunks().dictionary_encode() if counts.num_rows else pa.DictionaryArray.from_arrays(
            pa.array([], pa.int32()), pa.array([], counts.schema.field(key).type))
        owner, term, count = keys.indices.to_numpy(), counts["term_id"].to_numpy(), counts["count"].to_numpy()
        known = matrix["term_id"].to_numpy()
        by_term = np.argsort(known)
        weights = matrix["weights"].combine_chunks().flatten().to_numpy().reshape(-1, k) if len(known) else np.zeros((0, k))
        order = np.lexsort((term, owner))
        order = order[np.isin(term[order], known)]
        totals = np.zeros((len(keys.dictionary), k))
        for start in range(0, len(order), at_once):
            own = order[start:start + at_once]
            rows = weights[by_term[np.searchsorted(known, term[own], sorter=by_term)]] * count[own, None]
            first = np.flatnonzero(np.diff(owner[own], prepend=-1))
            totals[owner[own][first]] += np.add.reduceat(rows, first, axis=0)
        ends = pa.array(np.arange(len(totals) + 1) * k, pa.int32())
        return pa.table({key: keys.dictionary, "features": pa.ListArray.from_arrays(ends, pa.array(totals.ravel()))})

    return sums


def _scaled_sum(counts: DataFrame, matrix: DataFrame, key: str, keys: int, k: int) -> DataFrame:
    """``sum_t count(t) * W[t]`` per ``key``, of which there are about ``keys``.

    Each block of keys gets its counts and the matrix.  If the counts went to the matrix instead, every
    term of a key could send back a row of ``k`` sums, many times the size of the counts.
    """
    parallel = counts.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(keys / KEYS_PER_BLOCK), min(parallel, math.ceil(keys / LEAST_KEYS)), 1)
    placed = counts.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block"), key, F.col("term_id").cast("int").alias("term_id"), F.col("count").cast("double").alias("count"))
    copies = matrix.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"), F.col("term_id").cast("int").alias("term_id"), "weights")
    schema = T.StructType([counts.schema[key], T.StructField("features", T.ArrayType(T.DoubleType()))])
    return placed.groupBy("_block").cogroup(copies.groupBy("_block")).applyInArrow(_block_sums(key, k), schema)


def _zeros(k: int):
    return F.array_repeat(F.lit(0.0), k)


def project_topics(counts: DataFrame, matrix: DataFrame, notes: DataFrame, k: int) -> DataFrame:
    """Per note row, ``features[j] = sum_t count(t) * W[t][j]``; zeros for notes without counts.

    ``counts`` are long-form ``(note_key, term_id, count)``; ``notes`` lists every note row
    (``note_key, row_id, hadm_id``) so that notes without counted terms are kept.
    """
    projected = _scaled_sum(counts, matrix, NOTE_KEY, notes.count(), k)
    return (
        notes.select(NOTE_KEY, "row_id", "hadm_id")
        .join(projected, NOTE_KEY, "left")
        .select(NOTE_KEY, "row_id", "hadm_id", F.coalesce("features", _zeros(k)).alias("features"))
    )


def pool_vectors(note_vectors: DataFrame, group: str = "hadm_id") -> DataFrame:
    """Element-wise mean of the note vectors of each group."""
    return note_vectors.groupBy(group).agg(
        vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("features")
    )


def fold_weights(notes: DataFrame, order: list[str], group: str = "hadm_id") -> DataFrame:
    """Weight of each note in the repeated fold ``acc = (acc + v_i) / n`` over ``order``.

    Note 1 gets ``n^-(n-1)``, note i >= 2 gets ``n^-(n-i+1)``.  Adds ``fold_weight``.
    Positions come from a global range-partitioned numbering of the narrow key columns,
    so an admission with very many notes is never sorted inside one task.
    """
    narrow = notes.select(NOTE_KEY, group, *order)
    pos = dense_positions(narrow, [group, *order, NOTE_KEY], "_pos")
    first = pos.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    i = F.col("_pos") - F.col("_first") + 1
    power = F.when(i == 1, F.col("_n") - 1).otherwise(F.col("_n") - i + 1)
    weights = pos.join(first, group).select(
        NOTE_KEY, F.pow(F.col("_n").cast("double"), -power.cast("double")).alias("fold_weight")
    )
    return notes.join(weights, NOTE_KEY)


def pool_vectors_fold(note_vectors: DataFrame, order: list[str], group: str = "hadm_id") -> DataFrame:
    """Per group, the repeated fold ``acc = v_1; acc = (acc + v_i) / n`` in ``order``."""
    weighted = fold_weights(note_vectors, order, group)
    scaled = array_to_vector(F.transform("features", lambda v: v * F.col("fold_weight")))
    return weighted.groupBy(group).agg(vector_to_array(Summarizer.sum(scaled)).alias("features"))


def pooled_projection(counts: DataFrame, matrix: DataFrame, sizes: DataFrame, k: int, group: str = "hadm_id") -> DataFrame:
    """Mean of the note projections per group, computed from group-level term totals.

    Since projection is linear, ``mean_i(sum_t c_i(t) W[t]) = sum_t (sum_i c_i(t)) W[t] / n``:
    ``counts`` hold per-group totals ``(group, term_id, count)``, which shrinks the join
    input, and groups without any counted term get zeros.  ``sizes`` holds
    ``(group, n_notes)``, counting every note row.
    """
    summed = _scaled_sum(counts, matrix, group, sizes.count(), k)
    return sizes.join(summed, group, "left").select(
        group,
        F.transform(F.coalesce("features", _zeros(k)), lambda v: v / F.col("n_notes").cast("double")).alias(
            "features"
        ),
    )
