"""Latent features: admissions projected on the main right singular vectors of their term matrix.

The matrix is held in blocks of admissions and terms, so neither the vocabulary nor an
admission is ever in one place.  A subspace three times as wide as needed is multiplied
by the matrix and its transpose until its singular values settle (randomised subspace iteration).
Only sums as large as the square of that width reach the driver.
"""

from __future__ import annotations

import math
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.operators.ordering import dense_positions
from icurisk.session import ensure_checkpoint_dir, remove_made

BLOCK = 1024  # admissions and terms of a block
TOGETHER = 16  # blocks that meet one part of the subspace in the same task
SETTLED = 0.0005
MOST_ROUNDS = 100


def _multiply(blocks: RDD, dense: RDD, to: int, count: int) -> RDD:
    """Sum of the products of all blocks and the parts of ``dense``, by the block number at place ``to``.

    ``blocks`` are ``((i, j), (rows, columns, values))``; ``to`` is 0 for the matrix and 1 for its
    transpose, ``count`` the number of results.
    """
    size, shares = BLOCK, math.ceil(count / TOGETHER)

    def product(pair):
        (number, cells), part = pair
        matrix = np.zeros((size, size))
        matrix[cells[to], cells[1 - to]] = cells[2]
        return number, matrix @ part

    placed = blocks.map(lambda b: ((b[0][1 - to], b[0][to] % shares), (b[0][to], b[1])))
    copies = dense.flatMap(lambda d: [((d[0], share), d[1]) for share in range(shares)])
    parts = blocks.getNumPartitions()
    return placed.join(copies, parts).map(lambda joined: product(joined[1])).reduceByKey(add, parts)


def _spectrum(dense: RDD) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a tall matrix, falling, and its right singular vectors; those that are only rounding are left out."""
    values, vectors = np.linalg.eigh(dense.map(lambda d: d[1].T @ d[1]).treeReduce(add))
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > values[0] * 1e-12
    return values[real], vectors[:, real]


def latent_features(values: DataFrame, k: int, seed: int = 11) -> DataFrame:
    """``(hadm_id, features)`` for each admission of ``values(hadm_id, term_id, value)``, which holds each pair once.

    Feature j is the row of the admission times the right singular vector with the j-th greatest
    singular value; features beyond the rank of the matrix are 0.  ``seed`` fixes where the search
    starts, so a repeated run gives the same features up to rounding.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = dense_positions(values.select("hadm_id").distinct(), ["hadm_id"], "position").checkpoint()
    cell = F.struct((F.col("position") % BLOCK).cast("int").alias("row"), (F.col("term_id") % BLOCK).cast("int").alias("column"), "value")
    packed = values.join(numbered, "hadm_id").groupBy(
        F.expr(f"position div {BLOCK}").alias("i"), F.expr(f"term_id div {BLOCK}").alias("j")).agg(F.collect_list(cell).alias("cells")).select(
        "i", "j", "cells.row", "cells.column", "cells.value").checkpoint()
    n_i, n_j, n_blocks = (n or 0 for n in packed.agg(F.max("i") + 1, F.max("j") + 1, F.count(F.lit(1))).first())
    if not n_i:
        return values.select("hadm_id", F.array_repeat(F.lit(0.0), k).alias("features"))
    parts = min(n_blocks, packed.rdd.getNumPartitions())  # few blocks need few tasks
    blocks = packed.rdd.coalesce(parts).map(lambda b: ((b[0], b[1]), (np.array(b[2]), np.array(b[3]), np.array(b[4])))).persist(StorageLevel.MEMORY_AND_DISK)
    size, width = BLOCK, 3 * k
    terms = packed.select("j").distinct().rdd.coalesce(parts).map(lambda r: (r[0], np.random.default_rng([seed, r[0]]).standard_normal((size, width))))
    last, made = np.zeros(k), []
    for _ in range(MOST_ROUNDS):
        squares, turn = _spectrum(terms)
        basis = turn / np.sqrt(squares)
        rows = _multiply(blocks, terms.mapValues(lambda part, basis=basis: part @ basis), 0, n_i).persist(StorageLevel.MEMORY_AND_DISK)
        squares, turn = _spectrum(rows)
        found = np.sqrt(np.pad(squares[:k], (0, max(0, k - len(squares)))))
        if np.all(np.abs(found - last) <= SETTLED * found):
            break
        last, step = found, turn / squares
        # Stored each round, so that a lost executor costs one round at most.
        terms = _multiply(blocks, rows.mapValues(lambda part, step=step: part @ step), 1, n_j).persist(StorageLevel.MEMORY_AND_DISK)
        terms.checkpoint()
        terms.count()
        made.append(terms)
        rows.unpersist()
    main = np.pad(turn[:, :k], ((0, 0), (0, max(0, k - turn.shape[1]))))
    features = rows.flatMap(lambda part: [(part[0] * size + at, row.tolist()) for at, row in enumerate(part[1] @ main)])
    result = numbered.join(spark.createDataFrame(features, "position long, features array<double>"), "position").select("hadm_id", "features").checkpoint()
    for held in (blocks, rows, *made):
        held.unpersist()
    for stored in made:
        remove_made(spark, stored.getCheckpointFile())
    return result
