"""Whitening of embeddings: uncorrelated components of unit variance.

Means and covariance are summed by the tasks; only sums of the vectors' dimension reach the
driver.  Its eigenvectors are found in single precision, which is fast, and then corrected to
double precision by matrix products (Ogita and Aishima's iteration).  Eigenvalues too close for
that iteration to tell apart are solved among themselves in the space they span.

Vectors are held as integers with a scale and a zero point, as quantized embeddings are stored.
Their sums are exact, so a large zero point costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icurisk.llm.frames import map_stream

MOST_ROUNDS = 20


@dataclass
class Whitening:
    """Count and sums of the fitted vectors; eigenvalues, falling, and eigenvectors (columns) of their covariance."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def explained(self) -> list[float | None]:
        """Share of the total variance by component; null without any variance."""
        return [float(v / self.trace) if self.trace > 0 else None for v in self.values]

    def scales(self) -> np.ndarray:
        """Standard deviation by component; NaN where it is nothing but rounding."""
        flat = self.values <= len(self.sums) * np.finfo(float).eps * max(self.trace, 0.0)
        return np.sqrt(np.where(flat, np.nan, self.values))


def quantized(vector: Column, scale: int, zero_point: int = 0) -> Column:
    """Each entry as ``floor(scale * entry) + zero_point``; null for a vector that is null or holds a null, NaN or infinity."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(zero_point).cast("long")))


def _stack(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    lengths = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(lengths) != 1:
        raise ValueError(f"vectors have different lengths: {lengths.tolist()}")
    return vectors.flatten().to_numpy().reshape(len(vectors), lengths[0])


def _summed(vectors: DataFrame, measure, kind: str) -> np.ndarray:
    """Sum of ``measure(rows)``, a matrix, over all batches of the only column of ``vectors``; entries of type ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_stack(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "entries"])

    parts = map_stream(vectors, run, f"i int, entries array<{kind}>").select("i", F.posexplode("entries").alias("j", "entry"))
    cells = parts.groupBy("i", "j").agg(F.sum("entry").alias("entry")).orderBy("i", "j").toArrow()
    entries = cells.column("entry").to_numpy()
    return entries.reshape(-1, int(cells.column("j")[-1].as_py()) + 1) if len(entries) else entries.reshape(0, 0)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean.  For integers the difference is exact before it is divided."""
    return (rows * n - sums) / n


def covariance(vectors: DataFrame, kind: str = "long") -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, sums, covariance)`` of the only column of ``vectors``, arrays of ``kind``; the divisor is ``n``.

    Takes two passes, so that rows are centred before they are multiplied.
    """
    first = _summed(vectors, lambda rows: np.vstack((rows.sum(axis=0), np.full(rows.shape[1], len(rows), rows.dtype))), kind)
    if not first.size:
        return 0, first, first
    sums, n = first[0], int(first[1][0])

    def products(rows: np.ndarray) -> np.ndarray:
        centred = _centred(rows, n, sums)
        return centred.T @ centred

    return n, sums, _summed(vectors, products, "double") / n


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in double precision."""
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.float64)
    norm, last = np.linalg.norm(a, 2), np.inf
    for _ in range(MOST_ROUNDS):
        off = np.eye(len(a)) - x.T @ x
        turned = x.T @ a @ x
        turned = (turned + turned.T) / 2  # else rounding, divided by a small gap, costs orthogonality
        values = np.diag(turned) / (1 - np.diag(off))
        unsure = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(off, 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        correction = np.where(apart, (turned + values * off) / np.where(apart, gaps, 1.0), off / 2)
        x = x + x @ correction
        x = _solve_clusters(a, x, values, unsure)
        change = np.abs(correction).max()
        if change >= last / 2:  # only rounding is left
            break
        last = change
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, unsure: float) -> np.ndarray:
    """Turn the columns of ``x`` within each group of values closer than ``unsure`` to the eigenvectors there."""
    order = np.argsort(-values, kind="stable")
    for group in np.split(order, np.flatnonzero(-np.diff(values[order]) > unsure) + 1):
        if len(group) > 1:
            basis = np.linalg.qr(x[:, group])[0]
            # Less the common value, the small differences keep their digits.
            inner = basis.T @ (a @ basis - values[group].mean() * basis)
            x[:, group] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
    return x


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all rows of the only column of ``vectors``, arrays of longs of one length; ``None`` without rows."""
    n, sums, cov = covariance(vectors)
    if n == 0:
        return None
    values, found = eigenvectors((cov + cov.T) / 2)
    return Whitening(n, sums, float(np.trace(cov)), np.maximum(values[:components], 0.0), found[:, :components])


def deviation(vector: Column, model: Whitening) -> Column:
    """``n`` squared times the squared distance from the mean: an exact integer."""
    far = F.zip_with(vector, F.lit(model.sums.tolist()).cast("array<long>"), lambda x, s: (x * F.lit(model.n) - s).cast("decimal(19,0)"))
    return F.aggregate(far, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whiten(vectors: DataFrame, model: Whitening, id_col: str, vector_col: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """``(id, <carried>, whitened array<double>)``; NaN in components without variance."""
    turn = model.vectors / model.scales()
    n, sums = model.n, model.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = _centred(_stack(batch.column(batch.num_columns - 1)), n, sums) @ turn
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]), pa.array(made.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], flat], [*batch.schema.names[:-1], "whitened"])

    rows = vectors.select(id_col, *carried, vector_col)
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[:-1])
    return map_stream(rows, run, f"{kept}, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float | None:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over components with variance."""
    used = np.flatnonzero(~np.isnan(model.scales()))
    if not len(used):
        return None
    cov = covariance(whitened.select("whitened"), "double")[2][np.ix_(used, used)]
    return float(np.abs(cov - np.eye(len(used))).max())


def whitened_components(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64, zero_point: int = 0, components: int = 32,
) -> DataFrame:
    """One row per vector and component: ``(id, component, n, deviation, whitened, explained, identity_error)``.

    Vectors that are null or hold a null, NaN or infinity are left out; all others are fitted, repeats
    and rows without an id included, and must have one length.  ``whitened`` is null in a component
    without variance.  Without vectors the result is empty.
    """
    rows = vectors.select(F.col(id_col).alias("id"), quantized(F.col(vector_col), scale, zero_point).alias("vector")).where("vector IS NOT NULL")
    model = fit(rows.select("vector"), components)
    columns = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], columns)
    made = whiten(rows.withColumn("deviation", deviation(F.col("vector"), model)), model, "id", "vector", ("deviation",)).checkpoint()
    error = F.lit(identity_error(made, model)).cast("double")
    shares = F.lit(model.explained()).cast("array<double>")
    return made.select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"), F.get(shares, F.col("at")).alias("explained"), error.alias("identity_error"))
