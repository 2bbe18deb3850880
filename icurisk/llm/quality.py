"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (log lengths, log shares of
character classes, repetition).  Every class has its own mean and covariance, shrunk towards
the diagonal; a text scores by the difference of the two Gaussian log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.llm.frames import map_batches

STATISTICS = ("words", "word_length", "upper", "digits", "stops", "symbols", "bars", "line_length",
              "wide", "distinct_words", "distinct_lines", "symbol_ends")


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: 0 lower case, 1 upper case, 2 digit, 3 sentence mark, 4 symbol, 5 bar, 6 blank, 7 other."""
    kinds = np.full(256, 7)
    for byte in range(128):
        char = chr(byte)
        kinds[byte] = (0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit()
                       else 3 if char in ".,;:'\"?-()" else 5 if char == "|" else 6 if char.isspace() else 4)
    return kinds


BYTE_CLASSES = _byte_classes()


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one UTF-8 text; an empty text has well-defined ones too."""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    kinds = np.bincount(BYTE_CLASSES, weights=counts, minlength=8)
    size, n = kinds.sum() - kinds[6], len(words)
    shares = np.log((kinds[[1, 2, 3, 4, 5, 7]] + 0.5) / (size + 50))
    upper, digits, stops, symbols, bars, wide = shares.tolist()
    ends = sum(1 for word in words if word[-1] in b"!#$%&*|+=~^<>")
    return [np.log1p(n), np.log((size + 5) / (n + 1)), upper, digits, stops, symbols, bars,
            np.log((len(text) + 1) / len(lines)), wide, np.log((len(set(words)) + 1) / (n + 1)),
            np.log(len(set(lines)) / len(lines)), np.log((ends + 0.5) / (n + 5))]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, statistics array<double>)`` of every whole text; null counts as empty."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [statistics(text or b"") for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "statistics"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(rows, measure, "id long, statistics array<double>").withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Gaussian:
    """One class: its mean, the inverse of its covariance's Cholesky factor, and its log weight."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def train(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 0.01) -> tuple[Gaussian, Gaussian] | None:
    """Class models (label 0, label 1) from all rows of ``(statistics, label)``.

    Spark sums the moments, so nothing but two rows of sums reaches the driver.  A class
    covariance is ``(1 - shrinkage) * S + shrinkage * diag(S)`` plus ``floor`` on the diagonal.
    Labels other than 0 and 1 are ignored.  None if a class has no row.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second")).collect()
    by_label = {int(r["label"]): r for r in sums}
    if len(by_label) < 2:
        return None
    total, models = sum(r["n"] for r in sums), []
    for label in (0, 1):
        row = by_label[label]
        mean, second = np.array(row["first"]) / row["n"], np.zeros((d, d))
        for (i, j), value in zip(pairs, row["second"]):
            second[i, j] = second[j, i] = value / row["n"]
        cov = second - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + floor)
        factor = np.linalg.cholesky(cov)
        log_weight = np.log(row["n"] / total) - np.log(np.diag(factor)).sum()
        models.append(Gaussian(mean, np.linalg.inv(factor), float(log_weight)))
    return models[0], models[1]


def score(measured: DataFrame, models: tuple[Gaussian, Gaussian] | None, id_col: str = "doc_id") -> DataFrame:
    """``(id, score, predicted)``: how likely label 1 is, from 0 to 1, and 1 where that is at least 0.5.

    The log odds are divided by the number of statistics, which keeps their order and sign but
    spreads the scores.  Without trained models every score is 0.5.
    """

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        if models is None or not len(batch):
            scores = np.full(len(batch), 0.5)
        else:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            odds = (models[1].log_density(rows) - models[0].log_density(rows)) / len(STATISTICS)
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    rows = measured.select(F.col(id_col).alias("id"), "statistics")
    return map_batches(rows, rate, "id long, score double, predicted int").withColumnRenamed("id", id_col)
