"""Language identification with a string kernel.

Two texts are alike to the degree that they share letter n-grams of one to three letters
(a blended-spectrum kernel over n-gram presence, normalised to 1 for equal sets).  Training
projects labelled texts onto landmark texts (Nystroem) and fits one ridge regression per
language against the rest.  The kernel is a dot product of presence vectors, so landmarks and
regression fold into one matrix of n-grams by languages, and scoring is one matrix product
per block of texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.llm.frames import map_batches, ship_package, whole_row

UNDETERMINED = "und"
BINS = 1 << 15
BLOCK = 64


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and the n-gram weights of each (``BINS`` rows, one column per language)."""

    languages: tuple[str, ...]
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank where it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def ngram_bins(text: str) -> np.ndarray:
    """Hash bins of the text's 1-, 2- and 3-letter grams, repeats included; empty if it has no letter."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not (letters != 32).any():
        return np.empty(0, dtype=np.uint32)
    padded = np.concatenate(([32], letters, [32])).astype(np.uint32)
    pairs = padded[:-1] * np.uint32(0x01000193) + padded[1:]
    triples = pairs[:-1] * np.uint32(0x01000193) + padded[2:]
    grams = np.concatenate((padded, pairs ^ np.uint32(0x5BD1E995), triples ^ np.uint32(0x2545F491)))
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(17)


def _fit(languages: list[str], presence: np.ndarray, landmarks: int, ridge: float) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nystroem features; ``presence``: rows of 0/1 n-gram bins."""
    names = sorted(set(languages))

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.sqrt(rows.sum(axis=1, keepdims=True, dtype=np.float32))

    marks = unit(presence[np.linspace(0, len(presence) - 1, min(landmarks, len(presence))).astype(int)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    project = vectors[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([unit(presence[at:at + BLOCK]) @ marks.T for at in range(0, len(presence), BLOCK)])
    features = kernel @ project
    features = np.hstack((features, np.ones((len(features), 1))))
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    gram = features.T @ features + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ target)
    weights = marks.T @ (project @ solved[:-1])
    return LanguageModel(tuple(names), np.vstack((weights, solved[-1:])).astype(np.float32))


def train(
    docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 400, landmarks: int = 256, ridge: float = 1.0,
) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language, drawn by a hash of the id.

    Rows count only where ``usable`` holds, the language is not null and the text has a letter.
    Each drawn text travels to the driver as its n-gram bits (4 KB), whatever its length.
    Without any such row the model knows no language.
    """
    rows = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = {r[0]: min(1.0, 1.5 * per_language / r[1]) for r in rows.groupBy(lang_col).count().collect()}
    if not share:
        return LanguageModel((), np.zeros((BINS + 1, 0), dtype=np.float32))
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for item in share.items() for x in item])
    drawn = rows.where(draw < F.element_at(shares, F.col(lang_col))).select(
        F.col(lang_col).alias("lang"), draw.alias("draw"), F.col(text_col).alias("text"))

    def bits(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in batch.column(2).to_pylist():
            seen = np.zeros(BINS, dtype=np.uint8)
            seen[ngram_bins(text)] = 1
            out.append(np.packbits(seen).tobytes() if seen.any() else None)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["lang", "draw", "bits"])

    found = map_batches(drawn, bits, "lang string, draw double, bits binary").where("bits is not null").collect()
    by_language: dict[str, int] = {}
    kept = []
    for row in sorted(found, key=lambda r: (r["draw"], r["lang"], bytes(r["bits"]))):
        by_language[row["lang"]] = by_language.get(row["lang"], 0) + 1
        if by_language[row["lang"]] <= per_language:
            kept.append(row)
    if not kept:
        return LanguageModel((), np.zeros((BINS + 1, 0), dtype=np.float32))
    presence = np.stack([np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8)) for r in kept])
    return _fit([r["lang"] for r in kept], presence, landmarks, ridge)


def predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from texts to ``struct<lang_pred, score>``.

    A null text, a text without a letter and every text under a model without languages get
    ``und`` with score 0.  Scores run from 0 to 1 and halve at the border of a language.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), BLOCK):
            block = texts.slice(at, BLOCK).to_pylist()
            presence = np.zeros((len(block), BINS), dtype=np.float32)
            for row, text in enumerate(block):
                if text and model.languages:
                    presence[row, ngram_bins(text)] = 1
            sizes = presence.sum(axis=1)
            margins = (presence @ model.weights[:-1]) / np.sqrt(np.maximum(sizes, 1))[:, None] + model.weights[-1]
            for n, own in zip(sizes, margins):
                names.append(model.languages[own.argmax()] if n else UNDETERMINED)
                scores.append(float(np.clip((own.max() + 1) / 2, 0, 1)) if n else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return classify


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of every whole text, as ``predictor`` defines them."""
    return docs.select(id_col, predictor(model)(F.col(text_col)).alias("_found")).select(id_col, "_found.lang_pred", "_found.score")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose text has a language, with that language in ``lang_col`` and all other columns as they are."""
    found = docs.select(whole_row(docs), predictor(model)(F.col(text_col)).alias("found")).where(F.col("found.lang_pred") != UNDETERMINED)
    return found.select(*[(F.col("found.lang_pred") if c == lang_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
