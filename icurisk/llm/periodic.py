"""Runs of words that repeat periodically, such as a phrase or a list copied over and over.

A run of period ``q`` that lasts four periods overlaps itself by at least ``3q`` words when moved
by ``q``.  So lags are taken in classes, each twice as wide as the one before, and in each class
every run shares a sequence of words (a seed) of the length that its overlap guarantees.  That
length is at least one and a half lags, which makes the nearest next occurrence of a seed lie
exactly one period on: each occurrence gives one pair at most, however often it occurs.  The pairs
are then extended along their lag, from left to right; a pair that an earlier extension of the
same lag has covered is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.llm.frames import map_batches

LEAST_PERIODS = 4
LEAST_WORDS = 6
SHORTEST_SEED = 5  # a run of one repeated word has six words, so five pairs of neighbours
RUNS = "array<struct<start: long, length: long, period: long>>"


def _paired(names: np.ndarray, shift: int) -> np.ndarray:
    """Names of the sequences made of the one at each position and the one ``shift`` further on; -1 for those that occur once."""
    made = np.full(len(names), -1, dtype=np.int64)
    at = np.flatnonzero((names[:-shift] >= 0) & (names[shift:] >= 0)) if shift < len(names) else np.empty(0, dtype=np.int64)
    if len(at):
        _, inverse, counts = np.unique(names[at] * (names.max() + 1) + names[at + shift], return_inverse=True, return_counts=True)
        made[at] = np.where(counts[inverse] > 1, inverse, -1)
    return made


def _neighbours(names: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """``(lag, position)`` of each sequence whose next occurrence is ``low`` to below ``high`` words on, in order."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    lags = at[1:] - at[:-1]
    near = np.flatnonzero((names[at[1:]] == names[at[:-1]]) & (lags >= low) & (lags < high))
    return zip(*(part[np.lexsort((at[near], lags[near]))].tolist() for part in (lags[near], at[near])))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)``, in order of start and period, of all runs in a sequence of word numbers.

    A run keeps its smallest period for at least four periods and six words, and no neighbouring word extends it.
    """
    found, plain = [], words.tolist()
    pairs = _paired(_paired(words, 1), 2)  # sequences of four words
    low, seeds = 1, _paired(pairs, SHORTEST_SEED - 4)
    while True:
        covered: dict[int, int] = {}
        for lag, at in _neighbours(seeds, low, 2 * low):
            if at < covered.get(lag, 0):
                continue
            start = end = at
            while start and plain[start - 1] == plain[start - 1 + lag]:
                start -= 1
            while end + lag < len(plain) and plain[end] == plain[end + lag]:
                end += 1
            covered[lag] = end
            if end + lag - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((start, end + lag - start, lag))
        if low > 1:
            pairs = _paired(pairs, 2 * low)
        low *= 2
        if not (pairs >= 0).any():
            return sorted(found, key=lambda run: (run[0], run[2]))
        seeds = _paired(pairs, low)


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, never equal in different texts, and where each text begins."""
    numbers, starts, used = [], [0], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(word, used + len(known)) for word in words]
        used += len(known)
        starts.append(len(numbers))
    return np.array(numbers, dtype=np.int64), np.array(starts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``(id, runs array<struct<start, length, period>>, collapsed)``.

    Words lie between ASCII blanks and are numbered from 0.  ``collapsed`` is the text with one
    period of each run: a word goes if any run holds it after the run's first period.  A null text
    counts as empty; rows without or with equal ids are kept.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(text or b"").split() for text in batch.column(1).to_pylist()]
        words, starts = _numbered(texts)
        runs: list[list[dict]] = [[] for _ in texts]
        stays = np.ones(len(words), dtype=bool)
        for start, length, period in find_runs(words):
            text = int(np.searchsorted(starts, start, side="right")) - 1
            runs[text].append({"start": start - int(starts[text]), "length": length, "period": period})
            stays[start + period:start + length] = False
        short = [b" ".join(words if kept.all() else [w for w, keep in zip(words, kept.tolist()) if keep])
                 for words, kept in zip(texts, np.split(stays, starts[1:-1]))]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(short, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(rows, run, f"id long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
