"""Tokenizers for clinical note text.

Two tokenizers are used on purpose: *scoring* tokens select the vocabulary (TF-IDF), and
*counting* tokens are matched against it.  Tokens are extracted first and lower-cased
second, so non-ASCII letters (``naïve``) split words instead of being folded into ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icurisk.functions.clinical import ColumnOrName, _col

SCORING_PATTERN = "[a-zA-Z]{2,}"
COUNTING_PATTERN = "[a-zA-Z]+"


def _runs(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 0)


def scoring_tokens(text: ColumnOrName) -> Column:
    """Maximal runs of two or more ASCII letters, lower-cased, in order; [] for null text."""
    return F.transform(_runs(text, SCORING_PATTERN), F.lower)


def counting_tokens(text: ColumnOrName, lowercase: bool = False) -> Column:
    """Maximal runs of one or more ASCII letters, case kept unless ``lowercase``."""
    runs = _runs(text, COUNTING_PATTERN)
    return F.transform(runs, F.lower) if lowercase else runs


def counted(tokens: ColumnOrName) -> Column:
    """The distinct tokens of an array with their numbers, as ``array<struct<term, count>>`` in order."""

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of a value that is computed a single time, however often it occurs there."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def runs(t: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(t)), lambda i: (i == 0) | (i == F.size(t)) | (F.get(t, i) != F.get(t, i - 1)))
        return once(starts, lambda s: F.zip_with(F.slice(s, F.lit(1), F.size(s) - 1), F.slice(s, F.lit(2), F.size(s)), lambda i, end: F.struct(
            F.get(t, i).alias("term"), (end - i).cast("bigint").alias("count"))))

    return once(F.sort_array(tokens), runs)


TEXTS_AT_ONCE = 500  # texts whose words are held at the same time


def _word_counter(least: int, lowercase: bool) -> Callable:
    """Counts words batch by batch.  A function made here goes to the executors by value, so this package need not be installed there."""
    at_once = TEXTS_AT_ONCE

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(batch.num_columns - 1).cast(pa.large_binary()).fill_null(b"")
        _, ends, content = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        begin, ends = ends[0], ends - ends[0]
        data = np.frombuffer(content or b"", np.uint8)[begin:begin + ends[-1]]
        lower = data | 32
        letter = (lower >= ord("a")) & (lower <= ord("z"))
        # A letter begins a word if no letter of the same text is before it, and ends one if none follows.
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[ends] = True
        first = letter & (edge[:-1] | ~np.append(False, letter[:-1]))
        last = letter & (edge[1:] | ~np.append(letter[1:], False))
        starts, lengths = np.flatnonzero(first), np.flatnonzero(last) - np.flatnonzero(first) + 1
        for size in range(1, least):
            short = starts[lengths == size]
            letter[(short[:, None] + np.arange(size)).ravel()] = False
        starts, lengths = starts[lengths >= least], lengths[lengths >= least]
        letters = (lower if lowercase else data)[letter]
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        owner, different = np.searchsorted(ends[1:], starts, side="right"), max(len(words.dictionary), 1)
        pairs, counts = np.unique(owner * different + words.indices.to_numpy(), return_counts=True)
        keys = [column.take(pa.array(pairs // different)) for column in batch.columns[:-1]]
        terms = words.dictionary.take(pa.array(pairs % different)).cast(pa.string())
        return pa.RecordBatch.from_arrays([*keys, terms, pa.array(counts, pa.int64())], [*batch.schema.names[:-1], "term", "count"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                yield count(batch.slice(start, at_once))

    return counts


def word_counts(df: DataFrame, keys: list[str], text: str = "text", least: int = 1, lowercase: bool = False) -> DataFrame:
    """``(*keys, term, count)``: the distinct words of each row's text, runs of ``least`` or more ASCII letters.

    The same words as :func:`counting_tokens` and, with ``least=2`` and ``lowercase``, :func:`scoring_tokens`,
    counted within the row and many rows at a time, so that a frequent word is one row a text.
    """
    found = T.StructType([*(df.schema[key] for key in keys), T.StructField("term", T.StringType()), T.StructField("count", T.LongType())])
    return df.select(*keys, text).mapInArrow(_word_counter(least, lowercase), found)
