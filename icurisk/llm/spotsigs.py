"""Document fingerprints from spot signatures.

Where one of a few very common words (an anchor) occurs, the next content words after it form a
signature.  Running text is full of anchors while menus and lists are not, so the set of a
text's signatures mostly marks its prose.  About one content word in eight, chosen by its
letters, is an anchor too, so that lists and other languages also have signatures.  Two texts
are compared by the Jaccard likeness of their sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icurisk.llm.frames import map_batches

# Anchors: articles and forms of "to be" in English, French, German and Spanish.
ANCHORS = frozenset(b"the a an is was are la le les un une est der die das ein eine ist war el los las una es era".split())
# Other frequent words of these languages, which never stand in a chain.
COMMON = ANCHORS | frozenset(
    b"of and to in that it for with on be by as this from at or not et des en du que pour qui dans par pas sur au ou avec se ne "
    b"und den von zu mit sich des auf im nicht dem als er y de del por con no su para al lo".split())
CHAIN = 2
# ASCII letters in lower case and digits stay, other ASCII becomes a blank, bytes of longer characters stay.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def signatures(text: str) -> np.ndarray:
    """The text's distinct 32-bit signatures, sorted; never empty.

    The beginning of a text is a spot too, whose chains of one and of more content words all count, so
    a short text has signatures as well.  A text without content words has its words as its signature,
    one without words its characters.
    """
    data = text.encode()
    words = data.translate(WORD_BYTES).split()
    content, spots = [], []
    for word in words:
        if word not in COMMON:
            content.append(word)
            if (word[0] + word[-1]) & 7 == 0:
                spots.append((word, len(content)))
        elif word in ANCHORS:
            spots.append((word, len(content)))
    full = len(content) - CHAIN
    chains = [b" ".join((word, *content[at:at + CHAIN])) for word, at in spots if at <= full]
    chains += [b" ".join((b"", *content[:size])) for size in range(1, min(CHAIN, len(content)) + 1)]
    if not content:
        chains = [b" ".join(words) or data]
    return np.unique(np.array([xxhash.xxh32_intdigest(chain) for chain in chains], dtype=np.uint32))


def as_text(found: np.ndarray) -> str:
    """A signature set as a string of eight hexadecimal digits each."""
    return found.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two sorted signature sets; 0 without comparing if their sizes rule out ``least``."""
    small, large = sorted((len(a), len(b)))
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def compare_texts(pairs: DataFrame, id_col: str, text_col: str, other_cols: list[str], carried: list[str] = []) -> DataFrame:
    """Fingerprints of the texts in each row and the likeness of the first to each other one; null counts as empty.

    Columns: the id, those in ``carried``, ``<text>_fingerprint`` of each text, ``<other>_likeness``.
    """
    texts = [text_col, *other_cols]
    made = [*(f"{c}_fingerprint" for c in texts), *(f"{c}_likeness" for c in other_cols)]
    rows = pairs.select(id_col, *carried, *texts)
    first = 1 + len(carried)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known: dict[str, np.ndarray] = {}  # a text often occurs in several columns of a batch
        sets = []
        for column in batch.columns[first:]:
            own = [text or "" for text in column.to_pylist()]
            for text in own:
                if text not in known:
                    known[text] = signatures(text)
            sets.append([known[text] for text in own])
        prints = [pa.array([as_text(s) for s in own], pa.string()) for own in sets]
        alike = [pa.array([likeness(a, b) for a, b in zip(sets[0], other)], pa.float64()) for other in sets[1:]]
        return pa.RecordBatch.from_arrays([*batch.columns[:first], *prints, *alike], [id_col, *carried, *made])

    schema = T.StructType([*rows.schema.fields[:first], *(
        T.StructField(name, T.DoubleType() if name.endswith("_likeness") else T.StringType()) for name in made)])
    return map_batches(rows, run, schema)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, signatures array<long>)`` of every whole text, sorted; null counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [signatures(text or "").astype(np.int64) for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["id", "signatures"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, "id long, signatures array<long>").withColumnRenamed("id", id_col)


def _length_class(size: Column, least: float) -> Column:
    """Sets as alike as ``least`` lie in the same class of lengths or in neighbouring ones."""
    return F.floor(F.log(size) / -math.log(least) + 1e-9).cast("int")


def similar_sets(signed: DataFrame, least: float = 0.8, id_col: str = "doc_id") -> DataFrame:
    """Pairs ``(a, b, likeness)`` of representatives, ``a < b``, whose signature sets are at least ``least`` alike.

    Equal sets are represented by their smallest id.  Sets are partitioned by length, and two of
    them meet only over one of their rarest signatures: sets that are alike enough must share one
    of the first ``n - ceil(least * n) + 1`` in order of frequency.
    """
    sets = signed.groupBy("signatures").agg(F.min(id_col).alias("id")).where("id is not null")
    each = sets.select("id", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    frequency = each.groupBy("signature").agg(F.count("*").alias("frequency"))
    ranked = each.join(frequency, "signature").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("frequency", "signature"))).alias("by_rarity"))
    prefix = F.slice("by_rarity", F.lit(1), F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1)
    keys = ranked.select("id", "n", _length_class(F.col("n"), least).alias("length"), F.explode(prefix).alias("p")).select("id", "n", "length", "p.signature")
    near = keys.select(F.col("id").alias("other"), F.col("n").alias("other_n"), "signature", F.explode(F.array(F.col("length") - 1, "length", F.col("length") + 1)).alias("length"))
    met = keys.join(near, ["length", "signature"]).where((F.col("id") < F.col("other")) & (F.least("n", "other_n") >= least * F.greatest("n", "other_n")))
    pairs = met.select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()
    left, right = (sets.select(F.col("id").alias(c), F.col("signatures").alias(f"{c}_set")) for c in ("a", "b"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    alike = shared / (F.size("a_set") + F.size("b_set") - shared)
    return pairs.join(left, "a").join(right, "b").select("a", "b", alike.alias("likeness")).where(F.col("likeness") >= least)
