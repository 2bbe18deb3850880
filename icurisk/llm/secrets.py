"""Secrets in texts: known forms by pattern, other keys by how random their characters are.

Three forms are found by pattern alone.  Any other long token of letters and digits is tested for
randomness: a key is drawn evenly from its encoding's alphabet, a name or a path is not.  Each token
gets three tests, and the false discovery rate is held among the tokens thrown out as ordinary, by
itself in each class of lengths, since short tokens give weaker evidence.  The counts for that cover
all texts.  Everything is done by DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icurisk.llm.frames import places

# Forms in the order in which spans that start together are listed, with the least length of the match's last group.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
# A text in lower case without any of these assigns nothing; looking for them is much faster than the pattern.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings by the characters that a token uses; the first that fits counts.  Pairs of pattern and alphabet.
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+=*$", UPPER + "234567"),
    (r"^[A-Za-z0-9]+$", DIGITS + UPPER + UPPER.lower()),
    (r"^.*$", DIGITS + UPPER + UPPER.lower() + "+/"),
]
STEPS = 8  # steps of evidence for each factor e
MOST_STEPS = 400


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, n: total + n)


def with_matches(rows: DataFrame, text_col: str, pattern: str, name: str, needed: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: ``array<struct<start, end, match>>`` of all leftmost matches that do not overlap, in code points.

    Texts that hold none of the strings ``needed``, in lower case, are known to have no match.
    """
    matches, gaps = f"{name}_matches", f"{name}_gaps"
    hit = F.col(text_col).rlike(pattern)
    if needed:
        hit = reduce(or_, [F.contains(F.lower(text_col), F.lit(word)) for word in needed]) & hit
    none = F.array().cast("array<string>")
    cut = rows.withColumn(matches, F.when(hit, F.regexp_extract_all(text_col, F.lit(pattern), 0)).otherwise(none)).withColumn(
        gaps, F.when(hit, F.split(text_col, pattern)).otherwise(none))
    sizes = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
    placed = cut.withColumn(f"{name}_sizes", sizes).withColumn(f"{name}_before", places(F.col(f"{name}_sizes")))
    ends = F.zip_with(f"{name}_before", f"{name}_sizes", lambda before, size: before + size)
    found = F.zip_with(ends, matches, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))
    return placed.withColumn(name, found).drop(matches, gaps, f"{name}_sizes", f"{name}_before")


def _two_sided(z: Column) -> Column:
    """Chance of a standard normal value at least as far from 0: a published polynomial (Abramowitz and Stegun, 7.1.26)."""
    x = F.least(F.abs(z) / math.sqrt(2), F.lit(26.0))  # beyond, the result is too small for a double
    t = 1 / (1 + 0.3275911 * x)
    return t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x)


def randomness(codes: Column, letters: Column) -> Column:
    """Chance that random characters look no more random than ``codes``, numbers from 0 to ``letters - 1``.

    The least of three tests, times three: chi-squared for an even use of the alphabet, the number of
    changes between its halves (runs), and the correlation of neighbours.
    """
    n = F.size(codes)
    pairs = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    squares = _sum(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda other: other == c)), F.lit(2.0))))
    mean, variance = letters - 1, 2 * (letters - 1) * (n - 1) / n
    # The cube root of chi-squared is close to normal, also where a token is short for its alphabet.
    spread = variance / (9 * mean * mean)
    chi = (F.cbrt((letters * squares / n - n) / mean) - (1 - spread)) / F.sqrt(spread)
    changes = _sum(F.transform(pairs, lambda p: ((p["a"] * 2 >= letters) != (p["b"] * 2 >= letters)).cast("double")))
    runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
    middle = (letters - 1) / 2
    serial = _sum(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) * 12 / (letters * letters - 1) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(*map(_two_sided, (chi, runs, serial))))


def _coded(match: Column) -> Column:
    """A found token as ``struct<start, end, letters, codes>``: its characters' places in the alphabet it suggests."""
    token = match["match"]
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), letters).otherwise(alphabet)
    plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    plain = F.when(token.rlike(ENCODINGS[0][0]), F.upper(plain)).otherwise(plain)
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1)
    return F.struct(match["start"].alias("start"), match["end"].alias("end"), F.length(alphabet).alias("letters"), codes.alias("codes"))


def _judged(coded: Column) -> Column:
    """A coded token as ``struct<start, end, length_class, evidence>``, the evidence being against randomness."""
    evidence = F.floor(-F.log(randomness(coded["codes"], coded["letters"])) * STEPS)
    return F.struct(coded["start"].alias("start"), coded["end"].alias("end"),
                    F.floor(2 * F.log2(coded["end"] - coded["start"])).cast("int").alias("length_class"),
                    F.least(evidence, F.lit(MOST_STEPS)).cast("int").alias("evidence"))


def least_evidence(tokens: DataFrame, rate: float) -> dict[int, int]:
    """By length class, the evidence (in steps) from which tokens ``(length_class, evidence)`` are ordinary.

    Benjamini and Hochberg's rule, on counts by step: of the random tokens and others thrown out
    together, at most the share ``rate`` is expected to be random.  A class that throws out none is left out.
    """
    counts = tokens.groupBy("length_class", "evidence").count()
    up = Window.partitionBy("length_class").orderBy(F.desc("evidence"))
    whole = Window.partitionBy("length_class")
    chance = F.exp(-F.col("evidence") / F.lit(float(STEPS)))
    kept = counts.select("length_class", "evidence", F.sum("count").over(up).alias("above"), F.sum("count").over(whole).alias("all")).where(
        chance * F.col("all") <= rate * F.col("above"))
    return {r["length_class"]: r["least"] for r in kept.groupBy("length_class").agg(F.min("evidence").alias("least")).collect()}


def _long_enough(matches: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(matches, lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)


def _as_spans(places: Column, order: int, kind: str) -> Column:
    return F.transform(places, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """One row per input row: ``(id, spans array<struct<start, end, kind>>)``, in order of start and kind.

    Positions are code points, ``end`` is exclusive.  Each kind is searched by itself, so spans of
    different kinds may overlap: a key is often assigned and hexadecimal.  ``random`` spans are tokens of
    20 or more characters with letters and digits that pass as random.  A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        rows = with_matches(rows, "text", pattern, kind, ASSIGN_WORDS if kind == "assign" else ())
        known.append(_as_spans(_long_enough(F.col(kind), pattern, group, least), order, kind))
    rows = with_matches(rows, "text", TOKEN, RANDOM)
    mixed = F.filter(RANDOM, lambda m: m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]"))
    coded = rows.select("id", F.concat(*known).alias("known"), F.transform(mixed, _coded).alias("tokens"))
    found = coded.withColumn("tokens", F.transform("tokens", _judged)).checkpoint()
    ordinary = least_evidence(found.select(F.explode("tokens").alias("t")).select("t.length_class", "t.evidence"), rate)
    limits = F.create_map(*[F.lit(n) for pair in ordinary.items() for n in pair]) if ordinary else F.lit(None).cast("map<int,int>")
    passed = F.filter("tokens", lambda t: t["evidence"] < F.coalesce(F.try_element_at(limits, t["length_class"]), F.lit(MOST_STEPS + 1)))
    random = _as_spans(passed, len(FORMS), RANDOM)
    by_place = F.array_sort(F.transform(F.concat("known", random), lambda s: F.struct(s["start"], s["order"], s["end"], s["kind"])))
    return found.select(F.col("id").alias(id_col), F.transform(by_place, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
