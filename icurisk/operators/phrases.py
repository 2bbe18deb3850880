"""Words that belong together: fixed phrases of the notes, and how well a topic's terms hold together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icurisk.functions.text import counting_tokens
from icurisk.operators.curation import CURATE_NOTES_SQL
from icurisk.operators.text import NOTE_KEY, with_note_key
from icurisk.session import ensure_checkpoint_dir

LEAST_SCORE = 10.83  # chi-squared with one degree of freedom at p = 0.001
BETWEEN_PASSAGES = r"[^a-zA-Z \t\n\r]+"
BLANKS = r"[ \t\n\r]+"


def word_pairs(notes: DataFrame) -> DataFrame:
    """``(first_word, second_word)`` for each two successive words with only blanks between them, in lower case.

    Words have two letters or more; anything else, a lone letter too, keeps its neighbours apart.
    """
    passages = notes.select(F.explode(F.split("text", BETWEEN_PASSAGES)).alias("passage"))
    words = passages.select(F.split(F.lower("passage"), BLANKS).alias("w")).where(F.size("w") > 1)
    pairs = F.zip_with(F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1),
                       lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return words.select(F.explode(pairs).alias("p")).select("p.*").where((F.length("first_word") > 1) & (F.length("second_word") > 1))


def _part(seen: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's share of the likelihood ratio; nothing for an empty cell."""
    return F.when(seen > 0, seen * F.log(seen.cast("double") * total / (row.cast("double") * column))).otherwise(0.0)


def note_phrases(notes: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``(first_word, second_word, occurrences, score)`` of neighbours that meet more often than by chance.

    ``score`` is the log-likelihood ratio over the two-by-two table of first and second words.  Pairs
    with a stop word count in the totals but are not listed.  Pairs are counted before anything is
    joined, so a frequent word meets its total once per partner.
    """
    ensure_checkpoint_dir(notes.sparkSession)
    counts = word_pairs(notes).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("o")).checkpoint()
    first = counts.groupBy("first_word").agg(F.sum("o").alias("r"))
    second = counts.groupBy("second_word").agg(F.sum("o").alias("c"))
    total = counts.agg(F.sum("o").alias("n"))  # one row
    listed = counts
    for side in ("first_word", "second_word"):
        listed = listed.join(stopwords.where("term IS NOT NULL").select(F.col("term").alias(side)).distinct(), side, "left_anti")
    table = listed.join(first, "first_word").join(second, "second_word").join(F.broadcast(total))
    o, r, c, n = map(F.col, "orcn")
    score = 2 * (_part(o, r, c, n) + _part(r - o, r, n - c, n) + _part(c - o, n - r, c, n) + _part(n - r - c + o, n - r, n - c, n))
    more = o.cast("decimal(19,0)") * n.cast("decimal(19,0)") > r.cast("decimal(19,0)") * c.cast("decimal(19,0)")
    return table.where(more).select("first_word", "second_word", o.alias("occurrences"), score.alias("score")).where(F.col("score") > LEAST_SCORE)


def topic_coherence(described: DataFrame, notes: DataFrame) -> DataFrame:
    """``(topic, terms, coherence)``: how strongly the terms of each topic occur in the same notes, from -1 to 1.

    ``described`` holds ``(topic, rank, term)``, a few terms a topic.  Coherence is the mean over all
    pairs of a topic's terms of their normalised pointwise mutual information, with notes as documents;
    null for a topic with a single term.
    """
    ensure_checkpoint_dir(notes.sparkSession)
    lists = described.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t")).select("topic", F.col("t.term").alias("terms"))
    keyed = with_note_key(notes).select(NOTE_KEY, F.explode(F.array_distinct(counting_tokens("text"))).alias("term"))
    # A few terms of each topic: as small as the description itself.
    held = keyed.join(F.broadcast(described.select("topic", "term")), "term").groupBy(NOTE_KEY, "topic").agg(F.sort_array(F.collect_set("term")).alias("held"))
    # A pair of a term with itself counts the notes that hold the term.
    pairs = F.flatten(F.transform("held", lambda a: F.transform(F.filter("held", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    met = held.select("topic", F.explode(pairs).alias("p")).groupBy("topic", "p.a", "p.b").agg(F.count(F.lit(1)).alias("both")).checkpoint()
    alone = met.where("a = b")
    together = met.where("a < b").join(alone.select("topic", "a", F.col("both").alias("with_a")), ["topic", "a"]).join(
        alone.select("topic", "b", F.col("both").alias("with_b")), ["topic", "b"]).join(F.broadcast(notes.agg(F.count(F.lit(1)).cast("double").alias("n"))))
    share = F.col("both") / F.col("n")
    strength = F.when(F.col("both") == F.col("n"), 1.0).otherwise(F.log(F.col("both") * F.col("n") / F.col("with_a") / F.col("with_b")) / -F.log(share))
    sums = together.groupBy("topic").agg(F.sum(strength + 1).alias("above"))  # pairs that never meet have -1
    count = F.size("terms") * (F.size("terms") - 1) / 2
    coherence = F.when(count > 0, F.coalesce("above", F.lit(0.0)) / F.nullif(count, F.lit(0.0)) - 1)
    return lists.join(sums, "topic", "left").select("topic", "terms", coherence.alias("coherence"))


NOTE_PHRASES_SQL = rf"""
WITH w AS (
  SELECT string_split_regex(lower(passage), '{BLANKS}') AS w
  FROM (SELECT unnest(string_split_regex(text, '{BETWEEN_PASSAGES}')) AS passage FROM ({CURATE_NOTES_SQL}))),
p AS (SELECT w[i] AS a, w[i + 1] AS b FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
k AS (SELECT a, b, count(*) AS o FROM p WHERE length(a) > 1 AND length(b) > 1 GROUP BY a, b),
t AS (SELECT a, b, o::DOUBLE AS o, sum(o) OVER (PARTITION BY a)::DOUBLE AS r, sum(o) OVER (PARTITION BY b)::DOUBLE AS c, sum(o) OVER ()::DOUBLE AS n FROM k),
s AS (
  SELECT *, 2 * (o * ln(o * n / r / c) + CASE WHEN r > o THEN (r - o) * ln((r - o) * n / r / (n - c)) ELSE 0 END
    + CASE WHEN c > o THEN (c - o) * ln((c - o) * n / (n - r) / c) ELSE 0 END
    + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) * n / (n - r) / (n - c)) ELSE 0 END) AS score
  FROM t WHERE o * n > r * c)
SELECT a AS first_word, b AS second_word, CAST(o AS BIGINT) AS occurrences, score FROM s
WHERE score > {LEAST_SCORE} AND a NOT IN (SELECT term FROM stopwords WHERE term IS NOT NULL) AND b NOT IN (SELECT term FROM stopwords WHERE term IS NOT NULL)
"""
