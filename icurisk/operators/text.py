"""Text features of clinical notes: term frequencies, per-admission TF-IDF, vocabulary, counts.

All steps are long-form rows ``(note, term, count)`` aggregated with partial (map-side)
aggregation, so an admission with very many notes is spread over ``(admission, term)``
keys rather than held in one task, and nothing is collected per admission.

TF-IDF here is local to an admission (its own notes are the corpus):

    score(a, t) = T(a, t) * (1 + ln(N(a) / (d(a, t) + 1)))

with T the total count of t in a's notes, d the number of a's notes containing t and N
the number of a's notes, counting notes without tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icurisk.functions.text import scoring_tokens, word_counts
from icurisk.operators.ordering import dense_positions

NOTE_KEY = "note_key"


def with_note_key(notes: DataFrame) -> DataFrame:
    """Adds ``note_key``, unique per note row, so identical repeated rows stay separate notes.

    The id is assigned right after the scan (before any shuffle), so a recomputed partition
    gets the same ids.  Persist the result when it feeds several steps.
    """
    return notes.withColumn(NOTE_KEY, F.monotonically_increasing_id())


def admission_notes(notes: DataFrame) -> DataFrame:
    """Note rows that belong to an admission, keyed per row."""
    keyed = notes if NOTE_KEY in notes.columns else with_note_key(notes.filter(F.col("hadm_id").isNotNull()))
    return keyed.filter(F.col("hadm_id").isNotNull())


def term_frequency(notes: DataFrame) -> DataFrame:
    """One row per note and distinct scoring token: ``note_key, row_id, hadm_id, term, tf``."""
    return (
        admission_notes(notes)
        .select(NOTE_KEY, "row_id", "hadm_id", F.explode(scoring_tokens("text")).alias("term"))
        .groupBy(NOTE_KEY, "row_id", "hadm_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def admission_term_stats(notes: DataFrame, stopwords: DataFrame | None = None, group: str = "hadm_id") -> DataFrame:
    """Per admission and scoring term: ``total`` occurrences and ``df`` notes containing it.

    Words are counted within each note first, so a row of the aggregation over ``(group, term)``
    stands for one note.
    """
    entries = word_counts(notes.filter(F.col(group).isNotNull()), [group], least=2, lowercase=True)
    if stopwords is not None:
        entries = remove_stopwords(entries, stopwords)
    return entries.groupBy(group, "term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))


def group_sizes(notes: DataFrame, group: str = "hadm_id") -> DataFrame:
    """Number of note rows per group, including notes with no token."""
    return notes.filter(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n_notes"))


def group_doc_frequency(notes: DataFrame, group: str = "hadm_id") -> DataFrame:
    """Per group and term, the number of the group's note rows containing the term."""
    return admission_term_stats(notes, group=group).select(group, "term", "df")


def remove_stopwords(terms: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Rows of ``terms`` whose ``term`` is not a stop word (exact, case-sensitive match)."""
    return terms.join(stopwords.select("term").distinct(), "term", "left_anti")


def candidate_terms(notes: DataFrame, stopwords: DataFrame) -> DataFrame:
    """The distinct scoring tokens of all admission notes minus the stop words."""
    tokens = notes.filter(F.col("hadm_id").isNotNull()).select(
        F.explode(F.array_distinct(scoring_tokens("text"))).alias("term")
    )
    return remove_stopwords(tokens.distinct(), stopwords)


def group_tfidf(notes: DataFrame, stopwords: DataFrame, group: str = "hadm_id") -> DataFrame:
    """TF-IDF of each non-stop-word term of each admission, local to the admission."""
    per_term = admission_term_stats(notes, stopwords, group)
    sizes = group_sizes(notes, group)
    return per_term.join(sizes, group).select(
        group,
        "term",
        (
            F.col("total")
            * (F.lit(1.0) + F.log(F.col("n_notes").cast("double") / (F.col("df") + F.lit(1.0))))
        ).alias("score"),
    )


def top_terms(scores: DataFrame, n: int = 500, group: str = "hadm_id") -> DataFrame:
    """The ``n`` best terms per group by score (rounded to 9 places) descending, then term.

    Filtering directly on ``row_number`` lets Spark apply a per-group limit before sorting
    whole groups.
    """
    # A column of its own: a sort would round again for each comparison.
    rounded = scores.withColumn("_rounded", F.round("score", 9))
    w = Window.partitionBy(group).orderBy(F.col("_rounded").desc(), F.col("term").asc())
    return rounded.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(int(n))).drop("_rounded")


def build_vocabulary(top: DataFrame) -> DataFrame:
    """Distinct terms of ``top``, numbered 0.. in ascending code-point order."""
    terms = top.select("term").distinct()
    return dense_positions(terms, ["term"], "term_id").select(
        "term", F.col("term_id").cast("int").alias("term_id")
    )


def count_vectors(notes: DataFrame, vocabulary: DataFrame, lowercase: bool = False) -> DataFrame:
    """Per note and vocabulary term, the count of matching counting tokens (non-zero only).

    Each note's tokens are counted within its row, so only the matches with the vocabulary move.
    """
    per_token = word_counts(admission_notes(notes), [NOTE_KEY, "row_id", "hadm_id"], lowercase=lowercase)
    return per_token.join(vocabulary.select("term", "term_id"), "term").select(
        NOTE_KEY, "row_id", "hadm_id", "term_id", "count"
    )


def admission_term_counts(notes: DataFrame, vocabulary: DataFrame, lowercase: bool = False,
                          group: str = "hadm_id") -> DataFrame:
    """Per admission and vocabulary term, the total count of matching counting tokens."""
    tokens = word_counts(notes.filter(F.col(group).isNotNull()), [group], lowercase=lowercase)
    per_token = tokens.groupBy(group, "term").agg(F.sum("count").alias("count"))
    return per_token.join(vocabulary.select("term", "term_id"), "term").select(group, "term_id", "count")


def corpus_term_counts(notes: DataFrame) -> DataFrame:
    """Per scoring term: total occurrences, note rows and distinct admissions containing it.

    Derived from the per-admission statistics, so no distinct count is needed.
    """
    return admission_term_stats(notes).groupBy("term").agg(
        F.sum("total").alias("occurrences"),
        F.sum("df").alias("notes"),
        F.count(F.lit(1)).alias("admissions"),
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Notes are admission notes, each row its own note (``k`` numbers the rows).

_SCORING_SQL = "list_transform(regexp_extract_all(coalesce(text, ''), '[a-zA-Z]{2,}'), lambda x: lower(x))"
_COUNTING_SQL = "regexp_extract_all(coalesce(text, ''), '[a-zA-Z]+')"
_NOTES_SQL = "SELECT row_number() OVER () AS k, * FROM noteevents WHERE hadm_id IS NOT NULL"
_STOP_SQL = "SELECT term FROM stopwords WHERE term IS NOT NULL"

SCORING_TOKENS_SQL = f"SELECT row_id, hadm_id, {_SCORING_SQL} AS tokens FROM noteevents"
COUNTING_TOKENS_SQL = f"SELECT row_id, hadm_id, {_COUNTING_SQL} AS tokens FROM noteevents"

_TF_SQL = f"""
SELECT k, row_id, hadm_id, term, count(*) AS tf FROM (
  SELECT k, row_id, hadm_id, unnest({_SCORING_SQL}) AS term FROM ({_NOTES_SQL}))
GROUP BY k, row_id, hadm_id, term
"""

TERM_FREQUENCY_SQL = f"SELECT row_id, hadm_id, term, tf FROM ({_TF_SQL})"

GROUP_DOC_FREQUENCY_SQL = f"SELECT hadm_id, term, count(*) AS df FROM ({_TF_SQL}) GROUP BY hadm_id, term"

GROUP_SIZES_SQL = "SELECT hadm_id, count(*) AS n_notes FROM noteevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id"

REMOVE_STOPWORDS_SQL = f"""
SELECT DISTINCT term FROM ({_TF_SQL}) WHERE term NOT IN ({_STOP_SQL})
"""

GROUP_TFIDF_SQL = f"""
WITH per AS (
  SELECT hadm_id, term, sum(tf) AS total, count(*) AS d FROM ({_TF_SQL})
  WHERE term NOT IN ({_STOP_SQL}) GROUP BY hadm_id, term),
sz AS ({GROUP_SIZES_SQL})
SELECT per.hadm_id, per.term, per.total * (1 + ln(sz.n_notes / (per.d + 1.0))) AS score
FROM per JOIN sz ON per.hadm_id = sz.hadm_id
"""

TOP_TERMS_SQL = f"""
SELECT hadm_id, term, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY round(score, 9) DESC, term ASC) AS rank
  FROM ({GROUP_TFIDF_SQL}))
WHERE rank <= 500
"""

BUILD_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
FROM (SELECT DISTINCT term FROM ({TOP_TERMS_SQL}))
"""


def _count_vectors_sql(lowercase: bool) -> str:
    tokens = f"list_transform({_COUNTING_SQL}, lambda x: lower(x))" if lowercase else _COUNTING_SQL
    return f"""
SELECT c.row_id, c.hadm_id, v.term_id, count(*) AS count FROM (
  SELECT k, row_id, hadm_id, unnest({tokens}) AS term FROM ({_NOTES_SQL})) c
JOIN ({BUILD_VOCABULARY_SQL}) v ON c.term = v.term
GROUP BY c.k, c.row_id, c.hadm_id, v.term_id
"""


COUNT_VECTORS_SQL = _count_vectors_sql(False)
COUNT_VECTORS_LOWERCASE_SQL = _count_vectors_sql(True)

CORPUS_TERM_COUNTS_SQL = f"""
SELECT term, sum(tf) AS occurrences, count(*) AS notes, count(DISTINCT hadm_id) AS admissions
FROM ({_TF_SQL}) GROUP BY term
"""
