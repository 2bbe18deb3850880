"""A saved death-risk model: trained on past admissions, it scores later ones from their notes.

An admission's score is ``w . x + b`` with ``x`` the mean of its notes' topic projections.  Both
steps are linear, so the whole model folds into one weight per vocabulary term: the score is the
sum of the weights of all tokens, divided by the number of notes, plus the intercept.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import asdict, dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icurisk.functions.text import word_counts
from icurisk.operators import classify, text, topics
from icurisk.operators.cohort import notes_in_window, window_cutoffs
from icurisk.operators.sampling import rebalance
from icurisk.plans import experiments
from icurisk.sources.keyed_table import batch_written

CLASSIFIER = "mean array<double>, scale array<double>, weights array<double>, intercept double"


@dataclass
class RiskModel:
    """Vocabulary ``(term, term_id)``, topic matrix ``(term_id, weights)`` and classifier (None if a class was missing)."""

    vocabulary: DataFrame
    matrix: DataFrame
    classifier: classify.StandardizedModel | None

    def term_weights(self) -> DataFrame:
        """``(term, weight)``: what one occurrence of a term adds to the sum over an admission's notes."""
        weight = F.lit(0.0) if self.classifier is None else classify.dot("weights", self.classifier.unscaled()[0])
        return self.vocabulary.join(self.matrix, "term_id").select("term", weight.alias("weight"))

    def score(self, total: str, notes: str):
        """The score of ``notes`` notes whose term weights sum to ``total``; null without a classifier."""
        if self.classifier is None:
            return F.lit(None).cast("double")
        return F.col(total) / F.col(notes) + F.lit(self.classifier.unscaled()[1])


def training_notes(stays: DataFrame, notes: DataFrame, past: DataFrame, hours: int = 24) -> DataFrame:
    """The notes window of the admissions in ``past``."""
    cutoffs = window_cutoffs(stays, hours).join(past.select("hadm_id"), "hadm_id", "left_semi")
    return notes_in_window(notes, stays, hours, cutoffs=cutoffs)


def content_name(*tables: DataFrame) -> str:
    """A short name for the rows of ``tables``, whatever their order and partitions: equal names mean equal content."""
    found = []
    for table in tables:
        sums = [F.sum(F.xxhash64(F.lit(salt), *table.columns).cast("decimal(28,0)")) for salt in (1, 2)]
        found.append(tuple(table.agg(F.count(F.lit(1)), *sums).first()))
    return hashlib.md5(repr(found).encode()).hexdigest()[:16]


def train(
    stays: DataFrame, notes: DataFrame, past: DataFrame, stopwords: DataFrame,
    hours: int = 24, k: int = topics.DEFAULT_TOPICS, n: int = 500, lda_iterations: int = topics.DEFAULT_LDA_ITERATIONS,
) -> RiskModel:
    """Learn from the notes window of the admissions in ``past``; all deaths and half the survivors train the classifier."""
    windowed = training_notes(stays, text.admission_notes(notes), past, hours)
    run = experiments.topic_features(windowed, stopwords, k=k, n=n, lda_iterations=lda_iterations)
    vectors = classify.topic_vectors(classify.attach_labels(run.sizes, rebalance(past)), run.features).persist()
    classifier = classify.train_standardized_svm(vectors)
    vectors.unpersist()
    run.release(keep=("vocabulary",))
    return RiskModel(run.vocabulary, run.matrix, classifier)


def save(model: RiskModel, path: str) -> None:
    """Write the parts as tables below ``path``; the classifier comes last and marks the model as complete."""
    spark = model.vocabulary.sparkSession
    model.vocabulary.write.mode("overwrite").parquet(posixpath.join(path, "vocabulary"))
    model.matrix.write.mode("overwrite").parquet(posixpath.join(path, "matrix"))
    rows = [] if model.classifier is None else [asdict(model.classifier)]
    spark.createDataFrame(rows, CLASSIFIER).write.mode("overwrite").parquet(posixpath.join(path, "classifier"))


def is_saved(spark: SparkSession, path: str) -> bool:
    return batch_written(spark, posixpath.join(path, "classifier"))


def load(spark: SparkSession, path: str) -> RiskModel:
    row = spark.read.schema(CLASSIFIER).parquet(posixpath.join(path, "classifier")).first()
    return RiskModel(
        spark.read.parquet(posixpath.join(path, "vocabulary")),
        spark.read.parquet(posixpath.join(path, "matrix")),
        None if row is None else classify.StandardizedModel(**row.asDict()),
    )


def _token_counts(stays: DataFrame, notes: DataFrame, admissions: DataFrame, hours: int) -> tuple[DataFrame, DataFrame]:
    """``(hadm_id, term, count)`` and ``(hadm_id, n_notes)`` over the notes window of ``admissions``."""
    windowed = training_notes(stays, notes, admissions, hours)
    counts = word_counts(windowed, ["hadm_id"]).groupBy("hadm_id", "term").agg(F.sum("count").alias("count"))
    return counts, text.group_sizes(windowed)


def score_admissions(model: RiskModel, stays: DataFrame, notes: DataFrame, admissions: DataFrame, hours: int = 24) -> DataFrame:
    """``(hadm_id, subject_id, n_notes, label, score)`` of each admission with notes in its window.

    Tokens are counted per admission before they meet the term weights, so neither a frequent
    word nor an admission with very many notes fills one task.
    """
    counts, sizes = _token_counts(stays, notes, admissions, hours)
    sums = counts.join(model.term_weights(), "term").groupBy("hadm_id").agg(F.sum(F.col("count") * F.col("weight")).alias("total"))
    totals = sizes.join(sums, "hadm_id", "left").select("hadm_id", "n_notes", F.coalesce("total", F.lit(0.0)).alias("total"))
    return admissions.join(totals, "hadm_id").select(
        "hadm_id", "subject_id", "n_notes", F.col("deathtime").isNotNull().cast("double").alias("label"),
        model.score("total", "n_notes").alias("score"))


def explain_scores(model: RiskModel, stays: DataFrame, notes: DataFrame, admissions: DataFrame, hours: int = 24, top: int = 10) -> DataFrame:
    """``(hadm_id, rank, term, mentions, n_notes, contribution)``: the terms that moved each admission's score most.

    The contributions of all its terms and the model's intercept add up to the score.  Equal sizes go
    by the term.  Without a classifier there is nothing to explain.
    """
    counts, sizes = _token_counts(stays, notes, admissions, hours)
    contribution = F.col("weight") * F.col("count") / F.col("n_notes")
    moved = counts.join(model.term_weights(), "term").join(sizes, "hadm_id").withColumn("contribution", contribution)
    strongest = Window.partitionBy("hadm_id").orderBy(F.abs("contribution").desc(), "term")
    return moved.where(F.lit(model.classifier is not None)).withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top).select(
        "hadm_id", "rank", "term", F.col("count").alias("mentions"), "n_notes", "contribution")


def death_probabilities(scores: DataFrame) -> DataFrame:
    """``(hadm_id, calibration, label, score, probability)`` for rows ``(hadm_id, calibration, label, score)``.

    The probability is the never-falling function of the score that fits the labels of the calibration
    rows best, interpolated between their scores.  Null for a null score or without calibration rows.
    """
    columns = [*scores.columns, "probability"]
    scores = scores.persist()
    try:
        known = scores.where("calibration AND score IS NOT NULL")
        if known.isEmpty():
            return scores.withColumn("probability", F.lit(None).cast("double"))
        fitted = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability").fit(known)
    finally:
        scores.unpersist()
    rated = fitted.transform(scores.where("score IS NOT NULL"))
    return rated.select(*columns).union(scores.where("score IS NULL").withColumn("probability", F.lit(None).cast("double")))
