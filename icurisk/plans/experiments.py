"""The three experiments: structured baseline, notes (topic features) and both combined.

Each takes DataFrames and returns a one-row result DataFrame; writers for side outputs
are called by the job layer (:mod:`icurisk.plans.jobs`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.operators.classify import (
    attach_labels,
    baseline_vectors,
    combined_vectors,
    join_feature_sets,
    placements,
    roc_auc,
    score_margin,
    score_standardized,
    topic_vectors,
    train_standardized_svm,
    train_svm,
    train_svm_sgd,
)
from icurisk.operators import latent, text, topics
from icurisk.operators.cohort import baseline_cohort, notes_in_window
from icurisk.operators.sampling import class_counts, rebalance, split_side
from icurisk.session import remove_made, scratch_path


@dataclass
class Evaluation:
    """Weights, split counts and the scored test rows of one trained model."""

    weights: list[float]
    n_train: int
    n_test: int
    n_test_positive: int
    auc: DataFrame
    intercept: float | None = None


def fit_and_evaluate(vectors: DataFrame, split_key: str, iterations: int, solver: str = "sgd") -> Evaluation:
    """Split ``vectors`` by ``split_key``, train the SVM, score the test side by margin.

    ``solver='sgd'`` follows the full-batch subgradient rule; ``'linear_svc'`` minimises the
    same objective with ``LinearSVC``; ``'standardized'`` does so on standardized features and
    with an intercept, for as many iterations as it needs.
    """
    sided = vectors.withColumn("split", split_side(split_key)).persist()
    try:
        counts = sided.agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
            F.count_if((F.col("split") == "test") & (F.col("label") == 1.0)).alias("n_test_positive"),
        ).first()
        train, test = sided.filter(F.col("split") == "train"), sided.filter(F.col("split") == "test")
        intercept = None
        if solver == "standardized":
            model = train_standardized_svm(train)
            weights, intercept = (model.weights, model.intercept) if model else ([], None)
        elif solver == "sgd":
            weights = train_svm_sgd(train, iterations=iterations)
        elif solver == "linear_svc":
            weights = train_svm(train, max_iter=iterations)
        else:
            raise ValueError(f"unknown solver {solver!r}")
        scored = score_standardized(test, model) if solver == "standardized" else score_margin(test, weights)
        auc_row = roc_auc(scored).first()
        spark = vectors.sparkSession
        auc = spark.createDataFrame([(auc_row["auc"],)], "auc double")
        return Evaluation(weights, int(counts["n_train"]), int(counts["n_test"]), int(counts["n_test_positive"]), auc, intercept)
    finally:
        sided.unpersist()


def baseline_model(severity: DataFrame, patients: DataFrame, iterations: int = 100, solver: str = "sgd") -> DataFrame:
    """Gender, whole-year age and SAPS II at each adult's youngest scored stay -> any death.

    One row: ``auc, n_train, n_test, n_test_positive``; split by patient.
    """
    vectors = baseline_vectors(baseline_cohort(severity, patients))
    ev = fit_and_evaluate(vectors, "subject_id", iterations, solver)
    return ev.auc.select(
        "auc",
        F.lit(ev.n_train).cast("bigint").alias("n_train"),
        F.lit(ev.n_test).cast("bigint").alias("n_test"),
        F.lit(ev.n_test_positive).cast("bigint").alias("n_test_positive"),
    )


@dataclass
class TopicRun:
    """Everything the notes experiment learns from its windowed notes."""

    features: DataFrame  # (hadm_id, features array<double>), checkpointed
    sizes: DataFrame  # (hadm_id, n_notes), checkpointed
    vocabulary: DataFrame  # (term, term_id), persisted
    matrix: DataFrame  # (term_id, weights array<double>)
    notes: DataFrame  # the keyed windowed notes, persisted

    def release(self, keep: tuple[str, ...] = ()) -> None:
        """Unpersist the cached frames, except those named in ``keep``."""
        for name in ("vocabulary", "notes"):
            if name not in keep:
                getattr(self, name).unpersist()


def topic_features(
    windowed_notes: DataFrame,
    stopwords: DataFrame,
    k: int = topics.DEFAULT_TOPICS,
    n: int = 500,
    lda_iterations: int = topics.DEFAULT_LDA_ITERATIONS,
    seed: int = topics.DEFAULT_SEED,
) -> TopicRun:
    """Notes to one topic-feature vector per admission.

    Vocabulary: union of each admission's ``n`` best TF-IDF terms.  Documents: one count
    vector per note.  Matrix: LDA (EM) over those documents.  Features: the mean over an
    admission's notes of ``sum_t count(t) * W[t]``, notes without counted terms included.
    """
    notes = text.admission_notes(windowed_notes).select(text.NOTE_KEY, "row_id", "hadm_id", "text").persist()
    vocabulary = text.build_vocabulary(text.top_terms(text.group_tfidf(notes, stopwords), n)).persist()
    spark = notes.sparkSession
    vectors = scratch_path(spark, "note-vectors")
    model = topics.fit_topics(topics.document_vectors(notes, vocabulary, path=vectors), k=k, max_iter=lda_iterations, seed=seed)
    matrix = topics.topic_matrix(model, vocabulary)
    counts = topics.stored_term_counts(spark, vectors)
    # Checkpointed while the notes are cached, so that no later step reads the notes again.
    sizes = text.group_sizes(notes).checkpoint()
    features = topics.pooled_projection(counts, matrix, sizes, k).checkpoint()
    remove_made(spark, vectors)
    return TopicRun(features=features, sizes=sizes, vocabulary=vocabulary, matrix=matrix, notes=notes)


def latent_note_features(windowed_notes: DataFrame, stopwords: DataFrame, k: int = 35, n: int = 500) -> DataFrame:
    """``(hadm_id, features)``: ``k`` latent features of each admission's notes, over the vocabulary of :func:`topic_features`.

    A term counts by ``ln(1 + count)``.  An admission without counted terms gets zeros.
    """
    notes = text.admission_notes(windowed_notes).select(text.NOTE_KEY, "row_id", "hadm_id", "text").persist()
    vocabulary = text.build_vocabulary(text.top_terms(text.group_tfidf(notes, stopwords), n))
    counts = text.admission_term_counts(notes, vocabulary).select("hadm_id", "term_id", F.log1p("count").alias("value")).checkpoint()
    admissions = notes.select("hadm_id").distinct().checkpoint()
    notes.unpersist()
    found = latent.latent_features(counts, k)
    return admissions.join(found, "hadm_id", "left").select("hadm_id", F.coalesce("features", F.array_repeat(F.lit(0.0), k)).alias("features"))


@dataclass
class NotesRun:
    """Result row and side data of one run of the notes experiment."""

    result: DataFrame  # one row
    vectors: DataFrame  # (hadm_id, label, features) of the modelled admissions
    topics: TopicRun
    report: dict
    intercept: float | None = None

    def release(self) -> None:
        self.vectors.unpersist()
        self.topics.release()


def notes_model(
    stays: DataFrame,
    notes: DataFrame,
    admissions: DataFrame,
    stopwords: DataFrame,
    hours: int = 24,
    k: int = topics.DEFAULT_TOPICS,
    n: int = 500,
    lda_iterations: int = topics.DEFAULT_LDA_ITERATIONS,
    svm_iterations: int = 500,
    solver: str = "sgd",
) -> NotesRun:
    """Topic features of notes charted before hour H of the first stay -> death in the admission.

    The whole admissions table is rebalanced (every death, half the survivors); admissions
    that are rebalanced and have windowed notes are modelled, split 70/30 by admission.
    ``dead`` and ``alive`` count the whole table, not just the modelled admissions.
    """
    windowed = notes_in_window(text.admission_notes(notes), stays, hours)
    run = topic_features(windowed, stopwords, k=k, n=n, lda_iterations=lda_iterations)
    labelled = attach_labels(run.sizes, rebalance(admissions))
    vectors = topic_vectors(labelled, run.features).persist()
    ev = fit_and_evaluate(vectors, "hadm_id", svm_iterations, solver)
    counts = class_counts(admissions).first()
    auc = ev.auc.first()["auc"]
    spark = notes.sparkSession
    result = spark.createDataFrame(
        [(int(hours), auc, int(counts["dead"]), int(counts["alive"]), ev.n_train + ev.n_test, ev.n_train, ev.n_test)],
        "hours int, auc double, dead bigint, alive bigint, n_modelled bigint, n_train bigint, n_test bigint",
    )
    report = {"hours": int(hours), "auc": auc, "dead": int(counts["dead"]), "alive": int(counts["alive"])}
    return NotesRun(result=result, vectors=vectors, topics=run, report=report, intercept=ev.intercept)


@dataclass
class CombinedRun:
    result: DataFrame
    vectors: DataFrame
    topics: TopicRun
    report: dict

    def release(self) -> None:
        self.vectors.unpersist()
        self.topics.release()


def combined_model(
    stays: DataFrame,
    notes: DataFrame,
    admissions: DataFrame,
    severity: DataFrame,
    patients: DataFrame,
    stopwords: DataFrame,
    hours: int = 24,
    k: int = topics.DEFAULT_TOPICS,
    n: int = 500,
    lda_iterations: int = topics.DEFAULT_LDA_ITERATIONS,
    svm_iterations: int = 500,
) -> CombinedRun:
    """Topic features plus gender, age and SAPS II, the feature sets joined by patient.

    A patient with tied youngest records pairs each modelled admission with every one of
    them, and the scored stay may belong to another admission.  Split by admission.
    """
    windowed = notes_in_window(text.admission_notes(notes), stays, hours)
    run = topic_features(windowed, stopwords, k=k, n=n, lda_iterations=lda_iterations)
    labelled = attach_labels(run.sizes, rebalance(admissions))
    pairs = join_feature_sets(labelled, baseline_cohort(severity, patients))
    vectors = combined_vectors(pairs, run.features).persist()
    ev = fit_and_evaluate(vectors, "hadm_id", svm_iterations)
    counts = class_counts(admissions).first()
    auc = ev.auc.first()["auc"]
    spark = notes.sparkSession
    result = spark.createDataFrame(
        [(auc, int(counts["dead"]), int(counts["alive"]), ev.n_train + ev.n_test, ev.n_train, ev.n_test)],
        "auc double, dead bigint, alive bigint, n_rows bigint, n_train bigint, n_test bigint",
    )
    report = {"hours": int(hours), "auc": auc, "dead": int(counts["dead"]), "alive": int(counts["alive"])}
    return CombinedRun(result=result, vectors=vectors, topics=run, report=report)


def compare_feature_sets(vectors: DataFrame, k: int = topics.DEFAULT_TOPICS) -> DataFrame:
    """Held-out ROC area of a standardized SVM on parts of the same combined vectors.

    ``vectors`` hold ``k`` topic features followed by the three structured ones.  One row per
    feature set (structured, topics, combined), all with the same rows, labels and split.
    """
    parts = {"structured": (k + 1, 3), "topics": (1, k), "combined": (1, k + 3)}
    rows = []
    vectors = vectors.persist()
    try:
        for name, (start, size) in parts.items():
            part = vectors.select("hadm_id", "label", F.slice("features", start, size).alias("features"))
            ev = fit_and_evaluate(part, "hadm_id", 0, "standardized")
            rows.append((name, size, ev.auc.first()["auc"], ev.n_train, ev.n_test, ev.n_test_positive))
    finally:
        vectors.unpersist()
    return vectors.sparkSession.createDataFrame(
        rows, "feature_set string, n_features int, auc double, n_train bigint, n_test bigint, n_test_positive bigint")


def auc_intervals(vectors: DataFrame, k: int = topics.DEFAULT_TOPICS) -> DataFrame:
    """Differences between the held-out ROC areas of :func:`compare_feature_sets`, with 95% confidence intervals.

    Of the rows of one admission the one with the smallest ``icustay_id`` counts.  The variance of a
    difference comes from how each test row's placement among the other class changes between two
    feature sets (DeLong's method), so that the sets are compared over the same patients.
    """
    parts = {"structured": (k + 1, 3), "topics": (1, k), "combined": (1, k + 3)}
    single = vectors.groupBy("hadm_id").agg(F.min_by(F.struct("label", "features"), "icustay_id").alias("v")).select("hadm_id", "v.*").persist()
    try:
        scored = single.filter(split_side("hadm_id") == "test")
        for name, (start, size) in parts.items():
            part = F.slice("features", start, size)
            model = train_standardized_svm(single.filter(split_side("hadm_id") == "train").select("label", part.alias("features")))
            scored = score_standardized(scored.withColumn("_part", part), model, "_part").withColumnRenamed("score", name)
        placed = placements(scored.drop("_part"), "hadm_id", list(parts)).checkpoint()
    finally:
        single.unpersist()
    rows = []
    for first, second in (("structured", "topics"), ("structured", "combined"), ("topics", "combined")):
        a, b = (F.get("placements", F.lit(list(parts).index(name))) for name in (first, second))
        dead = F.col("label") == 1.0
        rows.append(placed.agg(
            F.avg(F.when(dead, a)).alias("auc_first"), F.avg(F.when(dead, b)).alias("auc_second"),
            F.var_samp(F.when(dead, b - a)).alias("_p"), F.var_samp(F.when(~dead, b - a)).alias("_n"),
            F.count_if(dead).alias("n_positive"), F.count_if(~dead).alias("n_negative"),
        ).select(F.lit(first).alias("first_set"), F.lit(second).alias("second_set"), "*"))
    difference = F.col("auc_second") - F.col("auc_first")
    error = F.sqrt(F.col("_p") / F.nullif("n_positive", F.lit(0)) + F.col("_n") / F.nullif("n_negative", F.lit(0)))
    return rows[0].union(rows[1]).union(rows[2]).select(
        "first_set", "second_set", "auc_first", "auc_second", difference.alias("difference"), error.alias("standard_error"),
        (difference - 1.96 * error).alias("low"), (difference + 1.96 * error).alias("high"), "n_positive", "n_negative")
