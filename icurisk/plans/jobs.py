"""Jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the tables it needs by name (``<tables_dir>/<name>.parquet``), runs one
operator or experiment with its standard parameters (horizon 24 hours, 35 topics, 500
terms per admission, 50 EM iterations, 100 or 500 SGD iterations), and returns the
result.  Side outputs (topics, training sets, reports, curated tables, stream sinks) go
under :func:`icurisk.session.output_root`, in a folder named after the job.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icurisk.functions.clinical import age_at as age_expr
from icurisk.functions.clinical import encode_gender as gender_expr
from icurisk.functions.text import counting_tokens as counting_expr
from icurisk.functions.text import scoring_tokens as scoring_expr
from icurisk.operators import (
    classify, cohort, curation, matching, occupancy, outcomes, phrases, sampling, stats, survival, text, topics, validation,
)
from icurisk.plans import experiments, risk
from icurisk.session import ensure_checkpoint_dir, output_path
from icurisk.sources import dump, keyed_table, sinks
from icurisk.sources.tables import NOTE_COLUMNS, load, read_stopwords as distinct_stopwords, table_files, table_path
from icurisk.sources.tables import scan_clinical_table as scan_table
from icurisk.streaming import notes as streams
from icurisk.streaming import risk as risk_stream
from icurisk.streaming import silence

HOURS = 24
TOPICS = 35
TERMS = 500
SWEEP_HOURS = (6, 12, 24, 48)
MERGE_CUTOFF = "2035-01-01 00:00:00"
LATER_ADMISSIONS = "2035-01-01 00:00:00"
CALIBRATED_UNTIL = "2036-01-01 00:00:00"


# ---------------------------------------------------------------- inputs


def _out(spark: SparkSession, job: str, d: str, *parts: str) -> str:
    """Side-output folder of ``job`` for the tables in ``d``.

    Named by the input folder, so outputs (and stream checkpoints) of different table
    sets never mix, while re-running a job on the same tables resumes its own state.
    """
    tag = posixpath.basename(d.rstrip("/")) + "-" + hashlib.md5(d.rstrip("/").encode()).hexdigest()[:8]
    return output_path(spark, job, tag, *parts)


def _state(spark: SparkSession, d: str, *names: str) -> str:
    """A short name for the present content of tables: their files' names, sizes and change times.

    Saved progress is kept under it, so a replaced table is never answered from old results.
    """
    seen = [f"{name} {' '.join(map(str, file))}" for name in names for file in table_files(spark, table_path(d, name))]
    return "state-" + hashlib.md5("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return load(spark, d, name)


def _admission_notes(spark: SparkSession, d: str) -> DataFrame:
    """Note rows with an admission, keyed per row at the scan."""
    return text.with_note_key(_t(spark, d, "noteevents").filter(F.col("hadm_id").isNotNull()))


def _windowed(spark: SparkSession, d: str, hours: int = HOURS) -> DataFrame:
    return cohort.notes_in_window(_admission_notes(spark, d), _t(spark, d, "icustays"), hours)


def _cohort(spark: SparkSession, d: str) -> DataFrame:
    return cohort.baseline_cohort(_t(spark, d, "severity"), _t(spark, d, "patients"))


def _scored(spark: SparkSession, d: str) -> DataFrame:
    return cohort.with_age(cohort.severity_with_demographics(_t(spark, d, "severity"), _t(spark, d, "patients")))


def _labelled_window(spark: SparkSession, d: str, hours: int = HOURS) -> DataFrame:
    sizes = cohort.window_sizes(_t(spark, d, "noteevents"), _t(spark, d, "icustays"), hours)
    return classify.attach_labels(sizes, sampling.rebalance(_t(spark, d, "admissions")))


def _baseline_train(spark: SparkSession, d: str) -> DataFrame:
    vectors = classify.baseline_vectors(_cohort(spark, d))
    return vectors.filter(sampling.split_side("subject_id") == "train")


# ---------------------------------------------------------------- cohort


def age_at(spark: SparkSession, d: str) -> DataFrame:
    scored = cohort.severity_with_demographics(_t(spark, d, "severity"), _t(spark, d, "patients"))
    return scored.select("subject_id", "icustay_id", age_expr("intime", "dob").alias("age"))


def youngest_record(spark: SparkSession, d: str) -> DataFrame:
    return cohort.youngest_record(_scored(spark, d))


def adults(spark: SparkSession, d: str) -> DataFrame:
    return cohort.adults(cohort.youngest_record(_scored(spark, d)))


def event_label(spark: SparkSession, d: str) -> DataFrame:
    return sampling.event_labels(_t(spark, d, "admissions"))


def encode_gender(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "patients").select("subject_id", gender_expr("gender").alias("gender_code"))


def charted_before(spark: SparkSession, d: str) -> DataFrame:
    return cohort.charted_before(_t(spark, d, "noteevents"), _t(spark, d, "icustays"), HOURS)


def still_in_unit(spark: SparkSession, d: str) -> DataFrame:
    return cohort.still_in_unit(_t(spark, d, "icustays").select(*cohort.STAY_COLUMNS), HOURS)


def severity_with_demographics(spark: SparkSession, d: str) -> DataFrame:
    return cohort.severity_with_demographics(_t(spark, d, "severity"), _t(spark, d, "patients"))


def first_stay(spark: SparkSession, d: str) -> DataFrame:
    return cohort.first_stay(_t(spark, d, "icustays"))


def baseline_cohort(spark: SparkSession, d: str) -> DataFrame:
    return _cohort(spark, d)


def notes_in_window(spark: SparkSession, d: str) -> DataFrame:
    return cohort.notes_in_window(_t(spark, d, "noteevents"), _t(spark, d, "icustays"), HOURS)


def attach_labels(spark: SparkSession, d: str) -> DataFrame:
    return _labelled_window(spark, d)


def join_feature_sets(spark: SparkSession, d: str) -> DataFrame:
    return classify.join_feature_sets(_labelled_window(spark, d), _cohort(spark, d))


def horizon_window_counts(spark: SparkSession, d: str) -> DataFrame:
    return cohort.horizon_window_counts(
        _t(spark, d, "noteevents"), _t(spark, d, "icustays"), _t(spark, d, "admissions"), list(SWEEP_HOURS)
    )


def cohort_class_counts(spark: SparkSession, d: str) -> DataFrame:
    return sampling.cohort_class_counts(_labelled_window(spark, d))


# ---------------------------------------------------------------- survival


def _follow_up(spark: SparkSession, d: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return survival.follow_up(adults(spark, d), _t(spark, d, "admissions"))


def survival_curves(spark: SparkSession, d: str) -> DataFrame:
    """How long adult patients survive after entering intensive care, by severity, and whether that differs."""
    return survival.survival_curves(_follow_up(spark, d))


def hazard_model(spark: SparkSession, d: str) -> DataFrame:
    """How sex, age and severity each change the risk of dying over time."""
    return survival.hazard_model(_follow_up(spark, d))


def matched_survivors(spark: SparkSession, d: str) -> DataFrame:
    """The four survivors most similar to each adult patient who died."""
    return matching.matched_survivors(_cohort(spark, d))


def unit_occupancy(spark: SparkSession, d: str) -> DataFrame:
    """Patients in each intensive-care unit at every full hour."""
    return occupancy.unit_occupancy(_t(spark, d, "icustays"), _t(spark, d, "admissions"))


# ---------------------------------------------------------------- sampling


def class_counts(spark: SparkSession, d: str) -> DataFrame:
    return sampling.class_counts(_t(spark, d, "admissions"))


def downsample_class(spark: SparkSession, d: str) -> DataFrame:
    return sampling.downsample_class(_t(spark, d, "admissions"))


def rebalance(spark: SparkSession, d: str) -> DataFrame:
    return sampling.rebalance(_t(spark, d, "admissions"))


def train_test_split(spark: SparkSession, d: str) -> DataFrame:
    return sampling.train_test_split(sampling.rebalance(_t(spark, d, "admissions")), "hadm_id")


# ---------------------------------------------------------------- classification


def baseline_vectors(spark: SparkSession, d: str) -> DataFrame:
    return classify.baseline_vectors(_cohort(spark, d))


def roc_auc(spark: SparkSession, d: str) -> DataFrame:
    return classify.roc_auc(_cohort(spark, d).withColumn("score", F.col("sapsii")))


def roc_auc_binned(spark: SparkSession, d: str) -> DataFrame:
    return classify.roc_auc_binned(_cohort(spark, d).withColumn("score", F.col("sapsii")))


def train_svm(spark: SparkSession, d: str) -> DataFrame:
    return classify.weights_frame(spark, classify.train_svm(_baseline_train(spark, d), max_iter=100))


def train_svm_sgd(spark: SparkSession, d: str) -> DataFrame:
    return classify.weights_frame(spark, classify.train_svm_sgd(_baseline_train(spark, d), iterations=100))


# ---------------------------------------------------------------- text


def scoring_tokens(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "noteevents").select("row_id", "hadm_id", scoring_expr("text").alias("tokens"))


def counting_tokens(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "noteevents").select("row_id", "hadm_id", counting_expr("text").alias("tokens"))


def term_frequency(spark: SparkSession, d: str) -> DataFrame:
    return text.term_frequency(_admission_notes(spark, d)).select("row_id", "hadm_id", "term", "tf")


def group_doc_frequency(spark: SparkSession, d: str) -> DataFrame:
    return text.group_doc_frequency(_t(spark, d, "noteevents"))


def group_sizes(spark: SparkSession, d: str) -> DataFrame:
    return text.group_sizes(_t(spark, d, "noteevents"))


def remove_stopwords(spark: SparkSession, d: str) -> DataFrame:
    return text.candidate_terms(_t(spark, d, "noteevents"), _t(spark, d, "stopwords"))


def group_tfidf(spark: SparkSession, d: str) -> DataFrame:
    return text.group_tfidf(_t(spark, d, "noteevents"), _t(spark, d, "stopwords"))


def top_terms(spark: SparkSession, d: str) -> DataFrame:
    return text.top_terms(group_tfidf(spark, d), TERMS).select(
        "hadm_id", "term", "score", F.col("rank").cast("int").alias("rank")
    )


def _vocabulary(spark: SparkSession, notes: DataFrame, d: str) -> DataFrame:
    return text.build_vocabulary(text.top_terms(text.group_tfidf(notes, _t(spark, d, "stopwords")), TERMS))


def build_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    return _vocabulary(spark, _t(spark, d, "noteevents"), d)


def _count_vectors(spark: SparkSession, d: str, lowercase: bool) -> DataFrame:
    notes = _admission_notes(spark, d)
    vocab = _vocabulary(spark, _t(spark, d, "noteevents"), d)
    return text.count_vectors(notes, vocab, lowercase=lowercase).select("row_id", "hadm_id", "term_id", "count")


def count_vectors(spark: SparkSession, d: str) -> DataFrame:
    return _count_vectors(spark, d, lowercase=False)


def count_vectors_lowercase(spark: SparkSession, d: str) -> DataFrame:
    return _count_vectors(spark, d, lowercase=True)


def corpus_term_counts(spark: SparkSession, d: str) -> DataFrame:
    return text.corpus_term_counts(_t(spark, d, "noteevents"))


def approx_distinct_terms(spark: SparkSession, d: str) -> DataFrame:
    return stats.approx_distinct_terms(_t(spark, d, "noteevents"))


def approx_note_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return stats.approx_note_length_quantiles(_t(spark, d, "noteevents"))


def note_phrases(spark: SparkSession, d: str) -> DataFrame:
    """Fixed phrases of the notes: neighbouring words that meet far more often than by chance."""
    return phrases.note_phrases(curation.curate_notes(_t(spark, d, "noteevents")), _t(spark, d, "stopwords"))


# ---------------------------------------------------------------- topics


def _topic_run(spark: SparkSession, d: str, hours: int = HOURS) -> experiments.TopicRun:
    return experiments.topic_features(_windowed(spark, d, hours), _t(spark, d, "stopwords"), k=TOPICS, n=TERMS)


def fit_topics(spark: SparkSession, d: str) -> DataFrame:
    run = _topic_run(spark, d)
    run.release()
    return topics.matrix_long(run.matrix).select("term_id", "topic", "weight")


def describe_topics(spark: SparkSession, d: str) -> DataFrame:
    run = _topic_run(spark, d)
    run.release(keep=("vocabulary",))
    return topics.describe_topics(run.matrix, run.vocabulary, 25)


def topic_features(spark: SparkSession, d: str) -> DataFrame:
    run = _topic_run(spark, d)
    run.release()
    return run.features


def write_topics(spark: SparkSession, d: str) -> DataFrame:
    run = _topic_run(spark, d)
    run.release(keep=("vocabulary",))
    lines = sinks.topic_lines(topics.describe_topics(run.matrix, run.vocabulary, 25))
    sinks.write_topics(lines, _out(spark, "write_topics", d, f"hours={HOURS}"))
    return lines


# ---------------------------------------------------------------- experiments


def _notes_run(spark: SparkSession, d: str, hours: int = HOURS, **options) -> experiments.NotesRun:
    return experiments.notes_model(
        _t(spark, d, "icustays"),
        _t(spark, d, "noteevents"),
        _t(spark, d, "admissions"),
        _t(spark, d, "stopwords"),
        hours=hours,
        k=TOPICS,
        n=TERMS,
        **options,
    )


def _write_notes_outputs(spark: SparkSession, job: str, d: str, run, write_topic_lines: bool = True) -> None:
    hours = run.report["hours"]
    if write_topic_lines:
        described = topics.describe_topics(run.topics.matrix, run.topics.vocabulary, 25)
        sinks.write_topics(sinks.topic_lines(described), _out(spark, job, d, "topics", f"hours={hours}"))
    sinks.write_training_set(run.vectors, _out(spark, job, d, "training_set"), hours)
    sinks.write_report(spark, run.report, sinks.report_path(_out(spark, job, d, "report"), hours))


def baseline_model(spark: SparkSession, d: str) -> DataFrame:
    return experiments.baseline_model(_t(spark, d, "severity"), _t(spark, d, "patients"))


def baseline_model_linear_svc(spark: SparkSession, d: str) -> DataFrame:
    """The baseline experiment with LinearSVC (same objective, quasi-Newton optimiser)."""
    return experiments.baseline_model(_t(spark, d, "severity"), _t(spark, d, "patients"), solver="linear_svc")


def notes_model(spark: SparkSession, d: str) -> DataFrame:
    run = _notes_run(spark, d)
    _write_notes_outputs(spark, "notes_model", d, run)
    run.release()
    return run.result


def notes_model_standardized(spark: SparkSession, d: str) -> DataFrame:
    """The notes experiment with standardized topic features and an intercept, which is reported too."""
    run = _notes_run(spark, d, solver="standardized")
    _write_notes_outputs(spark, "notes_model_standardized", d, run)
    run.release()
    return run.result.select("hours", "auc", F.lit(run.intercept).cast("double").alias("intercept"), "dead", "alive", "n_modelled", "n_train", "n_test")


def topic_vectors(spark: SparkSession, d: str) -> DataFrame:
    run = _topic_run(spark, d)
    run.release()
    return classify.topic_vectors(classify.attach_labels(run.sizes, sampling.rebalance(_t(spark, d, "admissions"))), run.features)


def combined_vectors(spark: SparkSession, d: str) -> DataFrame:
    run = _topic_run(spark, d)
    run.release()
    labelled = classify.attach_labels(run.sizes, sampling.rebalance(_t(spark, d, "admissions")))
    pairs = classify.join_feature_sets(labelled, _cohort(spark, d))
    return classify.combined_vectors(pairs, run.features)


def compare_feature_sets(spark: SparkSession, d: str) -> DataFrame:
    """Whether notes add to severity: held-out ROC areas of structured, topic and combined features."""
    return experiments.compare_feature_sets(combined_vectors(spark, d), TOPICS)


def auc_interval(spark: SparkSession, d: str) -> DataFrame:
    """Whether notes really improve the prediction, or only by chance: the areas' differences with confidence intervals."""
    return experiments.auc_intervals(combined_vectors(spark, d), TOPICS)


def cross_validated_auc(spark: SparkSession, d: str) -> DataFrame:
    """Held-out ROC areas of the combined features for five penalties in ten folds by patient."""
    return validation.cross_validated_auc(combined_vectors(spark, d))


def topic_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """Each topic's heaviest terms and its mean share in admissions by outcome."""
    run = _topic_run(spark, d)
    run.release(keep=("vocabulary",))
    return outcomes.topic_outcomes(run.features, _t(spark, d, "admissions"), topics.describe_topics(run.matrix, run.vocabulary, 25))


def latent_note_features(spark: SparkSession, d: str) -> DataFrame:
    """35 latent features of each admission's early notes, which no random topic assignment changes."""
    ensure_checkpoint_dir(spark)
    return experiments.latent_note_features(_windowed(spark, d), _t(spark, d, "stopwords"), TOPICS, TERMS)


def topic_coherence(spark: SparkSession, d: str) -> DataFrame:
    """Which topics make sense: how strongly their heaviest terms occur in the same notes."""
    return phrases.topic_coherence(describe_topics(spark, d), _windowed(spark, d))


def cohort_summary(spark: SparkSession, d: str) -> DataFrame:
    """The notes cohort by outcome: size, sex, age, severity, length of stay and notes."""
    names = ("noteevents", "icustays", "admissions", "severity", "patients")
    return outcomes.cohort_summary(outcomes.cohort_members(*[_t(spark, d, name) for name in names], hours=HOURS))


def _later(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "admissions").filter(F.col("admittime") >= F.lit(LATER_ADMISSIONS).cast("timestamp_ntz"))


def _risk_model(spark: SparkSession, d: str) -> tuple[risk.RiskModel, str]:
    """The saved model of the past admissions in these tables, and the name it is saved under.

    It is named by all that it learns from, so later admissions and their notes never change it.
    """
    before = F.lit(LATER_ADMISSIONS).cast("timestamp_ntz")
    past = _t(spark, d, "admissions").filter((F.col("admittime") < before) & (F.col("dischtime") < before))
    stays, notes, stopwords = _t(spark, d, "icustays"), _t(spark, d, "noteevents"), _t(spark, d, "stopwords")
    learned_from = risk.training_notes(stays, notes, past, HOURS).select("hadm_id", "text")
    name = risk.content_name(learned_from, past.select("hadm_id", "subject_id", F.col("deathtime").isNotNull()), stopwords)
    path = _out(spark, "risk_model", d, name)
    if not risk.is_saved(spark, path):
        model = risk.train(stays, notes, past, stopwords, HOURS, TOPICS, TERMS)
        risk.save(model, path)
        model.vocabulary.unpersist()
    return risk.load(spark, path), name


def score_later_admissions(spark: SparkSession, d: str) -> DataFrame:
    """Death risk of every admission since 2035 at hour 24, from the saved model of earlier ones."""
    path = _out(spark, "score_later_admissions", d, "scores")
    scores = risk.score_admissions(_risk_model(spark, d)[0], _t(spark, d, "icustays"), _t(spark, d, "noteevents"), _later(spark, d), HOURS)
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def explain_risk_scores(spark: SparkSession, d: str) -> DataFrame:
    """The ten words that raised or lowered each later admission's risk score most."""
    return risk.explain_scores(_risk_model(spark, d)[0], _t(spark, d, "icustays"), _t(spark, d, "noteevents"), _later(spark, d), HOURS)


def death_probabilities(spark: SparkSession, d: str) -> DataFrame:
    """The later admissions' risk scores as probabilities, calibrated on those before 2036."""
    first_year = _later(spark, d).select("hadm_id", (F.col("admittime") < F.lit(CALIBRATED_UNTIL).cast("timestamp_ntz")).alias("calibration"))
    scores = score_later_admissions(spark, d).join(first_year, "hadm_id")
    return risk.death_probabilities(scores.select("hadm_id", "calibration", "label", "score"))


def combined_model(spark: SparkSession, d: str) -> DataFrame:
    run = experiments.combined_model(
        _t(spark, d, "icustays"),
        _t(spark, d, "noteevents"),
        _t(spark, d, "admissions"),
        _t(spark, d, "severity"),
        _t(spark, d, "patients"),
        _t(spark, d, "stopwords"),
        hours=HOURS,
        k=TOPICS,
        n=TERMS,
    )
    _write_notes_outputs(spark, "combined_model", d, run, write_topic_lines=False)
    run.release()
    return run.result


def write_training_set(spark: SparkSession, d: str) -> DataFrame:
    run = _notes_run(spark, d)
    path = _out(spark, "write_training_set", d)
    sinks.write_training_set(run.vectors, path, HOURS)
    run.release()
    return spark.read.parquet(path).filter(F.col("hours") == HOURS).select("hours", "hadm_id", "label", "features")


def write_report(spark: SparkSession, d: str) -> DataFrame:
    run = _notes_run(spark, d)
    sinks.write_report(spark, run.report, sinks.report_path(_out(spark, "write_report", d), HOURS))
    run.release()
    return run.result.select("hours", "auc", "dead", "alive")


def horizon_sweep(spark: SparkSession, d: str) -> DataFrame:
    """Notes experiment at 6, 12, 24 and 48 hours; finished horizons are skipped on restart."""
    root = _out(spark, "horizon_sweep", d, _state(spark, d, "admissions", "icustays", "noteevents", "stopwords"))
    done_root = posixpath.join(root, "done")
    for h in SWEEP_HOURS:
        done = posixpath.join(done_root, f"hours={h}")
        if keyed_table._fs_exists(spark, done + "/_SUCCESS"):
            continue
        run = _notes_run(spark, d, h)
        _write_notes_outputs(spark, "horizon_sweep", d, run)
        run.result.drop("hours").write.mode("overwrite").parquet(done)
        run.release()
    return spark.read.parquet(done_root).select(
        F.col("hours").cast("int").alias("hours"), "auc", "dead", "alive", "n_modelled", "n_train", "n_test"
    )


# ---------------------------------------------------------------- sources and curation


def scan_clinical_table(spark: SparkSession, d: str) -> DataFrame:
    return scan_table(spark, table_path(d, "noteevents"), "noteevents")


def read_stopwords(spark: SparkSession, d: str) -> DataFrame:
    return distinct_stopwords(_t(spark, d, "stopwords"))


def reassemble_records(spark: SparkSession, d: str) -> DataFrame:
    return dump.reassemble_records(_t(spark, d, "note_dump_lines"))


def read_note_dump(spark: SparkSession, d: str) -> DataFrame:
    return dump.read_note_dump(dump.reassemble_records(_t(spark, d, "note_dump_lines")))


def reconcile_note_exports(spark: SparkSession, d: str) -> DataFrame:
    """Which exported records are current, outdated by a correction, or unknown."""
    return curation.reconcile_note_exports(read_note_dump(spark, d), _t(spark, d, "noteevents"))


def _import_dump(spark: SparkSession, d: str, job: str) -> DataFrame:
    path = _out(spark, job, d, "imported_notes")
    read_note_dump(spark, d).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def note_dump_import(spark: SparkSession, d: str) -> DataFrame:
    return _import_dump(spark, d, "note_dump_import")


def run_all(spark: SparkSession, d: str) -> DataFrame:
    """Import the note exports, run the notes experiment (hour 24), then the baseline one."""
    _import_dump(spark, d, "run_all")
    notes = _notes_run(spark, d)
    _write_notes_outputs(spark, "run_all", d, notes)
    notes.release()
    base = baseline_model(spark, d).first()
    n = notes.result.first()
    return spark.createDataFrame(
        [
            ("notes", n["auc"], n["n_train"], n["n_test"], n["dead"], n["alive"]),
            ("baseline", base["auc"], base["n_train"], base["n_test"], None, None),
        ],
        "experiment string, auc double, n_train bigint, n_test bigint, dead bigint, alive bigint",
    )


def curate_notes(spark: SparkSession, d: str) -> DataFrame:
    path = _out(spark, "curate_notes", d, "notes")
    keyed_table.write_keyed(curation.curate_notes(_t(spark, d, "noteevents")), path, ["row_id"])
    return keyed_table.read_keyed(spark, path).select(*NOTE_COLUMNS)


def merge_note_batch(spark: SparkSession, d: str) -> DataFrame:
    """Curate notes stored before 2035 into a table, then upsert the later ones into it."""
    path = _out(spark, "merge_note_batch", d, "notes")
    earlier, later = curation.split_by_storetime(_t(spark, d, "noteevents"), MERGE_CUTOFF)
    keyed_table.write_keyed(curation.curate_notes(earlier), path, ["row_id"])
    counts = keyed_table.upsert(spark, later.select(*NOTE_COLUMNS), path, ["row_id"], "storetime")
    return spark.createDataFrame(
        [(counts["inserted"], counts["updated"], counts["unchanged_target"])],
        "inserted bigint, updated bigint, unchanged_target bigint",
    )


def validate_clinical_tables(spark: SparkSession, d: str) -> DataFrame:
    bad = curation.validate_clinical_tables(
        _t(spark, d, "patients"),
        _t(spark, d, "admissions"),
        _t(spark, d, "icustays"),
        _t(spark, d, "severity"),
        _t(spark, d, "noteevents"),
    )
    path = _out(spark, "validate_clinical_tables", d, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, job: str, d: str, *state: str) -> str:
    """Folder of the job's present table and checkpoint.

    New note files carry it on.  It starts over when a file that it has read was changed or removed,
    or when ``state``, which names everything else that the result depends on, differs.
    """
    start = 0
    while True:
        root = _out(spark, job, d, *state, f"start-{start}")
        if streams.can_continue(spark, table_path(d, "noteevents"), posixpath.join(root, "checkpoint")):
            return root
        start += 1


def stream_note_ingest(spark: SparkSession, d: str) -> DataFrame:
    root = _stream_root(spark, "stream_note_ingest", d)
    target, checkpoint = posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    source = streams.read_note_stream(spark, table_path(d, "noteevents"))
    streams.stream_note_ingest(source, target, checkpoint)
    return keyed_table.read_keyed(spark, target).select(*NOTE_COLUMNS)


def stream_notes_in_window(spark: SparkSession, d: str) -> DataFrame:
    root = _stream_root(spark, "stream_notes_in_window", d, _state(spark, d, "icustays"))
    sink, checkpoint = posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    source = streams.read_note_stream(spark, table_path(d, "noteevents"))
    streams.stream_notes_in_window(source, _t(spark, d, "icustays"), sink, checkpoint, HOURS)
    return spark.read.parquet(sink).select(*cohort.WINDOW_NOTE_COLUMNS)


def stream_admission_term_counts(spark: SparkSession, d: str) -> DataFrame:
    root = _stream_root(spark, "stream_admission_term_counts", d)
    target, checkpoint = posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    source = streams.read_note_stream(spark, table_path(d, "noteevents"))
    streams.stream_admission_term_counts(source, target, checkpoint)
    return streams.admission_term_counts(keyed_table.read_keyed(spark, target))


def stream_risk_trajectory(spark: SparkSession, d: str) -> DataFrame:
    """Risk scores of later admissions every 12 hours of their first ICU stay, kept current as notes arrive."""
    model, name = _risk_model(spark, d)
    root = _stream_root(spark, "stream_risk_trajectory", d, _state(spark, d, "icustays", "admissions"), name)
    source = streams.read_note_stream(spark, table_path(d, "noteevents"))
    scores, totals, checkpoint = (posixpath.join(root, part) for part in ("table", "totals", "checkpoint"))
    risk_stream.stream_risk_trajectory(source, _t(spark, d, "icustays"), _later(spark, d), model, totals, scores, checkpoint)
    return keyed_table.read_keyed(spark, scores).select("hadm_id", "hours", "n_notes", "score")


def stream_silent_stays(spark: SparkSession, d: str) -> DataFrame:
    """ICU stays in which nobody charted a note for 12 hours, from the notes that have arrived."""
    root = _stream_root(spark, "stream_silent_stays", d, _state(spark, d, "icustays", "admissions"))
    spans = occupancy.stay_spans(_t(spark, d, "icustays"), _t(spark, d, "admissions"))
    source = streams.read_note_stream(spark, table_path(d, "noteevents"))
    heard, reports, checkpoint = (posixpath.join(root, part) for part in ("heard", "reports", "checkpoint"))
    silence.stream_silent_stays(source, spans, heard, reports, checkpoint)
    # All stays in the tables are over, so silences after the last charted note count too.
    return silence.silent_stays(spans, silence.read_heard(spark, heard))
