"""Topic fitting and projection over notes that were made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors
from pyspark.sql import Row
from pyspark.sql import functions as F

from icurisk.functions.text import counting_tokens, scoring_tokens, word_counts
from icurisk.operators import lda, text, topics


def _random_notes(spark, partitions):
    rng = np.random.default_rng(3)
    rows = [(Vectors.sparse(30, {int(t): float(rng.integers(1, 5)) for t in rng.choice(30, 6, replace=False)}),) for _ in range(60)]
    return rows, spark.createDataFrame(rows, ["vector"]).repartition(partitions)


def test_topics_do_not_depend_on_blocks(spark, monkeypatch):
    rows, notes = _random_notes(spark, 1)
    whole = topics.fit_topics(notes, k=4, max_iter=12).topicsMatrix().toArray()
    monkeypatch.setattr(lda, "ENTRIES_PER_BLOCK", 50)
    split = topics.fit_topics(_random_notes(spark, 7)[1], k=4, max_iter=12).topicsMatrix().toArray()
    assert split == pytest.approx(whole, rel=1e-6)
    assert whole.sum(axis=1) == pytest.approx(sum(r[0].toArray() for r in rows))


def test_a_round_follows_the_rule(spark):
    rows, _ = _random_notes(spark, 2)
    x = np.array([r[0].toArray() for r in rows])
    start, send, answer, improve, _ = lda.block_steps(4, 30, 1, 12.5, 0.1, 11)
    records = [Row(indices=r[0].indices, values=r[0].values, content=i) for i, r in enumerate(rows)]
    block = next(start(0, records))
    by_document, by_term = block[2], block[3]
    weight = (by_term[:, None, :] + 0.1) / (by_term.sum(axis=1) + 3.0)[:, None, None] * (by_document[:, :, None] + 12.5)
    shares = weight / weight.sum(axis=0) * x
    answers = [a for _, a in answer(0, send(block))]
    _, _, documents, terms = improve((block, answers))
    assert documents == pytest.approx(shares.sum(axis=2)) and terms == pytest.approx(shares.sum(axis=1))


@pytest.mark.parametrize("often", [0.0, 0.25, 1.0])
def test_frequent_and_rare_terms_are_spread_alike(spark, monkeypatch, often):
    rows, notes = _random_notes(spark, 3)
    whole = topics.fit_topics(notes, k=4, max_iter=5).topicsMatrix().toArray()
    monkeypatch.setattr(lda, "OFTEN", often)
    monkeypatch.setattr(lda, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(lda, "AT_ONCE", 40)
    assert topics.fit_topics(notes, k=4, max_iter=5).topicsMatrix().toArray() == pytest.approx(whole, rel=1e-6)


def test_a_round_multiplies_matrices_for_frequent_terms():
    rng = np.random.default_rng(5)
    records = [Row(indices=np.arange(20), values=rng.integers(1, 5, 20).astype(float), content=i) for i in range(50)]
    start, *_ = lda.block_steps(4, 20, 1, 12.5, 0.1, 11)
    _, (_, frequent, dense, rest, _), _, _ = next(start(0, records))
    assert len(frequent) == 20 and len(dense[0]) == 1000 and len(rest[0]) == 0


def test_note_tokens_are_counted_without_a_shuffle(spark):
    texts = ["pain fever pain Pain", "", None, "fever", "a b a " * 50]
    notes = text.with_note_key(spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "row_id bigint, hadm_id bigint, text string"))
    vocabulary = spark.createDataFrame([("fever", 0), ("pain", 1), ("a", 2), ("unseen", 3)], "term string, term_id int").persist()
    vocabulary.count()
    counts = text.count_vectors(notes, vocabulary)
    assert "Exchange hashpartitioning" not in counts._jdf.queryExecution().executedPlan().toString()
    terms = {"fever": 0, "pain": 1, "a": 2}
    want = {(i, terms[w], n) for i, t in enumerate(texts) for w, n in Counter((t or "").split()).items() if w in terms}
    assert {(r.row_id, r.term_id, r["count"]) for r in counts.collect()} == want and counts.count() == len(want)


def _rows_shuffled(frame):
    """Rows that the exchanges of an executed frame have written."""
    found, nodes = 0, [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            found += node.metrics().get("shuffleRecordsWritten").get().value()
        children = node.children()
        nodes += [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else [children.apply(i) for i in range(children.size())]
    return found


def test_projection_moves_no_sums_by_term(spark):
    """With a matrix too large to broadcast, as of a large vocabulary, a note's terms are summed before its sums move."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    notes = spark.range(200).selectExpr("id AS note_key", "id AS row_id", "id % 7 AS hadm_id")
    counts = notes.selectExpr("note_key", "explode(sequence(0, 29)) AS term_id", "1L + note_key % 3 AS count")
    matrix = spark.range(30).selectExpr("CAST(id AS int) AS term_id", "array(CAST(id AS double), 1.0D) AS weights")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        projected = topics.project_topics(counts, matrix, notes, 2)
        found = {r.row_id: r.features for r in projected.collect()}
        moved = _rows_shuffled(projected)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {i: [435.0 * (1 + i % 3), 30.0 * (1 + i % 3)] for i in range(200)}
    assert 6000 < moved < 6000 + 1000


def test_words_are_counted_like_tokens(spark):
    # Made-up texts: words at the edges of texts, lone letters, letters outside ASCII and characters next to the letters in ASCII.
    texts = ["pain Pain a", "fever", None, "", "naïve café", "é", "[pain`{a}@Z", "a b ab", "x" * 300, "z"] * 120
    notes = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    for tokens, options in ((counting_tokens("text"), {}), (counting_tokens("text", True), {"lowercase": True}), (scoring_tokens("text"), {"least": 2, "lowercase": True})):
        want = notes.select("id", F.explode(tokens).alias("term")).groupBy("id", "term").count()
        counts = word_counts(notes, ["id"], **options)
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))


def test_words_move_once_per_note_not_once_per_token(spark):
    notes = spark.createDataFrame([(1, "pain " * 1000)], "hadm_id bigint, text string")
    plan = text.admission_term_stats(notes)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
    assert [tuple(r) for r in text.admission_term_stats(notes).collect()] == [(1, "pain", 1000, 1)]


def test_entries_of_a_note_stay_together_across_batches(spark):
    words = ["".join(chr(97 + i // 26**p % 26) for p in range(3)) for i in range(90)]
    notes = text.with_note_key(spark.createDataFrame([(i, i % 3, " ".join(words[i:])) for i in range(60)], "row_id bigint, hadm_id bigint, text string"))
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "term string, term_id int")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        vectors = [r["vector"] for r in topics.document_vectors(notes, vocabulary).collect()]
    finally:
        spark.conf.set(size, before)
    assert sorted(v.indices.tolist() for v in vectors) == sorted(list(range(i, 90)) for i in range(60))


def test_rounds_leave_the_blocks_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(RDD, "zip", lambda *_: pytest.fail("a zip writes every block anew before each round"))
    monkeypatch.setattr(lda, "LEAST_ENTRIES", 50)
    rows, notes = _random_notes(spark, 4)
    whole = topics.fit_topics(notes, k=4, max_iter=3).topicsMatrix().toArray()
    assert whole.sum(axis=1) == pytest.approx(sum(r[0].toArray() for r in rows))
