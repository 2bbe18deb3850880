"""Phrases and topic coherence against brute force on made-up notes."""

import math
import random
import re

import pytest

from icurisk.operators import phrases


def test_planted_phrases_rank_first(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    notes = [" ".join("Chest\r\n pain" if rng.random() < 0.05 else rng.choice(words) for _ in range(60)) for _ in range(60)] + [None, "", "chest, pain", "chest a pain", "chest 5 pain"]
    found = phrases.note_phrases(spark.createDataFrame([(t,) for t in notes], "text string"), spark.createDataFrame([("the",), (None,)], "term string")).collect()
    best = max(found, key=lambda r: r.score)
    assert (best.first_word, best.second_word) == ("chest", "pain") and best.occurrences == sum(len(re.findall("Chest", t or "")) for t in notes)
    none = phrases.note_phrases(spark.createDataFrame([(t,) for t in notes], "text string"), spark.createDataFrame([("pain",)], "term string"))
    assert none.where("second_word = 'pain' OR first_word = 'pain'").isEmpty()


def test_coherence_is_the_mean_over_all_pairs(spark):
    rng = random.Random(2)
    notes = [" ".join({"all", *rng.sample(["a", "b", "c", "d", "e"], 3)}) for _ in range(40)]
    topics = {0: ["b", "a", "c"], 1: ["a", "never"], 2: ["d"], 3: ["all", "e"], 4: ["neither", "never"]}
    described = spark.createDataFrame([(k, i, t) for k, terms in topics.items() for i, t in enumerate(terms)], "topic int, rank int, term string")
    documents = spark.createDataFrame([(i, 1, t) for i, t in enumerate(notes)], "row_id long, hadm_id long, text string")
    got = {r.topic: r for r in phrases.topic_coherence(described, documents).collect()}

    def share(*terms):
        return sum(all(t in n.split() for t in terms) for n in notes) / len(notes)

    for topic, terms in topics.items():
        pairs = [(s, t) for i, s in enumerate(terms) for t in terms[:i]]
        each = [-1 if not share(s, t) else 1 if share(s, t) == 1 else math.log(share(s, t) / share(s) / share(t)) / -math.log(share(s, t)) for s, t in pairs]
        assert got[topic].terms == terms
        assert got[topic].coherence == (pytest.approx(sum(each) / len(each), abs=1e-12) if each else None)
