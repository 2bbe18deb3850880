"""Periodic runs against a search of every lag."""

import random

import numpy as np

from icurisk.llm import periodic


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    letters, words = "abcde"[:rng.choice((1, 2, 3, 5))], []
    for _ in range(rng.randint(0, 12)):
        words += rng.choices(letters, k=rng.randint(1, 12)) * rng.choice((1, 1, 2, 4, 5))
        words = words[:len(words) - rng.randint(0, 2)] if len(words) > 2 else words
    return words


def test_runs_match_a_search_of_every_lag():
    rng = random.Random(1)
    for _ in range(1500):
        words = repetitive(rng)
        assert periodic.find_runs(np.array([ord(w) for w in words], dtype=np.int64)) == plain_runs(words), words


def test_texts_are_searched_one_by_one(spark):
    rng = random.Random(2)
    texts = [" ".join(repetitive(rng)) for _ in range(200)] + [None, "", " \n", "a", "a a a", "a a a", "a\ta\x0ba  a a a", "é " * 3000, "x\xa0x " * 6]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    got = {r.doc_id: r for r in periodic.periodic_runs(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 3000, 1)]
        row = got[i if i != 3 else None]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for at, w in enumerate(words) if at not in dropped).decode()
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_long_and_deeply_repetitive_texts_stay_quick():
    """A Fibonacci word has overlapping repeats at every length, none of four periods."""
    short, word = [0], [0, 1]
    while len(word) < 300_000:
        short, word = word, word + short
    assert periodic.find_runs(np.array(word)) == []
    assert periodic.find_runs(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]
    block = list(range(40_000))
    assert periodic.find_runs(np.array([-1, *block * 4 + block[:7]]) + 1) == [(1, 160_007, 40_000)]
