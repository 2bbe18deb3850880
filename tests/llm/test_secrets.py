"""Secret search against regular expressions and plain statistics.  All secrets are made up for these tests."""

import base64
import math
import random
import re

from pyspark.sql import functions as F

from icurisk.llm import secrets

PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain_spans(text):
    found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def keys(rng, n, length):
    return [base64.b64encode(rng.randbytes(length)).decode().rstrip("=") for _ in range(n)]


def find(spark, texts):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, known string, hex string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs.repartition(3)).collect()}


def test_known_forms_match_plain_patterns(spark):
    rng = random.Random(1)
    pieces = ["token", "=", ": ", '"', "Api_Key", "secret:", "PASSWORD = ", "abc", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", " ", "é😀", "\n", ".", "-", "passwd='"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "token = " + "0123456789abcdef" * 3, "secret: token: abcdefgh", "AKIAAKIA" + "A" * 11, "AKIAAKIA" + "A" * 12, "a" * 23, "é" + "a" * 24,
              "token=abcdef " * 700]
    got = find(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[2] != "random"] == plain_spans(text), text


def test_random_keys_are_found_and_ordinary_tokens_left_alone(spark):
    rng = random.Random(2)
    drawn = keys(rng, 150, 24) + keys(rng, 150, 60) + ["".join(rng.choices("0123456789ABCDEF", k=40)) for _ in range(100)]
    words = "report annual summary patient billing index image archive release version upload draft final notes budget".split()
    ordinary = ["-".join(rng.choices(words, k=4)) + f"-{rng.randint(1990, 2030)}" for _ in range(300)] + [
        "/".join(rng.choices(words, k=5)) + "/v2" for _ in range(300)] + ["aaaaaaaaaaaaaaaaaaaaaa1", "abcdefghijklmnopqrstuvwxyz0123456789", "9" * 30]
    got = find(spark, [f"see {t}, ok" for t in drawn + ordinary])
    hits = [any(s == (4, 4 + len(t), "random") for s in got[i]) for i, t in enumerate(drawn + ordinary)]
    assert sum(hits[:400]) >= 0.97 * 400 and sum(hits[400:]) <= 0.01 * len(ordinary)


def test_a_lone_key_is_found(spark):
    assert find(spark, ["x q7Zp0LmXv93RtYb2NwKd8Hs5 y"])[0] == [(2, 26, "random")]
    assert find(spark, []) == {}


def test_chances_are_even_for_random_characters(spark):
    """Under each alphabet about as many random tokens fall below a chance as it says, never many more."""
    rng = random.Random(3)
    for letters, length in ((16, 24), (62, 20), (64, 200)):
        rows = [([rng.randrange(letters) for _ in range(length)],) for _ in range(3000)]
        got = [r.p for r in spark.createDataFrame(rows, "codes array<int>").select(secrets.randomness(F.col("codes"), F.lit(letters)).alias("p")).collect()]
        assert all(sum(p <= level for p in got) <= 3000 * level * 1.5 + 4 * math.sqrt(3000 * level) for level in (0.3, 0.05, 0.01))
        assert sum(p <= 0.3 for p in got) > 3000 * 0.1


def test_ordinary_tokens_are_thrown_out_by_the_step_up_rule(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(2), rng.choice((rng.randrange(20), rng.randrange(401)))) for _ in range(400)] + [(7, 3)]
    got = secrets.least_evidence(spark.createDataFrame(rows, "length_class int, evidence int"), 0.05)
    for group in (0, 1, 7):
        own = sorted((e for g, e in rows if g == group), reverse=True)
        passing = [e for e in own if math.exp(-e / secrets.STEPS) * len(own) <= 0.05 * sum(o >= e for o in own)]
        assert got.get(group) == (min(passing) if passing else None)
