"""Matched survivors and unit occupancy against brute force on small made-up rows."""

import datetime as dt
import random

from icurisk.operators import matching, occupancy


def test_matches_are_the_nearest_survivors_with_ties_by_id(spark):
    rng = random.Random(1)
    people = [(i, float(rng.random() < 0.3), rng.choice((0.0, 1.0, None)) if i % 9 == 0 else float(i % 2),
               rng.choice((6600, 6600 + rng.randrange(40), rng.randrange(6600, 33000))) / 365, rng.choice((None, 20, 21, rng.randrange(90)))) for i in range(300)]
    people += [(1000 + i, 1.0, 3.0, 50.0, 30) for i in range(2)] + [(1002, 0.0, 3.0, 110_000 / 365, 100)]  # a group with one far survivor
    cohort = spark.createDataFrame([*people, *people[::3], (5, people[5][1], people[5][2], people[5][3], 7)], "subject_id long, label double, gender_code double, age double, sapsii int")
    score = {p[0]: p[4] for p in people}
    score[5] = max(7, score[5] or 0)
    known = [(i, y, g, round(a * 365), score[i]) for i, y, g, a, _ in people if g is not None and score[i] is not None]
    want = set()
    for i, y, g, days, points in known:
        if y:
            others = sorted(((days - d) ** 2 + (365 * (points - p)) ** 2, j) for j, o, h, d, p in known if not o and h == g)
            want |= {(i, rank, j, round(q**0.5 / 365, 9)) for rank, (q, j) in enumerate(others[:4], 1)}
    assert {(r.subject_id, r.rank, r.survivor_id, round(r.distance, 9)) for r in matching.matched_survivors(cohort).collect()} == want
    assert matching.matched_survivors(cohort.limit(0)).count() == 0


def test_occupancy_counts_patients_once_and_stops_on_the_hour(spark):
    rng, day = random.Random(2), dt.datetime(2031, 1, 1)
    at = lambda minutes: None if minutes is None else day + dt.timedelta(minutes=minutes)
    stays = []
    for i in range(200):
        start = rng.choice((None, rng.randrange(0, 3000), 60 * rng.randrange(50)))
        end = None if start is None or rng.random() < 0.2 else start + rng.choice((-5, 0, 10, 60, rng.randrange(2000)))
        stays.append((i, rng.randrange(25), rng.randrange(12), rng.choice("AB"), at(start), at(end)))
    admissions = [(h, at(2500) if h % 3 else None) for h in range(10)]
    want = {}
    for _, subject, admission, unit, start, end in stays:
        end = end or dict(admissions).get(admission)
        for hour in range(100):
            if start and end and start <= day + dt.timedelta(hours=hour) < end:
                want.setdefault((unit, day + dt.timedelta(hours=hour)), set()).add(subject)
    got = occupancy.unit_occupancy(spark.createDataFrame(stays, "row_id long, subject_id long, hadm_id long, first_careunit string, intime timestamp_ntz, outtime timestamp_ntz"),
                                   spark.createDataFrame(admissions, "hadm_id long, dischtime timestamp_ntz")).collect()
    assert {(r.first_careunit, r.hour): r.patients for r in got} == {k: len(v) for k, v in want.items()} and len(got) == len(want)
