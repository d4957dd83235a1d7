"""How many rounds a ranking needs until its rests are passed on."""

import random

import numpy as np

from linkrank.plans import updates


def test_settling_takes_far_fewer_rounds_than_passing_on_alone(spark, monkeypatch):
    chance, n, alpha, tolerance = random.Random(5), 40, 0.15, 1e-6
    links = [(a, b) for a in range(n) for b in chance.sample(range(n), 6)]
    moves = np.zeros((n, n))
    for a, b in links:
        moves[b, a] += (1 - alpha) / 6
    rests, plain = np.full(n, alpha), 0
    while rests.max() > tolerance * alpha:
        rests, plain = moves @ rests, plain + 1
    rounds, store = [], updates.materialize
    monkeypatch.setattr(updates, "materialize", lambda df: rounds.append(df) or store(df))
    start = spark.createDataFrame([(str(i), 0.0, alpha) for i in range(n)], "title string, score double, rest double")
    table = spark.createDataFrame([(str(a), str(b)) for a, b in links], "src string, dst string")
    state = {int(r["title"]): r["score"] for r in updates.pass_on_rests(table, start, alpha, tolerance).collect()}
    exact = np.linalg.solve(np.eye(n) - moves, np.full(n, alpha))
    assert all(abs(state[i] / exact[i] - 1) <= tolerance for i in range(n))
    assert len(rounds) < plain / 2
