"""Steady state and forecasts of the pooled transition matrix."""

from __future__ import annotations

import datetime as dt

import numpy as np

from cohortflow.operators.markov import MAIN_STATES, forecast, stationary, steady_state
from cohortflow.plans import markov


def test_stationary_solves_pi_equals_pi_p():
    m = np.array([[0.9, 0.1, 0, 0], [0.2, 0.7, 0.1, 0], [0, 0.3, 0.6, 0.1], [0.1, 0, 0.2, 0.7]])
    pi = stationary(m)
    assert np.allclose(pi @ m, pi, atol=1e-12) and abs(pi.sum() - 1) < 1e-12


def test_steady_state_of_small_matrix(spark):
    probs = spark.createDataFrame([("1-Active", "1-Active", 0.5), ("1-Active", "2-Onboarding", 0.5),
                                   ("2-Onboarding", "1-Active", 1.0)],
                                  "source_state string, target_state string, probability double")
    got = {r.state: r.share for r in steady_state(probs).collect()}
    assert abs(got["1-Active"] - 2 / 3) < 1e-9 and abs(got["2-Onboarding"] - 1 / 3) < 1e-9
    assert got["3-Retention"] == 0 and got["4-Winback"] == 0


def test_forecast_keeps_totals(spark, sf001):
    rows = markov.segment_forecast(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r.horizon] = totals.get(r.horizon, 0) + r.expected
    assert sorted(totals) == [1, 2, 3, 4, 5, 6]
    assert max(totals.values()) - min(totals.values()) < 1e-6 * max(totals.values())
    assert {r.month for r in rows if r.horizon == 1} == {dt.date(2025, 1, 1)}
    assert {r.state for r in rows} == set(MAIN_STATES)


def test_probabilities_sum_to_one(spark, sf001):
    sums = {}
    for r in markov.transition_probabilities(spark, sf001).collect():
        sums[r.source_state] = sums.get(r.source_state, 0) + r.probability
    assert all(abs(v - 1) < 1e-9 for v in sums.values())


def test_forecast_matches_matrix_power(spark):
    # 80 of 100 customers stay; another 100 are in the first state now.
    moves = spark.createDataFrame([("1-Active", "1-Active", 80), ("1-Active", "2-Onboarding", 20),
                                   ("2-Onboarding", "2-Onboarding", 5), ("1-Active", None, 100)],
                                  "source_state string, target_state string, customers long")
    got = {(r.horizon, r.state): r.expected for r in forecast(moves, dt.date(2025, 1, 1), 2).collect()}
    assert abs(got[(2, "1-Active")] - 64) < 1e-9 and abs(got[(2, "2-Onboarding")] - 36) < 1e-9


def _matrix(rows):
    idx = {s: i for i, s in enumerate(MAIN_STATES)}
    m = np.zeros((4, 4))
    for r in rows:
        m[idx[r.source_state], idx[r.target_state]] = r.probability
    return m


def test_steady_state_matches_eigenvector(spark, sf001):
    m = _matrix(markov.transition_probabilities(spark, sf001).collect())
    vals, vecs = np.linalg.eig(m.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    v = v / v.sum()
    got = {r.state: r.share for r in markov.steady_state_distribution(spark, sf001).collect()}
    for i, s in enumerate(MAIN_STATES):
        assert abs(got[s] - v[i]) <= 1e-6 * abs(v[i])


def test_forecast_matches_matrix_powers(spark, sf001):
    from pyspark.sql import functions as F

    from cohortflow.plans.monthly import month_wide
    m = _matrix(markov.transition_probabilities(spark, sf001).collect())
    dec = {r[0]: r[1] for r in month_wide(spark, sf001).where(F.col("s11").isin(MAIN_STATES))
           .groupBy("s11").count().collect()}
    v = np.array([dec.get(s, 0) for s in MAIN_STATES], dtype=float)
    got = {(r.horizon, r.state): r.expected for r in markov.segment_forecast(spark, sf001).collect()}
    for h in range(1, 7):
        v = v @ m
        for i, s in enumerate(MAIN_STATES):
            assert abs(got[(h, s)] - v[i]) <= 1e-9 * max(1.0, abs(v[i]))
