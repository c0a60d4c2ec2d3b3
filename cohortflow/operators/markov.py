"""Pooled month-to-month transition matrix, its steady state and forecasts.

The matrix is an aggregate over all customers; its size is bounded by the
number of states considered (four main segments, sixteen cells), so the
small linear algebra on it runs in one pandas task per matrix, keyed by a
constant group, without passing through the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.paths import month_starts

# The four main segments of the transition matrix, in display order.
MAIN_STATES = ["1-Active", "2-Onboarding", "3-Retention", "4-Winback"]


def pooled_probabilities(pairs: DataFrame, states: Sequence[str] = MAIN_STATES) -> DataFrame:
    """``source_state, target_state, transitions, probability`` pooled over all
    month pairs, restricted to ``states`` at both ends."""
    p = pairs.where(F.col("source_state").isin(list(states)) & F.col("target_state").isin(list(states)))
    counts = p.groupBy("source_state", "target_state").agg(F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("source_state")
    return counts.withColumn("probability", F.col("transitions") / F.sum("transitions").over(w))


def _matrix(pdf: pd.DataFrame, states: Sequence[str]) -> np.ndarray:
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((len(states), len(states)))
    for s, t, p in zip(pdf["source_state"], pdf["target_state"], pdf["probability"]):
        if s in idx and t in idx:
            m[idx[s], idx[t]] = p
    return m


def stationary(m: np.ndarray, tol: float = 1e-15, max_iter: int = 1_000_000) -> np.ndarray:
    """The distribution reached from the uniform start by repeated
    multiplication by ``m``; the Cesaro mean is used if the chain is periodic."""
    n = m.shape[0]
    pi = np.full(n, 1.0 / n)
    acc = np.zeros(n)
    for k in range(1, max_iter + 1):
        nxt = pi @ m
        s = nxt.sum()
        nxt = nxt / s if s > 0 else nxt
        acc += nxt
        if np.abs(nxt - pi).max() < tol:
            return nxt
        pi = nxt
    return acc / max_iter


def steady_state(probabilities: DataFrame, states: Sequence[str] = MAIN_STATES) -> DataFrame:
    """Long-run share of each state implied by the transition probabilities."""
    states = list(states)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pi = stationary(_matrix(pdf, states))
        return pd.DataFrame({"state": states, "share": pi.astype(float)})

    return (probabilities.select("source_state", "target_state", "probability")
            .groupBy(F.lit(0).alias("__matrix")).applyInPandas(solve, "state string, share double"))


def forecast(moves: DataFrame, first_month: dt.date, horizons: int,
             states: Sequence[str] = MAIN_STATES) -> DataFrame:
    """Expected counts per state ``h`` steps ahead: the start vector times P^h.

    ``moves`` holds ``source_state, target_state, customers``; a NULL target
    counts the customers who are in the source state at the start. The
    projection for step ``h`` is dated ``first_month`` plus ``h - 1`` months.
    """
    states = list(states)
    months = month_starts(first_month, horizons)

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf.pivot(index="source_state", columns="target_state", values="customers")
        moved = counts.reindex(index=states, columns=states).fillna(0.0).to_numpy(float)
        totals = moved.sum(axis=1, keepdims=True)
        step = np.divide(moved, totals, out=np.zeros_like(moved), where=totals > 0)
        start = pdf[pdf["target_state"].isna()].set_index("source_state")["customers"]
        expected, rows = start.reindex(states).fillna(0.0).to_numpy(float), []
        for h, month in enumerate(months, 1):
            expected = expected @ step
            rows += [(h, month, state, float(x)) for state, x in zip(states, expected)]
        return pd.DataFrame(rows, columns=["horizon", "month", "state", "expected"])

    return moves.groupBy(F.lit(0).alias("__matrix")).applyInPandas(
        project, "horizon int, month date, state string, expected double")
