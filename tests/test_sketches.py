"""Approximate operators against exact answers on the same rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.heavy_hitters import frequent_items
from cohortflow.plans import approx


def test_frequent_items_bounds_against_brute_force(spark):
    # Made-up skewed items: one item holds a third of all rows.
    rnd = random.Random(7)
    rows = []
    for i in range(30_000):
        x = rnd.random()
        if x < 1 / 3:
            rows.append(("hot", None))
        elif x < 0.45:
            rows.append((f"warm{rnd.randint(0, 4)}", "w"))
        else:
            rows.append((f"cold{rnd.randint(0, 5000)}", None if rnd.random() < 0.1 else "c"))
    df = spark.createDataFrame(rows, "a string, b string").repartition(6)
    n = len(rows)
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    got = {(r.a, r.b): r.weight for r in frequent_items(df, ["a", "b"], 0.0075, 0.002).collect()}
    for item, w in exact.items():
        if w >= 0.01 * n:
            assert item in got
    for item, w in got.items():
        assert exact[item] >= 0.005 * n
        assert exact[item] <= w <= exact[item] + 0.002 * n


def test_frequent_items_tell_null_from_text(spark):
    rows = [(None, None)] * 3 + [("", None)] * 2 + [('"null"', "\\n")] * 2 + [(None, "null")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = {(r.a, r.b): r.weight for r in frequent_items(df, ["a", "b"], 0.1, 0.001).collect()}
    assert got == {(None, None): 3, ("", None): 2, ('"null"', "\\n"): 2, (None, "null"): 1}
    assert frequent_items(df.limit(0), ["a", "b"], 0.1, 0.001).count() == 0
    with pytest.raises(ValueError):
        frequent_items(df, ["a"], 0.1, 0.05)


def test_approx_top_paths_bounds(spark, sf001):
    from cohortflow.plans.paths import count_paths
    exact = {tuple(r[:12]): r.weight for r in count_paths(spark, sf001).collect()}
    n = sum(exact.values())
    got = {tuple(r[:12]): r.weight for r in approx.approx_top_paths(spark, sf001).collect()}
    for path, w in exact.items():
        if w >= 0.01 * n:
            assert path in got
    for path, w in got.items():
        assert exact[path] >= 0.005 * n and abs(exact[path] - w) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    from cohortflow.sources.tables import read_table
    snaps = read_table(spark, sf001, "segment_snapshots")
    exact = {r[0]: r[1] for r in snaps.groupBy("reporting_date").agg(F.count_distinct("entity_id")).collect()}
    got = {r[0]: r[1] for r in approx.approx_customers_by_date(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
    act = read_table(spark, sf001, "activity_log").where("event_ts is not null")
    exact = {r[0]: r[1] for r in act.groupBy(F.to_date("event_ts")).agg(F.count_distinct("entity_id")).collect()}
    got = {r[0]: r[1] for r in approx.approx_daily_active_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_are_group_values_with_bounded_rank(spark, sf001):
    from cohortflow.sources.tables import read_table
    snaps = read_table(spark, sf001, "segment_snapshots").where("balance is not null")
    groups = {}
    for r in snaps.select("segment", "balance").collect():
        groups.setdefault(r.segment, []).append(r.balance)
    for r in approx.approx_balance_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.segment])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
