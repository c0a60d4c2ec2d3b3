"""Typical journeys, and the latest earlier event of another kind."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.asof import with_latest
from cohortflow.operators.paths import stage_names
from cohortflow.operators.typical import typical_rows
from cohortflow.plans.journeys import journey_types
from cohortflow.plans.monthly import MONTHS, month_wide

STAGES = stage_names(len(MONTHS))


def _differences(a, b):
    return sum(x != y for x, y in zip(a, b, strict=True))


def _order(journey):
    return [(state is not None, state or "") for state in journey]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_types_explain_more_than_the_commonest_journeys(spark, data, request):
    folder = request.getfixturevalue(data)
    types = {r.entity_id: r.journey_type for r in journey_types(spark, folder, "tested_types").collect()}
    journeys = {r.entity_id: tuple(r[s] for s in STAGES) for r in month_wide(spark, folder).collect()}
    journeys = {i: j for i, j in journeys.items() if any(j)}
    assert types.keys() == journeys.keys() and set(types.values()) <= set(range(1, 9))
    members = defaultdict(list)
    for i, journey in journeys.items():
        members[types[i]].append(journey)
    assert sum(len(set(m)) for m in members.values()) == len(set(journeys.values()))

    written = {r.journey_type: r for r in spark.table("tested_types").collect()}
    assert {t: r.customers for t, r in written.items()} == {t: len(m) for t, m in members.items()}
    error = 0
    for kind, rows in members.items():
        typical = tuple(written[kind][s] for s in STAGES)
        for month, state in enumerate(typical):
            counts = Counter(r[month] for r in rows)
            assert counts[state] == max(counts.values())
        error += sum(_differences(typical, r) for r in rows)
    counts = Counter(journeys.values())
    common = sorted(counts, key=lambda j: (-counts[j], _order(j)))[:8]
    assert error <= 0.95 * sum(n * min(_differences(j, c) for c in common) for j, n in counts.items())


def test_few_rows_are_their_own_types(spark):
    rows = spark.createDataFrame([("a", None, 3), (None, "b", 1)], "x string, y string, n long")
    assert sorted(typical_rows(rows, ["x", "y"], "n", 8), key=str) == [("a", None), (None, "b")]
    assert typical_rows(rows.limit(0), ["x", "y"], "n", 8) == []


def test_latest_earlier_event_matches_brute_force(spark):
    # Made-up events on few moments, so that many share one; the last key is unknown.
    draw = random.Random(5)
    events = [(i, draw.choice([1, 1, 1, 2, None]), draw.choice([None, *range(0, 20_000, 700)]), draw.random() < 0.4)
              for i in range(400)]
    df = spark.createDataFrame(events, "id long, k long, at long, wanted boolean").withColumn(
        "at", F.timestamp_seconds("at").cast("timestamp_ntz"))
    found = with_latest(df, "k", "at", "id", F.col("wanted"))
    got = {r.id: r.latest and r.latest.id for r in found.collect()}
    expected = {}
    for i, key, at, wanted in events:
        if at is not None and not wanted:
            earlier = [(t, j) for j, k, t, w in events if w and key is not None and k == key and t is not None and t < at]
            expected[i] = max(earlier)[1] if earlier else None
    assert got == expected
