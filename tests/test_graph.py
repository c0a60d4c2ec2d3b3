"""The general flow-graph builder: options, custom aggregates, non-additive measures."""

from __future__ import annotations

import pandas as pd
import pytest
from cohortflow.operators.transitions import link_values
from cohortflow.plans.paths import population_flow_chart

ROWS = [("A", "A", "B", 10, 1.0), ("A", "B", "B", 5, 3.0), ("B", "B", None, 1, None), ("A", "A", "B", 4, 5.0)]
STAGES = {"m1": "JAN", "m2": "FEB", "m3": "MAR"}


@pytest.fixture()
def paths(spark):
    return spark.createDataFrame(ROWS, "m1 string, m2 string, m3 string, n long, bal double")


@pytest.mark.parametrize("name, expected", [
    ("sum", 9), ("prod", 20), ("count", 3), ("size", 4), ("nunique", 2), ("mean", 3), ("median", 2), ("min", 2),
    ("max", 5), ("std", 3 ** 0.5), ("var", 3), ("first", 5), ("last", 2)])
def test_named_aggregates(spark, name, expected):
    rows = [("A", "B", v, i) for i, v in enumerate([None, 5, 2, 2])]
    links = link_values(spark.createDataFrame(rows, "m1 string, m2 string, x int, at int"), ["m1", "m2"], "x", name,
                        order="at")
    assert links.first().value == pytest.approx(expected)
