"""A small hand-checked snapshot history: gaps, churn, late joiners,
duplicate snapshots and an off-grid row, through paths, links and nodes."""

from __future__ import annotations

import datetime as dt

import pytest
from cohortflow.operators import paths as P
from cohortflow.operators import transitions as T

D = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
STAGES = ["s0", "s1", "s2", "s3"]

# entity -> states at the four stages; None means no row that month.
HISTORY = {
    1: ["A", "A", "A", "A"],
    2: ["A", "A", "A", "A"],
    3: ["A", "A", "B", "B"],
    4: ["A", "B", "B", "C"],
    5: ["B", None, "B", "B"],
    6: ["B", None, None, "A"],
    7: ["A", "A", None, None],
    8: ["C", "C", "C", "C"],
    9: [None, "A", "A", "A"],
}


@pytest.fixture()
def snapshots(spark):
    rows = [(e, d, s) for e, states in HISTORY.items() for d, s in zip(D, states) if s is not None]
    rows.append((8, D[0], "A"))  # duplicate snapshot; the greater state C wins
    rows.append((8, D[0], "A"))  # an exact repeat of that row
    rows.append((10, dt.date(2024, 1, 15), "A"))  # off the stage dates
    return spark.createDataFrame(rows, "entity_id long, reporting_date date, segment string")


def _paths(df):
    return [(tuple(r[:4]), r[4]) for r in df.collect()]


def test_cohort_paths(snapshots):
    got = _paths(P.count_paths(P.cohort_wide(snapshots, D, next_label="NEXT", later_label="LATER"), STAGES))
    assert sorted(got, key=str) == sorted([
        (("A", "A", "A", "A"), 2), (("A", "A", "B", "B"), 1), (("A", "A", "LATER", None), 1),
        (("A", "B", "B", "C"), 1), (("B", "LATER", "NEXT", "A"), 1), (("B", "NEXT", "B", "B"), 1),
        (("C", "C", "C", "C"), 1)], key=str)


def test_population_adds_late_joiner_and_off_grid(snapshots):
    wide = P.population_wide(snapshots, D, next_label="NEXT", later_label="LATER", first_next_label="NEXT")
    got = dict(_paths(P.count_paths(wide, STAGES)))
    assert got[("NEXT", "A", "A", "A")] == 1
    assert got[("LATER", "LATER", "LATER", None)] == 1
    assert sum(got.values()) == 10


def _links(snapshots):
    paths = P.count_paths(P.cohort_wide(snapshots, D, next_label="NEXT", later_label="LATER"), STAGES)
    return T.with_link_shares(T.link_values(paths, STAGES, "weight", "sum"))


def test_links(snapshots):
    got = {(r.stage_idx, r.source_state, r.target_state): (r.value, r.link_pct)
           for r in _links(snapshots).collect()}
    assert got == {
        (0, "A", "A"): (4, 80.0), (0, "A", "B"): (1, 20.0), (0, "B", "LATER"): (1, 50.0),
        (0, "B", "NEXT"): (1, 50.0), (0, "C", "C"): (1, 100.0),
        (1, "A", "A"): (2, 50.0), (1, "A", "B"): (1, 25.0), (1, "A", "LATER"): (1, 25.0),
        (1, "B", "B"): (1, 100.0), (1, "C", "C"): (1, 100.0), (1, "LATER", "NEXT"): (1, 100.0),
        (1, "NEXT", "B"): (1, 100.0),
        (2, "A", "A"): (2, 100.0), (2, "B", "B"): (2, 67.0), (2, "B", "C"): (1, 33.0),
        (2, "C", "C"): (1, 100.0), (2, "LATER", None): (1, 100.0), (2, "NEXT", "A"): (1, 100.0),
    }


def test_flow_is_conserved(snapshots):
    links = _links(snapshots).collect()
    inflow, outflow = {}, {}
    for r in links:
        outflow[(r.stage_idx, r.source_state)] = outflow.get((r.stage_idx, r.source_state), 0) + r.value
        inflow[(r.stage_idx + 1, r.target_state)] = inflow.get((r.stage_idx + 1, r.target_state), 0) + r.value
    for (stage, state), v in inflow.items():
        if stage < 3:
            assert outflow[(stage, state)] == v
    totals = {}
    for r in links:
        totals[r.stage_idx] = totals.get(r.stage_idx, 0) + r.value
    assert set(totals.values()) == {8}


def test_hidden_link_keeps_other_shares(spark, snapshots):
    links = _links(snapshots)
    hidden = spark.createDataFrame([(0, "A", "B")], "stage_idx int, source_state string, target_state string")
    kept = T.hide_links(links, hidden).collect()
    assert len(kept) == 17
    assert [r.link_pct for r in kept if (r.stage_idx, r.source_state, r.target_state) == (0, "A", "A")] == [80.0]
