"""Edge cases of the expressions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.functions.expressions import half_even_share, node_key, scale_units, split_node_key
from cohortflow.operators import transitions as T
from cohortflow.operators.dates import date_chunks, halving_chunk_days
from cohortflow.operators.recode import recode_columns, replace_values
from cohortflow.sources.jdbc import jdbc_options


def test_half_even_link_shares(spark):
    links = spark.createDataFrame([(0, "A", "B", 1), (0, "A", "C", 7)],
                                  "stage_idx int, source_state string, target_state string, value long")
    got = sorted(r.link_pct for r in T.with_link_shares(links).collect())
    assert got == [12.0, 88.0]


def test_exact_ties_round_to_even(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000), (67, 40000), (3, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_even_share("n", "d", 2)).collect()]
    # 12.5 exactly, 1.005 is a tie that goes down to 1.0, 0.1675 a tie that goes up.
    assert got == [12.5, 1.0, 0.17, None]


def test_zero_weights_give_null_shares(spark):
    links = spark.createDataFrame([(0, "A", "B", 0)], "stage_idx int, source_state string, target_state string, value long")
    r = T.with_link_shares(links).first()
    assert r.source_pct is None and r.target_pct is None and r.link_pct is None


def test_scale_units(spark):
    df = spark.createDataFrame([(9_707_918,), (999,), (-1_500,), (1000,)], "v long")
    assert [r[0] for r in df.select(scale_units("v", 1000)).collect()] == ["9,707K", "0K", "-2K", "1K"]
    with pytest.raises(ValueError):
        scale_units("v", 500)


def _chunks(spark, start, end, days):
    df = spark.createDataFrame([(dt.date.fromisoformat(start), dt.date.fromisoformat(end))], "a date, b date")
    size = days if isinstance(days, int) else halving_chunk_days("a", "b")
    return [(r.chunk_start.isoformat()[5:], r.chunk_end.isoformat()[5:])
            for r in date_chunks(df, "a", "b", size).orderBy("chunk_idx").collect()]


def test_date_chunks(spark):
    assert _chunks(spark, "2024-02-25", "2024-03-05", 4) == [
        ("02-25", "02-28"), ("02-29", "03-03"), ("03-04", "03-05")]
    assert _chunks(spark, "2024-03-05", "2024-02-25", 4) == []
    assert _chunks(spark, "2024-01-01", "2024-01-05", None) == [
        ("01-01", "01-02"), ("01-03", "01-04"), ("01-05", "01-05")]
    assert _chunks(spark, "2024-01-01", "2024-01-01", None) == [("01-01", "01-01")]
    with pytest.raises(ValueError):
        _chunks(spark, "2024-01-01", "2024-01-05", 0)


def test_replace_values_is_whole_cell(spark):
    df = spark.createDataFrame([("a b",), ("a b c",), (None,), ("a b",)], "s string")
    got = [r.s for r in replace_values(df, {"a b": "a"}).collect()]
    assert got == ["a", "a b c", None, "a"]


def test_recode_uses_active_rules_only(spark):
    rules = spark.createDataFrame([(1, "x", "X", True), (2, "y", "Y", False)],
                                  "rule_id int, raw_value string, canonical_value string, active boolean")
    df = spark.createDataFrame([("x",), ("y",), ("x ",), (None,)], "s string")
    assert [r.s for r in recode_columns(df, ["s"], rules).collect()] == ["X", "y", "x ", None]


def test_node_keys_keep_underscores_out_of_identity(spark):
    df = spark.createDataFrame([("at_risk",), (None,)], "s string")
    keys = [r[0] for r in df.select(node_key("JUN", "s")).collect()]
    assert keys == ["JUN_at_risk", "JUN_(none)"]
    assert [r[0] for r in df.select(split_node_key(node_key("JUN", "s"))).collect()] == ["risk", "(none)"]


def test_unknown_aggregate_is_rejected():
    with pytest.raises(ValueError):
        T.resolve_aggregate("mode")


@pytest.mark.parametrize("kwargs", [
    dict(column="id"), dict(column="id", lower_bound=1, upper_bound=10),
    dict(lower_bound=1, upper_bound=10, num_partitions=4), dict(column="id", lower_bound=5, upper_bound=5, num_partitions=2),
])
def test_incomplete_jdbc_partitioning_is_rejected(kwargs):
    with pytest.raises(ValueError):
        jdbc_options("jdbc:none", "SELECT 1", **kwargs)


def test_jdbc_options_pass_settings_through():
    opts = jdbc_options("jdbc:none", "SELECT 1", column="id", lower_bound=1, upper_bound=10,
                        num_partitions=4, fetch_size=500, properties={"user": "reader"})
    assert opts["dbtable"] == "(SELECT 1) q"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "id", "1", "10", "4")
    assert opts["fetchsize"] == "500" and opts["user"] == "reader"


def test_prefix_rollup_is_consistent(spark, sf001):
    from cohortflow.plans.flow import path_prefix_rollup
    rows = path_prefix_rollup(spark, sf001).collect()
    by_depth = {}
    for r in rows:
        by_depth[r.depth] = by_depth.get(r.depth, 0) + r.weight
    assert len(set(by_depth.values())) == 1 and sorted(by_depth) == [1, 2, 3, 4, 5, 6]
    weights = {(r.depth, tuple(r[1:1 + r.depth])): r.weight for r in rows}
    for (depth, prefix), w in weights.items():
        if depth < 6:
            assert w == sum(v for (d2, p2), v in weights.items() if d2 == depth + 1 and p2[:depth] == prefix)


def test_latest_rows_keeps_keys_with_null_order(spark):
    from cohortflow.operators.latest import latest_rows
    rows = [(1, None, "a"), (1, None, "b"), (2, 5, "x"), (2, 7, "y"), (2, 7, "z")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = sorted(tuple(r) for r in latest_rows(df, ["k"], ["t", "v"], ["k", "t", "v"]).collect())
    assert got == [(1, None, "b"), (2, 7, "z")]


def test_job_registry_covers_plans():
    from cohortflow.jobs import JOBS
    assert len(JOBS) >= 60 and all(callable(f) for f in JOBS.values())


def test_command_line_runner_saves_a_table(spark, sf001):
    from cohortflow.__main__ import main
    main(["pair_transitions", sf001, "--save", "cli_pair_transitions"])
    from cohortflow.plans.flow import pair_transitions
    assert spark.table("cli_pair_transitions").count() == pair_transitions(spark, sf001).count()
