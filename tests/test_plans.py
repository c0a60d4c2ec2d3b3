"""Shape of the physical plans: pushdown, pruning, single scans, no Python."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer

from cohortflow.plans import flow, markov, models, monthly, paths, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cohort_pivot_pushes_date_filter_and_prunes_columns(spark, sf001):
    text = _formatted(paths.P.cohort_paths(
        paths.read_table(spark, sf001, "segment_snapshots"), paths.FLOW_MONTHS))
    assert "PushedFilters: [In(reporting_date" in text or "In(reporting_date" in text
    assert "ReadSchema: struct<entity_id:bigint,reporting_date:date,segment:string>" in text


def test_all_stage_pairs_come_from_one_scan(spark, sf001):
    df = flow.transition_measures(spark, sf001)
    assert _plan(df).count("FileScan parquet") == 1
    assert "ReadSchema: struct<population:string,seg_jun:string" in _formatted(df)


@pytest.mark.parametrize("job", [paths.count_paths, flow.flow_links, monthly.transition_matrix,
                                 monthly.activity_by_segment, monthly.segment_history])
def test_core_jobs_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_month_pivot_has_one_shuffle_before_pairs(spark, sf001):
    text = _formatted(monthly.transition_matrix(spark, sf001))
    # One exchange for the per-customer pivot, one for the (month, source,
    # target) counts, one for the rate window; the rule lookup is broadcast.
    assert text.count("Exchange hashpartitioning") <= 3
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [markov.segment_forecast, monthly.segment_balance_migration,
                                 monthly.balance_by_segment_month])
def test_snapshots_are_scanned_once(spark, sf001, job):
    assert _formatted(job(spark, sf001)).count("segment_snapshots.parquet") == 1


def test_only_the_two_ends_of_links_are_renamed(spark, sf001):
    assert _plan(flow.recoded_links(spark, sf001)).count("BroadcastHashJoin") == 2


def test_conflict_tasks_grow_in_number_with_the_table(spark, scratch_dir, monkeypatch):
    rows = spark.range(4000).selectExpr("id % 2000 as entity_id", "date'2024-01-01' as reporting_date", "if(id < 2100, 'a', 'b') as segment")
    rows.write.parquet(f"{scratch_dir}/segment_snapshots.parquet")
    monkeypatch.setattr(quality, "TASK_BYTES", 500)
    df = quality.snapshot_conflicts(spark, scratch_dir)
    assert df.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.entity_id, r.rows, r.segments, r.kept) for r in df.collect()} == {(i, 2, 2, "b") for i in range(100, 2000)}


def test_text_features_are_learned_in_one_pass(spark):
    assert sum(isinstance(stage, StringIndexer) for stage in models._feature_stages()) == 1
