"""Table maintenance: range deletes, reloads, refreshes and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import tables as J
from cohortflow.sources import catalog as C
from cohortflow.sources.catalog import save_table
from cohortflow.sources.csv import read_csv, write_csv

ROWS = [
    (1, dt.date(2024, 2, 28), "a"),   # before the range
    (2, dt.date(2024, 3, 1), "b"),    # at the start: removed
    (3, dt.date(2024, 4, 15), "c"),   # inside: removed
    (4, dt.date(2024, 6, 1), "d"),    # at the end: kept
    (5, None, "e"),                   # unknown date: kept
    (4, dt.date(2024, 6, 1), "d"),    # a repeated row keeps its multiplicity
]


def _table(spark, name, partitioned):
    df = spark.createDataFrame(ROWS, "id long, d date, v string")
    save_table(df, name, partition_by=["d"] if partitioned else None)


@pytest.mark.parametrize("partitioned", [False, True])
def test_delete_range_keeps_outside_and_nulls(spark, partitioned):
    name = f"range_delete_{int(partitioned)}"
    _table(spark, name, partitioned)
    once = sorted(map(tuple, J.delete_date_range(spark, name, "d", "2024-03-01", "2024-06-01")
                      .select("id", "d", "v").collect()), key=str)
    twice = sorted(map(tuple, J.delete_date_range(spark, name, "d", "2024-03-01", "2024-06-01")
                       .select("id", "d", "v").collect()), key=str)
    expected = sorted([r for r in ROWS if r[0] in (1, 4, 5)], key=str)
    assert once == expected and twice == expected
    if partitioned:
        parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        assert not any("2024-03-01" in p or "2024-04-15" in p for p in parts)


def test_delete_compact_text_days(spark):
    rows = [(1, "20240229"), (2, "20240301"), (3, "20240331"), (4, "2024-03-15"), (5, None), (6, "20240401")]
    save_table(spark.createDataFrame(rows, "id long, day string"), "compact_delete")
    got = sorted(r.id for r in J.delete_date_range(spark, "compact_delete", "day", "20240301", "20240401").collect())
    assert got == [1, 4, 5, 6]


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, spark, start):
    """Make the next statement that begins with ``start`` stop the job instead of running."""
    run = type(spark).sql

    def sql(self, query, *args, **kwargs):
        if query.startswith(start):
            raise Stopped(query)
        return run(self, query, *args, **kwargs)
    monkeypatch.setattr(type(spark), "sql", sql)


def test_stopped_delete_then_another_one_then_the_first_again(spark, monkeypatch):
    _table(spark, "stopped_delete", False)
    with monkeypatch.context() as patch:
        _stop_at(patch, spark, "ALTER TABLE stopped_delete SET LOCATION")
        with pytest.raises(Stopped):
            J.delete_date_range(spark, "stopped_delete", "d", "2024-03-01", "2024-04-01")
    assert sorted(r.id for r in spark.table("stopped_delete").collect()) == [1, 2, 3, 4, 4, 5]
    spark.createDataFrame([(9, dt.date(2024, 7, 1), "new")], "id long, d date, v string").write.insertInto("stopped_delete")
    other = J.delete_date_range(spark, "stopped_delete", "d", "2024-04-01", "2024-05-01")
    assert sorted(r.id for r in other.collect()) == [1, 2, 4, 4, 5, 9]
    again = J.delete_date_range(spark, "stopped_delete", "d", "2024-03-01", "2024-04-01")
    assert sorted(r.id for r in again.collect()) == [1, 4, 4, 5, 9]


def test_stopped_write_leaves_the_table(spark, monkeypatch):
    _table(spark, "half_delete", False)
    before = C.version_of(spark, "half_delete")
    bad = spark.table("half_delete").withColumn("id", F.when(F.col("id") == 4, F.raise_error("stopped")).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        save_table(bad, "half_delete")
    assert C.version_of(spark, "half_delete") == before
    assert spark.table("half_delete").count() == len(ROWS)


def test_delete_in_a_table_with_other_partitions(spark, monkeypatch):
    # Made-up partition values: a quote, a slash, an equals sign and none at all.
    rows = [(i, day, part) for i, part in enumerate(["a'b", "c/d=e", None, "gone", "untouched"]) for day in ("20240301", "20240501")]
    rows = [r for r in rows if r[1:] not in (("20240501", "gone"), ("20240301", "untouched"))]
    save_table(spark.createDataFrame(rows, "id long, day string, part string"), "other_parts", partition_by=["part"])
    with monkeypatch.context() as patch:
        _stop_at(patch, spark, "ALTER TABLE other_parts DROP")
        with pytest.raises(Stopped):
            J.delete_date_range(spark, "other_parts", "day", "20240301", "20240401")
    for _ in range(2):
        got = J.delete_date_range(spark, "other_parts", "day", "20240301", "20240401")
        assert sorted((r.id, r.day) for r in got.collect()) == [(i, "20240501") for i in (0, 1, 2, 4)]
    assert len(spark.sql("SHOW PARTITIONS other_parts").collect()) == 4


def test_replaced_table_may_get_other_columns(spark):
    save_table(spark.range(3), "new_columns")
    assert save_table(spark.table("new_columns").selectExpr("id", "id * 2 as twice"), "new_columns").columns == ["id", "twice"]
    assert save_table(spark.table("new_columns").where("id > 0"), "new_columns").count() == 2


def test_reload_collapses_repeats_and_is_rerunnable(spark):
    _table(spark, "reload_target", True)
    source = spark.createDataFrame([(7, dt.date(2024, 3, 2), "x"), (7, dt.date(2024, 3, 2), "x"),
                                    (8, dt.date(2024, 3, 2), "y"), (9, dt.date(2024, 7, 1), "z")],
                                   "id long, d date, v string")
    first = J.reload_date_range(spark, "reload_target", source, "d", "2024-03-01", "2024-06-01")
    first = sorted(map(tuple, first.select("id", "d", "v").collect()), key=str)
    second = J.reload_date_range(spark, "reload_target", source, "d", "2024-03-01", "2024-06-01")
    assert sorted(map(tuple, second.select("id", "d", "v").collect()), key=str) == first
    ids = sorted(r[0] for r in first)
    assert ids == [1, 4, 4, 5, 7, 8]


def test_reload_moves_no_kept_rows_between_tasks(spark, monkeypatch):
    _table(spark, "unmoved_target", True)
    source = spark.createDataFrame([(7, dt.date(2024, 3, 2), "x")], "id long, d date, v string")
    plans = []
    monkeypatch.setattr(J, "replace_partitions", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    # Tables of any size are planned as large ones.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        J.reload_date_range(spark, "unmoved_target", source, "d", "2024-03-01", "2024-06-01")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_reload_reads_only_partitions_that_it_writes(spark, monkeypatch):
    plans, write = [], J.replace_partitions

    def written(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *rest)
    monkeypatch.setattr(J, "replace_partitions", written)
    _table(spark, "read_by_day", True)
    days = [(7, dt.date(2024, 3, 2), "x"), (7, dt.date(2024, 3, 2), "x"), (8, dt.date(2024, 4, 15), None)]
    source = spark.createDataFrame(days, "id long, d date, v string")
    got = J.reload_date_range(spark, "read_by_day", source, "d", "2024-03-01", "2024-06-01")
    assert sorted(r.id for r in got.collect()) == [1, 4, 4, 5, 7, 8]
    assert "InMemoryFileIndex(0 paths)" in plans[0]
    # Partitions "b" and "c" lose rows, "x" and the one without a value get some; "a", "d" and "e" aren't read.
    save_table(spark.createDataFrame([*ROWS, (6, None, None), (10, dt.date(2024, 7, 1), "b")], "id long, d date, v string"),
               "read_by_text", partition_by=["v"])
    got = J.reload_date_range(spark, "read_by_text", source, "d", "2024-03-01", "2024-06-01")
    assert sorted((r.id, r.v or "") for r in got.collect()) == [
        (1, "a"), (4, "d"), (4, "d"), (5, "e"), (6, ""), (7, "x"), (8, ""), (10, "b")]
    assert "InMemoryFileIndex(3 paths)" in plans[1]
    assert len(spark.sql("SHOW PARTITIONS read_by_text").collect()) == 6


def test_csv_round_trip_keeps_spaces_and_nulls(spark, scratch_dir):
    # Made-up rows: padded, empty and missing text cells.
    df = spark.createDataFrame([(1, " a ", None), (2, "", "1-Active Customer"), (3, "b", "1-Active Customer ")],
                               "id long, s string, t string")
    write_csv(df, f"{scratch_dir}/out")
    back = read_csv(spark, f"{scratch_dir}/out", "id long, s string, t string").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, " a ", None), (2, "", "1-Active Customer"), (3, "b", "1-Active Customer ")]


def test_refresh_sees_added_files(spark, scratch_dir):
    folder = f"{scratch_dir}/files"
    spark.range(5).write.parquet(folder)
    spark.sql("DROP TABLE IF EXISTS refresh_probe")
    spark.sql(f"CREATE TABLE refresh_probe USING parquet LOCATION '{folder}'")
    assert spark.table("refresh_probe").count() == 5
    spark.range(5, 8).write.mode("append").parquet(folder)
    assert J.refresh_snapshot_table(spark, "refresh_probe").count() == 8
    assert os.path.isdir(folder)


def _deliver(spark, events):
    """Made-up events ``(id, time, delivered day)`` as an activity delivery."""
    return spark.createDataFrame(events, "event_id long, event_ts string, event_day string").selectExpr(
        "event_id", "cast(event_ts as timestamp_ntz) as event_ts", "event_day", "concat('note ', event_id) as note")


EVENTS = [(1, "2024-03-01 10:00:00", "20240301"), (1, "2024-03-01 10:00:00", "20240301"), (2, "2024-03-01 23:59:59", "2024-03-01"),
          (3, "2024-03-02 00:00:00", None), (4, None, "2024-03-02"), (5, None, None), (6, "2024-03-09 08:00:00", "20240309")]
DAYS = {1: "20240301", 2: "20240301", 3: "20240302", 4: "20240302", 5: None, 6: "20240309"}


def _days(df):
    rows = df.collect()
    assert len({r.event_id for r in rows}) == len(rows) and all(r.note == f"note {r.event_id}" for r in rows)
    return {r.event_id: r.event_day for r in rows}


def test_activity_deliveries_add_up_to_one_load(spark):
    assert _days(J.load_activity(_deliver(spark, EVENTS), "events_at_once")) == DAYS
    for part in (EVENTS[:3], EVENTS[5:], EVENTS[1:5], EVENTS[:0], EVENTS):
        got = J.load_activity(_deliver(spark, part), "events_in_parts")
    assert _days(got) == DAYS and got.columns == ["event_id", "event_ts", "event_day", "note"]
    plan = got.where("event_day = '20240301'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan


def test_untouched_days_keep_their_files(spark):
    J.load_activity(_deliver(spark, EVENTS), "kept_days")
    files = {r.event_id: r.f for r in spark.table("kept_days").select("event_id", F.input_file_name().alias("f")).collect()}
    J.load_activity(_deliver(spark, [(7, "2024-03-02 09:00:00", None)]), "kept_days")
    after = {r.event_id: r.f for r in spark.table("kept_days").select("event_id", F.input_file_name().alias("f")).collect()}
    assert {i for i in files if files[i] == after[i]} == {1, 2, 5, 6} and set(after) == {*files, 7}


@pytest.mark.parametrize("statement", ["ALTER TABLE stopped_load", "CREATE OR REPLACE VIEW stopped_load"])
def test_stopped_load_changes_nothing(spark, monkeypatch, statement):
    spark.sql("DROP VIEW IF EXISTS stopped_load")
    J.load_activity(_deliver(spark, EVENTS[:4]), "stopped_load")
    with monkeypatch.context() as patch:
        _stop_at(patch, spark, statement)
        with pytest.raises(Stopped):
            J.load_activity(_deliver(spark, EVENTS[4:]), "stopped_load")
    assert _days(spark.table("stopped_load")) == {i: DAYS[i] for i in (1, 2, 3)}
    assert _days(J.load_activity(_deliver(spark, EVENTS[4:]), "stopped_load")) == DAYS
