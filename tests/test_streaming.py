"""Streaming jobs on small arriving files, against batch answers."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cohortflow.sources import catalog as C
from cohortflow.sources.catalog import save_table
from cohortflow.sources.tables import SCHEMAS
from cohortflow.streaming import activity, snapshots
from cohortflow.streaming.common import fold_log, mark_folded

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def _event(eid, ent, minutes, etype="APP_LOGIN", amount=None, day_shift=0):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (eid, ent, ts, ts.strftime("%Y%m%d"), etype, "APP", amount, None,
            ts + dt.timedelta(days=day_shift, minutes=1))


def _deliver(spark, folder, batches, table="activity_log"):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        tmp = f"{folder}-in-{i}"
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.rename(f"{tmp}/{f}", f"{folder}/part-{i:03d}.parquet")


def test_daily_counts_and_sessions_survive_restart(spark, scratch_dir):
    # Made-up events: a redelivery in a later file, a late event and a NULL time.
    first = [_event(1, 10, 0), _event(2, 10, 10, "PAYMENT", 5.0), _event(3, 11, 0), _event(4, 10, 45)]
    second = [_event(2, 10, 10, "PAYMENT", 5.0), _event(5, 10, 29 + 45), _event(6, 12, -60 * 24 * 5)]
    null_time = list(_event(7, 13, 0))
    null_time[2] = None
    null_time[3] = None
    second.append(tuple(null_time))
    src, log, ck = f"{scratch_dir}/src", f"{scratch_dir}/log", f"{scratch_dir}/ck"
    slog, sck = f"{scratch_dir}/slog", f"{scratch_dir}/sck"
    _deliver(spark, src, [first])
    activity.daily_counts(spark, src, log, ck, files_per_batch=1)
    activity.sessions(spark, src, slog, sck, files_per_batch=1)
    _deliver(spark, src + "2", [second])
    for f in os.listdir(src + "2"):
        os.rename(f"{src}2/{f}", f"{src}/late-{f}")
    counts = {(r.day, r.event_type): (r.events, r.customers, r.amount_total)
              for r in activity.daily_counts(spark, src, log, ck, files_per_batch=1).collect()}
    assert counts == {(dt.date(2024, 3, 1), "APP_LOGIN"): (4, 2, None),
                      (dt.date(2024, 3, 1), "PAYMENT"): (1, 1, 5.0),
                      (dt.date(2024, 2, 25), "APP_LOGIN"): (1, 1, None)}
    sess = sorted((r.entity_id, r.session_start, r.events)
                  for r in activity.sessions(spark, src, slog, sck, files_per_batch=1).collect())
    # Entity 10: events at 0, 10, 45 and 74 minutes: gaps of 10, 35 and 29 minutes.
    assert sess == [(10, T0, 2), (10, T0 + dt.timedelta(minutes=45), 2), (11, T0, 1),
                    (12, T0 - dt.timedelta(days=5), 1)]


def test_transition_counts_correct_restatements(spark, scratch_dir):
    rules = spark.createDataFrame([(1, "A long", "A", True)], SCHEMAS["recode_rules"])
    ts = dt.datetime(2024, 12, 1)

    def row(e, month, seg):
        return (e, dt.date(2024, month, 1), seg, None, "B1", None, ts, "f.csv")
    first = [row(1, 1, "A"), row(1, 2, "B"), row(2, 1, "A long"), row(2, 2, "A")]
    second = [row(1, 2, "C"), row(3, 5, "A")]  # a restatement with a greater segment, and a lone row
    src = f"{scratch_dir}/snap"
    _deliver(spark, src, [first, second], table="segment_snapshots")
    got = {(r.month, r.source_state, r.target_state): r.customers
           for r in snapshots.transition_counts(spark, src, rules, f"{scratch_dir}/log", f"{scratch_dir}/ck",
                                                files_per_batch=1).collect()}
    assert got == {(dt.date(2024, 1, 1), "A", "C"): 1, (dt.date(2024, 1, 1), "A", "A"): 1}


def test_ingest_quarantines_and_keeps_latest(spark, scratch_dir):
    rules = spark.createDataFrame([(1, "A long", "A", True)], SCHEMAS["recode_rules"])
    catalog = spark.createDataFrame([("A", 0, None, False, "a"), ("GAP", 9, None, True, "gap")],
                                    SCHEMAS["segment_catalog"])

    def row(e, d, seg, loaded):
        return (e, d, seg, None, "B1", 1.0, dt.datetime(2024, 12, loaded), "f.csv")
    rows = [row(1, dt.date(2024, 1, 1), "A long", 2), row(1, dt.date(2024, 1, 1), "A", 3),
            row(2, dt.date(2024, 1, 15), "A", 2), row(3, dt.date(2024, 1, 1), "GAP", 2),
            row(4, dt.date(2024, 1, 1), None, 2)]
    src = f"{scratch_dir}/snap"
    _deliver(spark, src, [rows[:2], rows[2:]], table="segment_snapshots")
    curated = snapshots.ingest(spark, src, rules, catalog, f"{scratch_dir}/log", f"{scratch_dir}/q",
                               f"{scratch_dir}/ck", table="ingest_probe", quarantine_table="ingest_quarantine",
                               files_per_batch=1).collect()
    assert [(r.entity_id, r.segment, r.loaded_at.day) for r in curated] == [(1, "A", 3)]
    reasons = sorted(r.reason for r in spark.table("ingest_quarantine").collect())
    assert reasons == ["reporting_date not a 2024 month start", "segment missing", "segment not a catalog state"]
    assert spark.table("ingest_quarantine").where(F.col("entity_id") == 1).count() == 0


def test_late_event_moves_session_to_previous_day(spark, scratch_dir):
    # Made-up events: a session starting just after midnight, then a late
    # event 15 minutes before it that pulls the session into the prior day.
    midnight = dt.datetime(2024, 3, 2)

    def ev(eid, ts, shift_days=0):
        return (eid, 20, ts, ts.strftime("%Y%m%d"), "APP_LOGIN", "APP", None, None,
                ts + dt.timedelta(days=shift_days, minutes=1))
    first = [ev(1, midnight + dt.timedelta(minutes=10))]
    second = [ev(2, midnight - dt.timedelta(minutes=5), shift_days=1)]
    src, log, ck = f"{scratch_dir}/src", f"{scratch_dir}/log", f"{scratch_dir}/ck"
    _deliver(spark, src, [first])
    activity.sessions(spark, src, log, ck, table="midnight_sessions", files_per_batch=1)
    _deliver(spark, src + "2", [second])
    for f in os.listdir(src + "2"):
        os.rename(f"{src}2/{f}", f"{src}/late-{f}")
    got = [tuple(r) for r in activity.sessions(spark, src, log, ck, table="midnight_sessions",
                                               files_per_batch=1).collect()]
    assert got == [(20, midnight - dt.timedelta(minutes=5), midnight + dt.timedelta(minutes=10), 2)]


def _sessions(events):
    """Sessions of (entity, time) pairs, one event at a time."""
    found = []
    for entity, at in sorted(events):
        if found and found[-1][0] == entity and at < found[-1][2] + dt.timedelta(minutes=30):
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([entity, at, at, 1])
    return sorted(map(tuple, found))


def test_sessions_match_single_events_with_one_dominant_customer(spark, scratch_dir):
    # Made-up events over four days; customer 1 has most of them and sessions across midnight.
    draw = random.Random(3)
    events = [_event(i, 1 if i % 4 else draw.randrange(2, 6), draw.randrange(4 * 24 * 60)) for i in range(900)]
    draw.shuffle(events)
    src, log, ck = (f"{scratch_dir}/{name}" for name in ("src", "log", "ck"))
    for n, end in enumerate((500, 890, 900)):
        _deliver(spark, f"{src}-{n}", [events[(0, 500, 890)[n]:end]])
        os.makedirs(src, exist_ok=True)
        os.rename(f"{src}-{n}/part-000.parquet", f"{src}/part-{n}.parquet")
        rows = activity.sessions(spark, src, log, ck, table="dominant_sessions").collect()
        assert sorted(map(tuple, rows)) == _sessions([(e[1], e[2]) for e in events[:end]])


def _log_states(spark, log, batch, rows):
    states = [(e, dt.date(2024, month, 1), seg) for e, month, seg in rows]
    spark.createDataFrame(states, snapshots._STATE_SCHEMA).write.parquet(f"{log}/batch_id={batch}")


def _counted(spark, log, table):
    return sorted((r.month.month, r.source_state, r.target_state, r.customers)
                  for r in snapshots.count_logged(spark, log, table).collect())


def test_transitions_are_counted_once(spark, scratch_dir):
    log = f"{scratch_dir}/states"
    _log_states(spark, log, 0, [(1, 1, "A"), (1, 2, "B"), (2, 1, "A"), (2, 2, "B"), (3, 1, "A"), (3, 2, "A"), (3, 9, "A")])
    expected = [(1, "A", "A", 1), (1, "A", "B", 2)]
    assert _counted(spark, log, "state_probe") == expected
    assert _counted(spark, log, "state_probe") == expected
    # A run that stopped after folding batch 1 and before counting it, after
    # which batch 2 arrived: both are counted once.
    _log_states(spark, log, 1, [(1, 2, "C"), (3, 8, "B")])
    fold_log(spark, log, snapshots._STATE_SCHEMA, "state_probe_states", ["entity_id", "reporting_date"],
             "reporting_date", ["state_probe"], order=["segment"])
    _log_states(spark, log, 2, [(1, 2, "A"), (2, 3, "A"), (4, 11, "A"), (4, 12, "B")])
    assert _counted(spark, log, "state_probe") == [(1, "A", "A", 1), (1, "A", "B", 1), (1, "A", "C", 1), (2, "B", "A", 1),
                                                   (8, "B", "A", 1), (11, "A", "B", 1)]


def _plans(monkeypatch, module, name):
    """The plans of the rows that later calls of a table function write."""
    found, write = [], getattr(module, name)

    def written(df, *args, **kwargs):
        found.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args, **kwargs)
    monkeypatch.setattr(module, name, written)
    return found


def test_new_batches_are_read_once_to_merge_them(spark, scratch_dir, monkeypatch):
    log, keys = f"{scratch_dir}/log", ["entity_id", "reporting_date"]

    def fold():
        return fold_log(spark, log, snapshots._STATE_SCHEMA, "merged_once", keys, "reporting_date", order=["segment"])
    _log_states(spark, log, 0, [(1, 1, "A"), (1, 2, "B"), (2, 3, "A")])
    mark_folded(spark, "merged_once", log, fold()[2])
    _log_states(spark, log, 3, [(1, 2, "C"), (2, 2, "A"), (2, 2, "A"), (3, 4, "B")])
    plans = _plans(monkeypatch, C, "replace_partitions")
    merged, touched, last = fold()
    assert plans[0].count(scratch_dir + "/log") == 1
    assert "PartitionFilters: [reporting_date" in plans[0] and "dynamicpruning" not in plans[0]
    assert last == 3 and sorted(r[0].month for r in touched.collect()) == [2, 4]
    assert sorted((r.entity_id, r.reporting_date.month, r.segment) for r in merged.collect()) == [
        (1, 1, "A"), (1, 2, "C"), (2, 2, "A"), (2, 3, "A"), (3, 4, "B")]


def test_recounting_reads_near_months_and_no_log(spark, scratch_dir, monkeypatch):
    log = f"{scratch_dir}/log"
    _log_states(spark, log, 0, [(e, month, "A") for e in (1, 2) for month in range(1, 13)])
    _counted(spark, log, "near_probe")
    _log_states(spark, log, 1, [(1, 6, "B"), (2, 6, "A"), (3, 6, "C")])
    plans = _plans(monkeypatch, snapshots, "update_partitions")
    expected = [(m, "A", "A", 2) for m in range(1, 12) if m not in (5, 6)]
    expected += [(5, "A", "A", 1), (5, "A", "B", 1), (6, "A", "A", 1), (6, "B", "A", 1)]
    assert _counted(spark, log, "near_probe") == sorted(expected)
    assert log not in plans[0] and "InMemoryFileIndex(3 paths)" in plans[0]


def test_daily_and_monthly_sums_read_touched_days_only(spark, scratch_dir, monkeypatch):
    # Made-up payments: one on the last day of February and on three days in March, then another on 2 March.
    days = [-1, 0, 1, 2]
    _deliver(spark, f"{scratch_dir}/src", [[_event(i, 10, 24 * 60 * d, "PAYMENT", 1.0) for i, d in enumerate(days)]])
    _deliver(spark, f"{scratch_dir}/late", [[_event(9, 10, 24 * 60 + 5, "PAYMENT", 2.0)]])
    plans = _plans(monkeypatch, activity, "update_partitions")
    jobs = {"pruned_days": activity.daily_counts, "pruned_months": activity.payment_totals}

    def totals(name):
        rows = jobs[name](spark, f"{scratch_dir}/src", f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-ck", table=name)
        return sorted(r[-1] for r in rows.collect())
    assert [totals(name) for name in jobs] == [[1.0, 1.0, 1.0, 1.0], [1.0, 3.0]]
    os.rename(f"{scratch_dir}/late/part-000.parquet", f"{scratch_dir}/src/late.parquet")
    assert [totals(name) for name in jobs] == [[1.0, 1.0, 1.0, 3.0], [1.0, 5.0]]
    assert "InMemoryFileIndex(1 paths)" in plans[2] and "InMemoryFileIndex(3 paths)" in plans[3]


def test_streams_into_the_same_table_stay_apart(spark, scratch_dir):
    for n, events in enumerate(([_event(i, 10, i) for i in range(7)], [_event(i, 11, i) for i in range(2)])):
        folder = f"{scratch_dir}/{n}"
        _deliver(spark, f"{folder}/src", [events])
        rows = activity.daily_counts(spark, f"{folder}/src", f"{folder}/log", f"{folder}/ck", table="shared_counts").collect()
        assert [r.events for r in rows] == [len(events)]
        _log_states(spark, f"{folder}/states", 0, [(e, month, "A") for e in range(n + 1) for month in (1, 2)])
        assert _counted(spark, f"{folder}/states", "shared_states") == [(1, "A", "A", n + 1)]


def test_days_follow_the_session_time_zone(spark, scratch_dir):
    # Made-up events: early on 2 March and late on 1 March.
    events = [_event(1, 10, 18 * 60), _event(2, 10, 14 * 60), _event(3, 10, 19 * 60)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for n, zone in enumerate(("UTC", "Asia/Ho_Chi_Minh", "America/Lima")):
            spark.conf.set("spark.sql.session.timeZone", zone)
            folder = f"{scratch_dir}/{n}"
            _deliver(spark, f"{folder}/src", [events])
            rows = activity.daily_counts(spark, f"{folder}/src", f"{folder}/log", f"{folder}/ck", table="zoned_counts")
            assert sorted((r.day.day, r.events, r.customers) for r in rows.collect()) == [(1, 1, 1), (2, 2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_streams_leave_other_tables_alone(spark, scratch_dir):
    save_table(spark.range(5), "kept_table")
    _deliver(spark, f"{scratch_dir}/src", [[_event(1, 10, 0)]])
    with pytest.raises(ValueError, match="kept_table"):
        activity.payment_totals(spark, f"{scratch_dir}/src", f"{scratch_dir}/log", f"{scratch_dir}/ck", table="kept_table")
    assert spark.table("kept_table").count() == 5


def test_streams_without_results_give_empty_tables(spark, scratch_dir):
    rules = spark.createDataFrame([], SCHEMAS["recode_rules"])
    catalog = spark.createDataFrame([("A", 0, None, False, "a")], SCHEMAS["segment_catalog"])
    bad = (1, dt.date(2024, 1, 15), "A", None, "B1", 1.0, dt.datetime(2024, 12, 1), "f.csv")
    _deliver(spark, f"{scratch_dir}/events", [[_event(1, 10, 0)]])
    _deliver(spark, f"{scratch_dir}/snap", [[bad]], table="segment_snapshots")
    for _ in range(2):
        assert activity.payment_totals(spark, f"{scratch_dir}/events", f"{scratch_dir}/log", f"{scratch_dir}/ck",
                                       table="no_payments").count() == 0
        assert snapshots.ingest(spark, f"{scratch_dir}/snap", rules, catalog, f"{scratch_dir}/slog", f"{scratch_dir}/q",
                                f"{scratch_dir}/sck", table="no_snapshots", quarantine_table="only_bad").count() == 0
        assert spark.table("only_bad").count() == 1
        assert snapshots.transition_counts(spark, f"{scratch_dir}/snap", rules, f"{scratch_dir}/tlog", f"{scratch_dir}/tck",
                                           table="no_transitions").count() == 0
