"""Recoded month states and what derives from them.

A customer's month state is taken from its rows dated exactly a month's
first day with a non-NULL segment: each segment is recoded with the active
whole-value rename rules, and the greatest result (code-point order) wins. A
customer with a month state is present that month.

Everything here starts from one per-customer row holding all month states
(``entity_id, s0..s{n-1}``), built by a single aggregation whose partial
phase runs before the shuffle. Month-to-month questions then become row-wise
array work on that wide row plus one small final aggregation, instead of
self-joins of the long table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.paths import pivot_states, stage_names
from cohortflow.operators.recode import recode_columns


def month_state_wide(snapshots: DataFrame, rules: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """``entity_id, s0..s{n-1}``: recoded month states of customers present in
    at least one of ``months``."""
    rows = (snapshots.select("entity_id", "reporting_date", "segment")
            .where(F.col("reporting_date").isin(list(months)) & F.col("segment").isNotNull()))
    rows = recode_columns(rows, ["segment"], rules)
    return pivot_states(rows, months)


def month_states_long(wide: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """``entity_id, month_idx, month, state`` for every month a customer is present."""
    stages = stage_names(len(months))
    structs = [F.struct(F.lit(i).alias("month_idx"), F.lit(m).alias("month"), F.col(c).alias("state"))
               for i, (m, c) in enumerate(zip(months, stages))]
    return (wide.select("entity_id", F.inline(F.array(*structs)))
            .where(F.col("state").isNotNull()))


def consecutive_pairs(wide: DataFrame, months: Sequence[dt.date],
                      keep_absent_target: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``entity_id, month, source_state, target_state`` for each month m and
    the next, for customers present at m (and at m+1 unless
    ``keep_absent_target``), plus the ``keep`` columns."""
    stages = stage_names(len(months))
    structs = [F.struct(F.lit(months[i]).alias("month"), F.col(stages[i]).alias("source_state"),
                        F.col(stages[i + 1]).alias("target_state"))
               for i in range(len(months) - 1)]
    pairs = wide.select("entity_id", *keep, F.inline(F.array(*structs))).where(F.col("source_state").isNotNull())
    if not keep_absent_target:
        pairs = pairs.where(F.col("target_state").isNotNull())
    return pairs


def state_runs(wide: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Validity intervals: one row per maximal run of consecutive months in
    the same state, as ``entity_id, valid_from, valid_to, state, months``.

    Runs are found row-wise on the customer's month array, so no window or
    extra shuffle is needed after the pivot.
    """
    n = len(months)
    stages = stage_names(n)
    arr = F.array(*[F.col(c) for c in stages])
    dates = F.array(*[F.lit(m) for m in months])
    # After the last month comes the first day of the month that follows it.
    last = months[-1]
    after_last = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    bounds = F.array(*[F.lit(m) for m in months[1:]], F.lit(after_last))
    starts = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: _run_start(i))

    def run_of(i: Column) -> Column:
        stop = F.array_min(F.filter(
            F.sequence(F.lit(0), F.lit(n - 1)),
            lambda j: (j > i) & ~F.element_at(F.col("__arr"), j + 1).eqNullSafe(F.element_at(F.col("__arr"), i + 1))))
        end = F.coalesce(stop, F.lit(n))
        return F.struct(
            F.element_at(F.col("__dates"), i + 1).alias("valid_from"),
            F.element_at(F.col("__bounds"), end).alias("valid_to"),
            F.element_at(F.col("__arr"), i + 1).alias("state"),
            (end - i).cast("int").alias("months"))

    return (wide.select("entity_id", arr.alias("__arr"), dates.alias("__dates"), bounds.alias("__bounds"))
            .select("entity_id", F.inline(F.transform(starts, run_of))))


def _run_start(i: Column) -> Column:
    cur = F.element_at(F.col("__arr"), i + 1)
    prev = F.when(i > 0, F.element_at(F.col("__arr"), F.greatest(i, F.lit(1))))
    return cur.isNotNull() & ((i == 0) | ~prev.eqNullSafe(cur))
