"""Pivot snapshots to one row per entity, label gaps and count paths.

The pivot is the one step whose cost grows with the raw snapshot table. It is
a single ``groupBy(entity)`` whose partial aggregation runs before the
shuffle, so an entity with a huge number of rows (a placeholder id, say)
reaches the exchange as one row per map task rather than all its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.expressions import gap_label

# Labels for a missing month in a path: absent now but present at the next
# stage, absent now and at the next stage, and (population paths only) absent
# in the first month but present in the second.
NEXT_LABEL = "New Signed next month"
LATER_LABEL = "Signed in the Future"
FIRST_NEXT_LABEL = "New Signed in Jul"


def month_starts(first: dt.date, count: int) -> list[dt.date]:
    """``count`` consecutive first-of-month dates starting at ``first``."""
    out, y, m = [], first.year, first.month
    for _ in range(count):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def stage_names(count: int, prefix: str = "s") -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def pivot_states(snapshots: DataFrame, dates: Sequence[dt.date], *,
                 entity: str = "entity_id", period: str = "reporting_date",
                 state: str = "segment", prefix: str = "s",
                 on_grid_only: bool = False) -> DataFrame:
    """One row per entity with its state at each of ``dates``.

    The state at a stage is the greatest non-NULL state (code-point order)
    among the entity's rows dated exactly that day, else NULL. Entities whose
    rows all carry other dates get all-NULL rows, unless ``on_grid_only`` is
    set, which lets the date filter reach the Parquet scan (use it only when
    such entities are dropped later anyway).
    """
    if len(dates) < 1:
        raise ValueError("need at least one stage date")
    src = snapshots.select(entity, period, state)
    if on_grid_only:
        src = src.where(F.col(period).isin(list(dates)) & F.col(state).isNotNull())
    names = [f"{prefix}{i}" for i in range(len(dates))]
    aggs = [F.max(F.when(F.col(period) == F.lit(d), F.col(state))).alias(n) for n, d in zip(names, dates)]
    return src.groupBy(entity).agg(*aggs)


def label_gaps(wide: DataFrame, stages: Sequence[str], *,
               next_label: str = NEXT_LABEL, later_label: str = LATER_LABEL,
               next_label_at: Mapping[int, str] | None = None) -> DataFrame:
    """Fill missing states of all stages but the last.

    A NULL at stage i becomes ``next_label`` (or ``next_label_at[i]``) when
    the raw state at stage i + 1 is present, otherwise ``later_label``. The
    rule only looks one stage ahead, on raw values, so all stages are
    computed in one projection from the unlabelled columns.
    """
    if len(stages) < 2:
        raise ValueError("need at least two stages")
    overrides = dict(next_label_at or {})
    exprs: dict[str, Column] = {}
    for i, c in enumerate(stages[:-1]):
        exprs[c] = gap_label(c, stages[i + 1], overrides.get(i, next_label), later_label)
    return wide.withColumns(exprs)


def count_paths(df: DataFrame, stages: Sequence[str], weight: str = "weight") -> DataFrame:
    """Rows per distinct state sequence; NULL is a value that groups with NULL.

    The input holds one row per entity, so the row count is the number of
    distinct entities on the path.
    """
    return df.groupBy(*stages).agg(F.count(F.lit(1)).alias(weight))


def cohort_paths(snapshots: DataFrame, dates: Sequence[dt.date], *,
                 next_label: str = NEXT_LABEL, later_label: str = LATER_LABEL) -> DataFrame:
    """Path counts of the entities with a state at the first stage."""
    stages = stage_names(len(dates))
    wide = pivot_states(snapshots, dates, on_grid_only=True).where(F.col(stages[0]).isNotNull())
    return count_paths(label_gaps(wide, stages, next_label=next_label, later_label=later_label), stages)


def cohort_wide(snapshots: DataFrame, dates: Sequence[dt.date], *,
                next_label: str = NEXT_LABEL, later_label: str = LATER_LABEL) -> DataFrame:
    """Per-entity labelled cohort paths: ``entity_id, s0..s{n-1}``."""
    stages = stage_names(len(dates))
    wide = pivot_states(snapshots, dates, on_grid_only=True).where(F.col(stages[0]).isNotNull())
    return label_gaps(wide, stages, next_label=next_label, later_label=later_label)


def population_wide(snapshots: DataFrame, dates: Sequence[dt.date], *,
                    next_label: str = NEXT_LABEL, later_label: str = LATER_LABEL,
                    first_next_label: str = FIRST_NEXT_LABEL) -> DataFrame:
    """Per-entity labelled paths of every entity, late joiners included."""
    stages = stage_names(len(dates))
    wide = pivot_states(snapshots, dates)
    return label_gaps(wide, stages, next_label=next_label, later_label=later_label,
                      next_label_at={0: first_next_label})


def population_paths(snapshots: DataFrame, dates: Sequence[dt.date], **labels) -> DataFrame:
    """Path counts of all entities, whatever their dates."""
    stages = stage_names(len(dates))
    return count_paths(population_wide(snapshots, dates, **labels), stages)
