"""Scalar column expressions used across the flow and date operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

# Text written for a missing state in node keys and labels.
NONE_TEXT = "(none)"

# Report units and the suffix written after a scaled number.
UNIT_SUFFIXES = {1: "", 1_000: "K", 1_000_000: "M", 1_000_000_000: "Bn"}

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even_share(num: str | Column, den: str | Column, decimals: int,
                    integral: bool = True) -> Column:
    """``num * 100 / den`` rounded half-even to ``decimals`` places, as a double.

    For integral inputs the ratio is rounded exactly in integer arithmetic, so
    a tie such as 12.5 or 1.005 is decided on the true rational value and not
    on its nearest binary double. Non-integral inputs use ``bround``. The
    result is NULL when the divisor is zero or NULL.
    """
    n, d = _col(num), _col(den)
    if not integral:
        return F.bround(F.try_divide(n * F.lit(100.0), d), decimals)
    scale = 10 ** decimals
    scaled = n.cast("long") * F.lit(100 * scale)
    d = F.nullif(d.cast("long"), F.lit(0).cast("long"))
    rem = F.pmod(scaled, d)
    quot = _exact_div(scaled - rem, d)
    up = (F.when(rem * 2 > d, 1)
          .when((rem * 2 == d) & (F.pmod(quot, F.lit(2)) == 1), 1)
          .otherwise(0))
    return (quot + up).cast("double") / F.lit(float(scale))


def _exact_div(a: Column, b: Column) -> Column:
    """``a / b`` for longs where ``b`` divides ``a``, kept exact as a long."""
    return (a.cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def is_integral(dtype) -> bool:
    return isinstance(dtype, _INTEGRAL)


def gap_label(current: str | Column, following: str | Column,
              next_label: str, later_label: str) -> Column:
    """Fill a missing state: ``next_label`` if the entity is present at the
    following stage, otherwise ``later_label``. Present states pass through."""
    cur, nxt = _col(current), _col(following)
    return F.coalesce(cur, F.when(nxt.isNotNull(), F.lit(next_label)).otherwise(F.lit(later_label)))


def node_key(stage_name: str, state: str | Column, delimiter: str = "_") -> Column:
    """Stage-qualified node key, e.g. ``JUL_2-Onboarding``; NULL becomes ``(none)``."""
    return F.concat(F.lit(stage_name + delimiter), F.coalesce(_col(state).cast("string"), F.lit(NONE_TEXT)))


def split_node_key(key: str | Column, delimiter: str = "_") -> Column:
    """The state part of a node key: the text after the last delimiter."""
    return F.substring_index(_col(key), delimiter, -1)


def scale_units(value: str | Column, unit: int = 1_000) -> Column:
    """Floor ``value / unit``, with comma thousands separators and the unit suffix.

    9,707,918 in thousands gives ``9,707K``; -1,500 gives ``-2K``.
    """
    if unit not in UNIT_SUFFIXES:
        raise ValueError(f"unit must be one of {sorted(UNIT_SUFFIXES)}, got {unit}")
    v = _col(value).cast("long")
    floored = (v - F.pmod(v, F.lit(unit))) / F.lit(unit)
    return F.concat(F.format_number(floored.cast("long"), 0), F.lit(UNIT_SUFFIXES[unit]))


def node_label(state: str | Column, pct: str | Column, value: str | Column,
               show_detail: Column | bool = True, unit: int = 1_000,
               min_detail_pct: float | None = None) -> Column:
    """Display label ``state (pct%, scaled value)``, e.g. ``1-Active (62.5%, 9,707K)``.

    The share prints as the shortest decimal with at least one fractional
    digit. Where ``show_detail`` is false, or the share is below
    ``min_detail_pct``, the label is the bare state.
    """
    name = F.coalesce(_col(state).cast("string"), F.lit(NONE_TEXT))
    detail = F.concat(name, F.lit(" ("), _col(pct).cast("string"), F.lit("%, "),
                      scale_units(value, unit), F.lit(")"))
    show = show_detail if isinstance(show_detail, Column) else F.lit(bool(show_detail))
    show = show & _col(pct).isNotNull()
    if min_detail_pct is not None:
        show = show & (_col(pct) >= F.lit(float(min_detail_pct)))
    return F.when(show, detail).otherwise(name)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time.

    Built from text, so neither the Python process's nor the session's
    time zone shifts it.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def compact_date(d: str | Column) -> Column:
    """A date as eight digits ``yyyyMMdd``."""
    return F.date_format(_col(d), "yyyyMMdd")


def shift_date(d: str | Column, days: int) -> Column:
    """A date moved by a signed number of days."""
    return F.date_add(_col(d), days)
