"""As-of lookups: the latest event before given moments, or before other events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import ntz_literal


def latest_before(events: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  moments: Sequence[dt.datetime], prefix: str = "last") -> DataFrame:
    """One row per ``key`` with the latest event before each of the ascending ``moments``, however old.

    ``order`` starts with the time column; its other columns break ties, the
    greater value being the later one. Events without a time are ignored.
    The result has a struct of ``order`` and ``columns`` per moment, named
    ``{prefix}0`` and so on, NULL where there is no event yet.

    Each span between two moments keeps its latest event during aggregation,
    so a key with very many events reaches the shuffle as one row per task.
    """
    time, found = F.col(order[0]), F.struct(*order, *columns)
    spans = [(time < ntz_literal(end)) & (time >= ntz_literal(start) if start else F.lit(True))
             for start, end in zip([None, *moments[:-1]], moments, strict=True)]
    latest = events.where(time < ntz_literal(moments[-1])).groupBy(key).agg(
        *[F.max(F.when(inside, found)).alias(f"{prefix}{i}") for i, inside in enumerate(spans)])
    return latest.select(key, *[F.coalesce(*[F.col(f"{prefix}{j}") for j in range(i, -1, -1)]).alias(f"{prefix}{i}")
                                for i in range(len(moments))])


def with_latest(events: DataFrame, key: str, time: str, tie: str, wanted: Column, name: str = "latest",
                span: str = "hour") -> DataFrame:
    """The events that are not ``wanted``, each with the latest ``wanted`` one of its ``key`` at an earlier time.

    Column ``name`` holds that event's ``time`` and ``tie``, NULL if there is
    none. Of several at the same time, the one with the greatest ``tie``
    counts. Events without a key find none; those without a time are left out.

    Events are sorted only within a ``span`` of time. What came before it is
    carried in as one row, so a key with very many events is spread over as
    many groups as it has spans.
    """
    at = F.when(wanted & F.col(key).isNotNull(), F.struct(time, tie))
    rows = events.where(F.col(time).isNotNull()).withColumns({
        "__span": F.date_trunc(span, time), "__wanted": F.coalesce(wanted, F.lit(False)), name: at})
    spans_before = Window.partitionBy(key).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(key, "__span").agg(F.max(name).alias(name))
               .withColumn(name, F.last(name, ignorenulls=True).over(spans_before)).where(F.col(name).isNotNull())
               .select(key, "__span", name, F.col(name)[time].alias(time), F.lit(True).alias("__wanted")))
    # At the same time, searching events come first, so they find earlier ones only.
    so_far = (Window.partitionBy(key, "__span").orderBy(time, "__wanted", tie)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(carried, allowMissingColumns=True)
            .withColumn(name, F.last(name, ignorenulls=True).over(so_far))
            .where(~F.col("__wanted")).drop("__span", "__wanted"))
