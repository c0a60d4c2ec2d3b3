"""Group rows of categories around a few typical rows (k-modes clustering).

The error of a row is the number of its columns that differ from its typical
row; NULL is a category of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import reuse

Row = tuple[str | None, ...]


def differences(columns: Sequence[str], typical: Row) -> Column:
    """In how many ``columns`` a row differs from ``typical``."""
    return sum((~F.col(c).eqNullSafe(F.lit(value))).cast("int") for c, value in zip(columns, typical, strict=True))


def nearest(columns: Sequence[str], typical: Sequence[Row]) -> Column:
    """The number, from 1, of the typical row with the fewest differences; the first one of several, NULL if there are none."""
    if not typical:
        return F.lit(None).cast("int")
    return F.array_min(F.array(*[F.struct(differences(columns, t).alias("error"), F.lit(i).alias("type"))
                                 for i, t in enumerate(typical, 1)]))["type"]


def spread_out(rows: DataFrame, columns: Sequence[str], weight: str, count: int, candidates: int) -> list[Row]:
    """Choose ``count`` typical rows among the ``candidates`` heaviest, each time the one that lowers the error most."""
    heaviest = rows.orderBy(F.desc(weight), *columns).limit(candidates).select(*columns).collect()
    options = [tuple(r) for r in heaviest]
    values = F.array(*[F.array(*[F.lit(value) for value in option]) for option in options]).cast("array<array<string>>")
    errors = F.transform(values, lambda option: F.size(F.filter(
        F.zip_with(option, F.array(*columns), lambda a, b: ~a.eqNullSafe(b)), lambda differs: differs)))
    measured = reuse(rows.select(weight, errors.alias("errors"), F.lit(len(columns)).alias("current")))
    chosen: list[int] = []
    while len(chosen) < min(count, len(options)):
        current = F.least("current", "current", *[F.col("errors")[i] for i in chosen])
        best = (measured.select(weight, current.alias("current"), F.posexplode("errors").alias("option", "error"))
                .where(~F.col("option").isin(chosen)).groupBy("option")
                .agg(F.sum(F.col(weight) * F.least("current", "error")).alias("total")).orderBy("total", "option").first())
        chosen.append(best["option"])
    measured.unpersist()
    return [options[i] for i in chosen]


def with_types(rows: DataFrame, columns: Sequence[str], typical: Sequence[Row], name: str) -> DataFrame:
    """Give each row the number of its nearest typical row."""
    return rows.withColumn(name, nearest(columns, typical))


def most_common(typed: DataFrame, columns: Sequence[str], weight: str, name: str) -> DataFrame:
    """Per type, the most common value of each column (the lowest of several, NULL first) and the total weight."""
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    counts = typed.select(name, weight, F.inline(cells)).groupBy(name, "position", "value").agg(F.sum(weight).alias("n"))
    # The least struct has the greatest count, then the lowest value.
    best = counts.groupBy(name, "position").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("value"), F.sum("n").alias("n"))
    return best.groupBy(name).agg(*[F.max(F.when(F.col("position") == i, F.col("value"))).alias(c) for i, c in enumerate(columns)],
                                  F.max("n").alias(weight))


def typical_rows(rows: DataFrame, columns: Sequence[str], weight: str, count: int, candidates: int = 64,
                 rounds: int = 20) -> list[Row]:
    """Up to ``count`` typical rows that leave little error over all ``rows``, each counted ``weight`` times.

    ``rows`` are distinct. The start is chosen among the ``candidates`` heaviest
    ones. Then rows join their nearest typical row, which takes the most common
    values of those that joined, until nothing changes or ``rounds`` are over.
    Neither step can raise the error. Only the typical rows reach the driver.
    """
    typical = spread_out(rows, columns, weight, count, candidates)
    for _ in range(rounds):
        moved = most_common(with_types(rows, columns, typical, "__type"), columns, weight, "__type").orderBy("__type").collect()
        found = [tuple(r[c] for c in columns) for r in moved]
        if found == typical:
            break
        typical = found
    return typical
