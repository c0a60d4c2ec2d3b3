"""The latest (greatest) row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(snaps: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (NULL lowest).

    The greatest struct whose first fields are the sort keys; partial
    aggregation shrinks a hot key before the shuffle.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    return snaps.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c)
                                                          for c in columns if c not in keys])
