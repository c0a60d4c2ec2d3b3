"""Date-range helpers: consecutive chunks of a range and range exclusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_chunks(ranges: DataFrame, start: str, end: str, days: int | Column,
                keep: list[str] | None = None) -> DataFrame:
    """Split each inclusive ``[start, end]`` date range into consecutive chunks.

    Chunk ``i`` starts ``i * days`` after the range start and ends
    ``days - 1`` later, or at the range end for the last, shorter chunk.
    A reversed range gives no rows. ``days`` is a literal of at least 1 or a
    column (floored at 1).
    """
    if isinstance(days, int):
        if days < 1:
            raise ValueError("chunk size must be at least one day")
        k = F.lit(days)
    else:
        k = F.greatest(days.cast("int"), F.lit(1))
    keep = keep or []
    span = F.datediff(F.col(end), F.col(start))
    idx = F.when(span >= 0, F.sequence(F.lit(0), F.floor(span / k).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    out = ranges.select(*keep, F.col(start).alias("__start"), F.col(end).alias("__end"), k.alias("__k"),
                        F.posexplode(idx).alias("chunk_idx", "__i"))
    chunk_start = F.date_add(F.col("__start"), F.col("__i") * F.col("__k"))
    chunk_end = F.least(F.date_add(chunk_start, F.col("__k") - 1), F.col("__end"))
    return out.select(*keep, F.col("chunk_idx").cast("int").alias("chunk_idx"),
                      chunk_start.alias("chunk_start"), chunk_end.alias("chunk_end"))


def halving_chunk_days(start: str, end: str) -> Column:
    """Chunk size that halves a range: ``max(1, ceil((end - start) / 2))`` days."""
    return F.greatest(F.ceil(F.datediff(F.col(end), F.col(start)) / 2).cast("int"), F.lit(1))


def outside_range(col: str | Column, start, end) -> Column:
    """True where ``col`` lies before ``start`` or at/after ``end``; NULL stays unknown."""
    c = F.col(col) if isinstance(col, str) else col
    return ~((c >= F.lit(start)) & (c < F.lit(end)))
