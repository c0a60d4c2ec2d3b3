"""Joins against small lookup tables (rules, catalogs) with a checked size.

A lookup side is broadcast only when its size is shown to be small: first by
Catalyst's size estimate, which for a file scan is the byte size of the
files, and if that estimate is large, by measuring its rows. Above the bound
the join falls back to a shuffle join, which adaptive execution may still turn
into a broadcast once it has measured the real shuffle output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is broadcast.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file bytes for a plain scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows of ``df`` written as JSON, which names every column in every row."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def sized_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``small`` with a broadcast hint if it is shown to be small."""
    fits = estimated_bytes(small) <= max_bytes or measured_bytes(small) <= max_bytes
    return F.broadcast(small) if fits else small


def active_renames(rules: DataFrame) -> DataFrame:
    """Active whole-value renames as ``raw_value, canonical_value``.

    If several active rules share a raw value, the one with the lowest
    ``rule_id`` wins, so the mapping is a function.
    """
    return (rules.where(F.col("active") & F.col("raw_value").isNotNull())
            .groupBy("raw_value")
            .agg(F.min_by("canonical_value", "rule_id").alias("canonical_value")))
