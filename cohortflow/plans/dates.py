"""Date jobs: range filters, date formats and shifts, and range chunking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.expressions import compact_date, ntz_literal, shift_date
from cohortflow.operators.dates import date_chunks, halving_chunk_days, outside_range
from cohortflow.sources.tables import read_table


def exclude_date_range(spark: SparkSession, data_dir: str,
                       start: dt.datetime = dt.datetime(2024, 3, 1),
                       end: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """Activity rows whose event time is outside ``[start, end)``; NULL times drop."""
    act = read_table(spark, data_dir, "activity_log")
    return act.where(outside_range("event_ts", ntz_literal(start), ntz_literal(end)))


def compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reporting date with its ``yyyyMMdd`` form."""
    d = read_table(spark, data_dir, "segment_snapshots").select("reporting_date").distinct()
    return d.select("reporting_date", compact_date("reporting_date").alias("compact"))


def shift_dates(spark: SparkSession, data_dir: str, days: int = -1) -> DataFrame:
    """Each distinct reporting date with the date ``days`` away."""
    d = read_table(spark, data_dir, "segment_snapshots").select("reporting_date").distinct()
    return d.select("reporting_date", shift_date("reporting_date", days).alias("shifted"))


def activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the dates of its earliest and latest timed event."""
    act = read_table(spark, data_dir, "activity_log").where(F.col("event_ts").isNotNull())
    return act.groupBy("entity_id").agg(F.to_date(F.min("event_ts")).alias("range_start"),
                                        F.to_date(F.max("event_ts")).alias("range_end"))


def activity_date_chunks(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each customer's activity span split into ``days``-day chunks."""
    return date_chunks(activity_spans(spark, data_dir), "range_start", "range_end", days, keep=["entity_id"])


def halve_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's activity span split into chunks of half its length."""
    spans = activity_spans(spark, data_dir)
    return date_chunks(spans, "range_start", "range_end", halving_chunk_days("range_start", "range_end"),
                       keep=["entity_id"])
