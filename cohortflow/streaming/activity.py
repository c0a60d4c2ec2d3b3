"""Streaming jobs over the arriving activity log.

Redeliveries are dropped with a watermarked de-duplication on ``event_id``
(copies of an event are exact, so they share its event time). Aggregates are
kept per day, which lets the state of a day be dropped once it is older than
the accepted lateness. Windows of a day start at midnight UTC, so in other
time zones a calendar day lies in two of them; its parts (``span``) are logged
apart and summed when they are folded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import ntz_literal
from cohortflow.operators.lookup import sized_broadcast
from cohortflow.session import held
from cohortflow.sources.catalog import pruned
from cohortflow.streaming.common import (batch_log_writer, fold_log, mark_folded, read_stream, update_partitions,
                                         run_available, with_event_time)


def unique_events(stream: DataFrame) -> DataFrame:
    """Timed events, each ``event_id`` once."""
    return with_event_time(stream).dropDuplicatesWithinWatermark(["event_id"])


def _start(df: DataFrame, log_dir: str, checkpoint: str, prepare=None):
    return (df.writeStream.outputMode("update")
            .foreachBatch(batch_log_writer(log_dir, prepare))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def daily_counts(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                 table: str = "activity_daily_counts", files_per_batch: int | None = None) -> DataFrame:
    """Events, customers and amount per event day and type.

    The stream keeps one aggregate per (day, type, customer). Each run folds
    the new batches into a per-customer table (latest batch wins) and
    rebuilds the result only for the days those batches touched.
    """
    events = unique_events(read_stream(spark, source_dir, "activity_log", files_per_batch))
    agg = (events.groupBy(F.window("__et", "1 day").alias("w"), F.to_date("event_ts").alias("day"), "event_type",
                          "entity_id")
           .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")))
    def prepare(b: DataFrame) -> DataFrame:
        return b.select("day", F.unix_seconds("w.start").alias("span"), "event_type", "entity_id", "events", "amount")

    run_available(_start(agg, log_dir, checkpoint, prepare))
    schema = "day DATE, span BIGINT, event_type STRING, entity_id BIGINT, events BIGINT, amount DOUBLE"
    grain, touched, last = fold_log(spark, log_dir, schema, f"{table}_by_customer",
                                    ["day", "span", "event_type", "entity_id"], "day", [table])
    if touched is not None:
        rows = (pruned(grain, touched).join(sized_broadcast(touched), "day", "left_semi")
                .groupBy("event_type", "day", "entity_id")
                .agg(F.sum("events").alias("events"), F.sum("amount").alias("amount")))
        result = rows.groupBy("event_type", "day").agg(
            F.sum("events").alias("events"), F.count(F.lit(1)).alias("customers"),
            F.sum("amount").alias("amount_total"))
        update_partitions(result.select("event_type", "events", "customers", "amount_total", "day"), table, "day")
        mark_folded(spark, f"{table}_by_customer", log_dir, last)
    return spark.table(table).select("day", "event_type", "events", "customers", "amount_total")


def payment_totals(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                   table: str = "activity_payment_totals", files_per_batch: int | None = None) -> DataFrame:
    """Per customer and month: distinct payments and their summed amount.

    The stream keeps daily totals per customer. Each run folds the new
    batches into a per-day table (latest batch wins) and replaces the summary
    rows of the months those batches touched.
    """
    events = unique_events(read_stream(spark, source_dir, "activity_log", files_per_batch)
                           .where(F.col("event_type") == "PAYMENT"))
    agg = (events.groupBy(F.window("__et", "1 day").alias("w"), F.to_date("event_ts").alias("day"), "entity_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    def prepare(b: DataFrame) -> DataFrame:
        return b.select("day", F.unix_seconds("w.start").alias("span"), "entity_id", "payments", "amount")

    run_available(_start(agg, log_dir, checkpoint, prepare))
    schema = "day DATE, span BIGINT, entity_id BIGINT, payments BIGINT, amount DOUBLE"
    grain, touched, last = fold_log(spark, log_dir, schema, f"{table}_by_day", ["day", "span", "entity_id"], "day",
                                    [table])
    if touched is not None:
        months = held(touched.select(F.trunc("day", "month").alias("month")).distinct())
        by_month = grain.withColumn("month", F.trunc("day", "month"))
        rows = pruned(by_month, months).join(sized_broadcast(months), "month", "left_semi")
        result = rows.groupBy("entity_id", "month").agg(F.sum("payments").alias("payments"),
                                                        F.sum("amount").alias("amount"))
        update_partitions(result.select("entity_id", "payments", "amount", "month"), table, "month")
        mark_folded(spark, f"{table}_by_day", log_dir, last)
    return spark.table(table).select("entity_id", "month", "payments", "amount")


SESSION_GAP = dt.timedelta(minutes=30)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Join spans (``entity_id, first, last, events``) less than the session gap apart into sessions."""
    by_customer = Window.partitionBy("entity_id").orderBy("first", "last")
    before = F.max("last").over(by_customer.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") < before + F.lit(SESSION_GAP), 0).otherwise(1)
    number = F.sum("opens").over(by_customer.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("opens", opens).withColumn("number", number).groupBy("entity_id", "number")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("last_event"),
                 F.sum("events").alias("events"))
            .select("entity_id", "session_start", "last_event", "events", F.to_date("session_start").alias("day")))


def _rebuild_sessions(spans: DataFrame, touched: DataFrame, table: str) -> None:
    """Bring the session table up to date after spans changed on the ``touched`` days.

    Only sessions that reach the first of these days can have changed. They
    are built anew from the day on which the earliest of them began.
    """
    spark = spans.sparkSession
    if not spark.catalog.tableExists(table):
        update_partitions(merge_spans(spans), table, "day")
        return
    first = touched.agg(F.min("day")).first()[0]
    edge = ntz_literal(dt.datetime.combine(first, dt.time()) - SESSION_GAP)
    known = spark.table(table)
    began = known.where(F.col("last_event") > edge).agg(F.min("day")).first()[0]
    recent = F.col("day") >= F.lit(min(first, began or first))
    rebuilt = merge_spans(spans.where(recent)).where(F.col("last_event") > edge)
    update_partitions(rebuilt.unionByName(known.where(recent & (F.col("last_event") <= edge))), table, "day",
                       spans.where(recent).select("day").distinct())


def sessions(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
             table: str = "activity_sessions", files_per_batch: int | None = None) -> DataFrame:
    """Per-customer sessions: events less than 30 minutes apart.

    Events of one half hour always belong together, so the stream keeps only
    their first and last time and number. Each run folds the new batches into
    a table of these spans (latest batch wins) and joins spans into sessions.
    However active a customer is, a day has 48 spans at most, or a few more
    where the time zone's days are not those of UTC.
    """
    events = unique_events(read_stream(spark, source_dir, "activity_log", files_per_batch))
    half_hour = (F.hour("event_ts") * 2 + F.floor(F.minute("event_ts") / 30)).cast("int")
    agg = (events.groupBy(F.window("__et", "1 day").alias("w"), F.to_date("event_ts").alias("day"),
                          half_hour.alias("half_hour"), "entity_id")
           .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events")))
    def prepare(b: DataFrame) -> DataFrame:
        return b.select("day", F.unix_seconds("w.start").alias("span"), "half_hour", "entity_id", "first", "last", "events")

    run_available(_start(agg, log_dir, checkpoint, prepare))
    schema = ("day DATE, span BIGINT, half_hour INT, entity_id BIGINT, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, "
              "events BIGINT")
    spans, touched, last = fold_log(spark, log_dir, schema, f"{table}_spans", ["day", "span", "half_hour", "entity_id"],
                                    "day", [table])
    if touched is not None:
        _rebuild_sessions(spans, touched, table)
        mark_folded(spark, f"{table}_spans", log_dir, last)
    return spark.table(table).select("entity_id", "session_start", "last_event", "events")
