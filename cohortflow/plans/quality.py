"""Load-quality checks over the snapshot and activity tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.latest import latest_rows
from cohortflow.operators.lookup import active_renames, estimated_bytes, sized_broadcast
from cohortflow.operators.recode import recode_columns
from cohortflow.plans.monthly import MONTHS, distinct_events
from cohortflow.sources.tables import read_table

# Customer id used for records that could not be matched to a customer.
PLACEHOLDER_ID = 9000000001
# Bytes of snapshot files whose customer-dates one task compares.
TASK_BYTES = 8 * 1024 * 1024


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row with its segment renamed by the active rules."""
    return recode_columns(read_table(spark, data_dir, "segment_snapshots"), ["segment"],
                          read_table(spark, data_dir, "recode_rules"))


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-dates whose rows disagree on the segment, with the value kept.

    Rows are first counted per (customer, date, segment), which collapses
    repeated loads before the second, per-(customer, date) aggregation. That
    one sorts its rows, so its tasks grow in number with the table, not in size.
    """
    snaps = read_table(spark, data_dir, "segment_snapshots")
    per_value = snaps.groupBy("entity_id", "reporting_date", "segment").agg(F.count(F.lit(1)).alias("__n"))
    tasks = 1 + estimated_bytes(snaps) // TASK_BYTES
    return (per_value.repartition(tasks, "entity_id", "reporting_date").groupBy("entity_id", "reporting_date")
            .agg(F.sum("__n").alias("rows"), F.count("segment").alias("segments"), F.max("segment").alias("kept"))
            .where(F.col("segments") >= 2))


def offgrid_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated off the twelve 2024 month starts, per file and date."""
    snaps = read_table(spark, data_dir, "segment_snapshots")
    off = snaps.where(~F.col("reporting_date").isin(MONTHS))
    return (off.groupBy("source_file", "reporting_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entity_id").alias("entities")))


SNAPSHOT_COLUMNS = ["entity_id", "reporting_date", "segment", "product", "branch_code",
                    "balance", "loaded_at", "source_file"]
# Tie-break order for the latest load of a customer-date.
LATEST_ORDER = ["loaded_at", "segment", "product", "branch_code", "balance", "source_file"]


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded row of every customer and reporting date."""
    snaps = read_table(spark, data_dir, "segment_snapshots")
    return latest_rows(snaps, ["entity_id", "reporting_date"], LATEST_ORDER, SNAPSHOT_COLUMNS).select(
        *SNAPSHOT_COLUMNS)


def late_restatements(spark: SparkSession, data_dir: str, late_days: int = 15) -> DataFrame:
    """Per 2024 month start: rows loaded ``late_days`` or more days after it."""
    snaps = read_table(spark, data_dir, "segment_snapshots").where(F.col("reporting_date").isin(MONTHS))
    cutoff = F.col("reporting_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days))
    late = F.col("loaded_at") >= cutoff
    return (snaps.groupBy("reporting_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
                 F.count_distinct(F.when(late, F.col("entity_id"))).alias("late_entities"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


def normal_form(c: Column) -> Column:
    """Trim white space at both ends, lower-case, and turn an en dash into '-'."""
    return F.replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit("–"), F.lit("-"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels outside the catalog and rules, with their likely meaning."""
    snaps = read_table(spark, data_dir, "segment_snapshots").where(F.col("segment").isNotNull())
    catalog = read_table(spark, data_dir, "segment_catalog")
    renames = active_renames(read_table(spark, data_dir, "recode_rules"))
    known = (catalog.select(F.col("segment").alias("__known"))
             .unionByName(renames.select(F.col("raw_value").alias("__known"))).distinct())
    targets = (catalog.select(normal_form(F.col("segment")).alias("__norm"), F.col("segment").alias("__sugg"))
               .unionByName(renames.select(normal_form(F.col("raw_value")).alias("__norm"),
                                           F.col("canonical_value").alias("__sugg")))
               .groupBy("__norm").agg(F.min("__sugg").alias("suggestion")))
    labels = (snaps.groupBy(F.col("segment").alias("label"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entity_id").alias("entities")))
    unknown = labels.join(sized_broadcast(known), labels["label"] == F.col("__known"), "left_anti")
    return (unknown.join(sized_broadcast(targets), normal_form(unknown["label"]) == F.col("__norm"), "left")
            .select("label", "rows", "entities", "suggestion"))


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month whose customer is the placeholder or has no record.

    Events are counted per customer and month first, so the entities join
    sees each customer at most once per month.
    """
    events = distinct_events(read_table(spark, data_dir, "activity_log").select("event_id", "entity_id", "event_ts"))
    per_customer = (events.groupBy("entity_id", F.trunc(F.to_date("event_ts"), "month").alias("month"))
                    .agg(F.count(F.lit(1)).alias("__n")))
    ents = read_table(spark, data_dir, "entities").select(F.col("entity_id").alias("__eid")).distinct()
    joined = per_customer.join(ents, per_customer["entity_id"] == ents["__eid"], "left")
    placeholder = F.col("entity_id") == PLACEHOLDER_ID
    unknown = F.col("__eid").isNull() & ~placeholder
    return (joined.groupBy("month")
            .agg(F.sum("__n").alias("events"),
                 F.coalesce(F.sum(F.when(placeholder, F.col("__n"))), F.lit(0)).alias("placeholder_events"),
                 F.coalesce(F.sum(F.when(unknown, F.col("__n"))), F.lit(0)).alias("unknown_events"),
                 F.count_distinct(F.when(unknown, F.col("entity_id"))).alias("unknown_customers")))


def duplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct events and redelivered rows per arrival day."""
    act = read_table(spark, data_dir, "activity_log")
    per_event = (act.groupBy(F.to_date("ingested_at").alias("day"), "event_id")
                 .agg(F.count(F.lit(1)).alias("__n")))
    return (per_event.groupBy("day").agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("events"))
            .withColumn("repeated_rows", F.col("rows") - F.col("events")))


def event_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and events by how the stored text day matches the event time."""
    act = read_table(spark, data_dir, "activity_log")
    day = F.to_date("event_ts")
    outcome = (F.when(F.col("event_day").isNull() | F.col("event_ts").isNull(), "missing")
               .when(F.col("event_day") == F.date_format(day, "yyyyMMdd"), "compact")
               .when(F.col("event_day") == F.date_format(day, "yyyy-MM-dd"), "iso")
               .otherwise("mismatch"))
    return (act.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events")))
