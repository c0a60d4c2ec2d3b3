"""Streaming jobs over arriving snapshot rows.

``ingest`` validates rows, quarantines the bad ones and keeps the latest
load per customer and month. ``transition_counts`` keeps month-over-month
transition counts current: it keeps each customer's month states in a table
and recounts the months that late or restated rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.lookup import active_renames, sized_broadcast
from cohortflow.operators.monthly import consecutive_pairs
from cohortflow.operators.paths import pivot_states
from cohortflow.plans.monthly import MONTHS
from cohortflow.operators.latest import latest_rows
from cohortflow.plans.quality import LATEST_ORDER, SNAPSHOT_COLUMNS
from cohortflow.session import held
from cohortflow.sources.catalog import pruned
from cohortflow.sources.tables import SCHEMAS
from cohortflow.streaming.common import (fold_log, folded_through, mark_folded, read_log, read_stream,
                                         update_partitions, run_available)


def _recode_stream(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Stream-static join with the active renames (a small, fixed table)."""
    r = sized_broadcast(active_renames(rules).select(F.col("raw_value").alias("__raw"),
                                                     F.col("canonical_value").alias("__canon")))
    return (rows.join(r, rows["segment"] == r["__raw"], "left")
            .withColumn("segment", F.coalesce(F.col("__canon"), F.col("segment")))
            .drop("__raw", "__canon"))


def ingest(spark: SparkSession, source_dir: str, rules: DataFrame, catalog: DataFrame,
           log_dir: str, quarantine_dir: str, checkpoint: str,
           table: str = "curated_snapshots", quarantine_table: str = "snapshot_quarantine",
           files_per_batch: int | None = None) -> DataFrame:
    """Validate, recode and upsert arriving snapshot rows.

    A row is valid when its date is a 2024 month start and its recoded
    segment is a catalog state that is not a gap label. Each micro-batch
    logs the best row per (customer, date) among its valid rows and writes
    its invalid rows with a reason. Since the best row is a maximum, the
    curated table is the maximum over the log, whatever the batch order.
    """
    states = sized_broadcast(catalog.where(~F.col("is_gap_label")).select(F.col("segment").alias("__state")))
    rows = _recode_stream(read_stream(spark, source_dir, "segment_snapshots", files_per_batch), rules)
    checked = rows.join(states, rows["segment"] == states["__state"], "left")
    on_grid = F.col("reporting_date").isin(MONTHS)
    known = F.col("__state").isNotNull()
    reason = (F.when(F.col("reporting_date").isNull() | ~on_grid, "reporting_date not a 2024 month start")
              .when(F.col("segment").isNull(), "segment missing")
              .when(~known, "segment not a catalog state"))
    checked = checked.withColumn("__reason", reason).drop("__state")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("__reason").isNull()).select(*SNAPSHOT_COLUMNS)
        best = latest_rows(good, ["entity_id", "reporting_date"], LATEST_ORDER, SNAPSHOT_COLUMNS)
        best.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
        (batch.where(F.col("__reason").isNotNull())
         .select(*SNAPSHOT_COLUMNS, F.col("__reason").alias("reason"))
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        batch.unpersist()

    q = (checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_available(q)
    folded = folded_through(spark, table, log_dir, [quarantine_table])
    # The quarantine keeps its batch id as partition: new batches replace only
    # their own partitions, so a rerun rewrites them identically.
    bad = read_log(spark, quarantine_dir, SCHEMAS["segment_snapshots"] + ", reason STRING")
    new_bad = bad.where(F.col("batch_id") > folded)
    if not spark.catalog.tableExists(quarantine_table) or new_bad.limit(1).count() > 0:
        update_partitions(new_bad, quarantine_table, "batch_id")
    return fold_into(spark, log_dir, table)


def fold_into(spark: SparkSession, log_dir: str, table: str) -> DataFrame:
    """Upsert the logged batches not yet folded into the curated table.

    The table remembers, per log, the last batch it holds; only later batches
    are read, and only the date partitions they touch are rewritten. Folding a batch
    twice changes nothing, so a stop between the upsert and the bookkeeping
    is harmless.
    """
    out, _, last = fold_log(spark, log_dir, SCHEMAS["segment_snapshots"], table, ["entity_id", "reporting_date"],
                            "reporting_date", order=LATEST_ORDER)
    if last is not None:
        mark_folded(spark, table, log_dir, last)
    return out.select(*SNAPSHOT_COLUMNS)


_STATE_SCHEMA = "entity_id BIGINT, reporting_date DATE, segment STRING"


def transition_counts(spark: SparkSession, source_dir: str, rules: DataFrame,
                      log_dir: str, checkpoint: str,
                      table: str = "streaming_transition_counts", files_per_batch: int | None = None) -> DataFrame:
    """Month-over-month transition counts kept current as rows arrive.

    A customer's month state is the greatest recoded segment of that month.
    Each micro-batch logs the greatest among its rows, so a customer with very
    many rows is one row per month from there on.
    """
    rows = read_stream(spark, source_dir, "segment_snapshots", files_per_batch).where(
        F.col("reporting_date").isin(MONTHS) & F.col("segment").isNotNull())
    rows = _recode_stream(rows.select("entity_id", "reporting_date", "segment"), rules)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("entity_id", "reporting_date").agg(F.max("segment").alias("segment"))
         .write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}"))

    q = (rows.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)
    return count_logged(spark, log_dir, table)


def count_logged(spark: SparkSession, log_dir: str, table: str) -> DataFrame:
    """Fold the logged month states not yet counted, and recount what they touch.

    The states are kept in ``<table>_states``, partitioned by month. Only the
    months of the new batches and their neighbours are read and counted anew.
    Both steps can be repeated after a stop without counting anything twice.
    """
    states = f"{table}_states"
    grain, touched, last = fold_log(spark, log_dir, _STATE_SCHEMA, states, ["entity_id", "reporting_date"],
                                    "reporting_date", [table], order=["segment"])
    if touched is not None:
        near = held(touched.select(F.explode(F.array(*[F.add_months("reporting_date", i) for i in (-1, 0, 1)]))
                                   .alias("reporting_date")).distinct())
        wide = pivot_states(pruned(grain, near).join(sized_broadcast(near), "reporting_date", "left_semi"), MONTHS)
        counts = (consecutive_pairs(wide, MONTHS).groupBy("source_state", "target_state", "month")
                  .agg(F.count(F.lit(1)).alias("customers")))
        update_partitions(counts.select("source_state", "target_state", "customers", "month"), table, "month")
        mark_folded(spark, states, log_dir, last)
    return spark.table(table).select("month", "source_state", "target_state", "customers")
