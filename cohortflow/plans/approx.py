"""Approximate counts, quantiles and frequent histories with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.heavy_hitters import frequent_items
from cohortflow.plans.paths import YEAR_STAGES, pivot_snapshots
from cohortflow.sources.tables import read_table

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per reporting date (HyperLogLog++)."""
    snaps = read_table(spark, data_dir, "segment_snapshots")
    return snaps.groupBy("reporting_date").agg(
        F.approx_count_distinct("entity_id", DISTINCT_RSD).alias("customers"))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile balance per raw segment."""
    snaps = read_table(spark, data_dir, "segment_snapshots").where(F.col("balance").isNotNull())
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (snaps.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("segment", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers per event day."""
    act = read_table(spark, data_dir, "activity_log").where(F.col("event_ts").isNotNull())
    return act.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("entity_id", DISTINCT_RSD).alias("customers"))


def approx_top_paths(spark: SparkSession, data_dir: str, min_share: float = 0.0075,
                     max_error: float = 0.0005) -> DataFrame:
    """Frequent full-year raw histories without counting every history.

    Each estimate is at most 0.05% of all customers above the true weight.
    Reporting estimates of at least 0.75% of them keeps every history of 1%
    or more and none under 0.5%.
    """
    return frequent_items(pivot_snapshots(spark, data_dir), YEAR_STAGES, min_share, max_error)
