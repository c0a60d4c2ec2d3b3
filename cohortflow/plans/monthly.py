"""Month-state jobs over the raw snapshots: counts, transitions, churn,
entrants, retention, state histories, balances and activity by segment.

Month states are recoded (see ``cohortflow.operators.monthly``); the twelve
months are the first days of January to December 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators import monthly as M
from cohortflow.operators.paths import month_starts, stage_names
from cohortflow.operators.recode import recode_columns
from cohortflow.sources.tables import read_table

# The twelve reporting months of 2024.
MONTHS = month_starts(dt.date(2024, 1, 1), 12)


def month_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer recoded month states ``entity_id, s0..s11`` for 2024."""
    return M.month_state_wide(read_table(spark, data_dir, "segment_snapshots"),
                              read_table(spark, data_dir, "recode_rules"), MONTHS)


def monthly_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month and recoded segment."""
    long = M.month_states_long(month_wide(spark, data_dir), MONTHS)
    return long.groupBy("month", "state").agg(F.count(F.lit(1)).alias("customers"))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month transition counts and rates for customers present in
    both months of each consecutive pair."""
    pairs = M.consecutive_pairs(month_wide(spark, data_dir), MONTHS)
    counts = pairs.groupBy("month", "source_state", "target_state").agg(
        F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("month", "source_state")
    return counts.withColumn("rate", F.col("customers") / F.sum("customers").over(w))


def transition_matrix_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month transition counts and rates per primary product.

    The product comes from the customer record (NULL when missing). Rates are
    within (month, product, source state). The customer-record join happens
    on the per-customer rows, one per customer on each side.
    """
    ent = read_table(spark, data_dir, "entities").select("entity_id", F.col("primary_product").alias("product"))
    wide = month_wide(spark, data_dir).join(ent, "entity_id", "left")
    pairs = M.consecutive_pairs(wide, MONTHS, keep=["product"])
    counts = pairs.groupBy("month", "product", "source_state", "target_state").agg(
        F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("month", "product", "source_state")
    return counts.withColumn("rate", F.col("customers") / F.sum("customers").over(w))


def churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's customers per state who are absent the next month."""
    pairs = M.consecutive_pairs(month_wide(spark, data_dir), MONTHS, keep_absent_target=True)
    return (pairs.groupBy("month", F.col("source_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("present"),
                 F.count(F.when(F.col("target_state").isNull(), 1)).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("present")))


def new_entrants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month and state in which they first appear in 2024."""
    wide = month_wide(spark, data_dir)
    stages = stage_names(len(MONTHS))
    first_idx = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(stages)])
    first_state = F.coalesce(*[F.col(c) for c in stages])
    months = F.array(*[F.lit(m) for m in MONTHS])
    return (wide.select(F.element_at(months, first_idx + 1).alias("month"), first_state.alias("state"))
            .where(F.col("state").isNotNull())
            .groupBy("month", "state").agg(F.count(F.lit(1)).alias("entrants")))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each January state, the share of those customers present in each month."""
    wide = month_wide(spark, data_dir).where(F.col("s0").isNotNull())
    stages = stage_names(len(MONTHS))
    structs = [F.struct(F.lit(m).alias("month"), F.col(c).isNotNull().alias("present"))
               for m, c in zip(MONTHS, stages)]
    return (wide.select(F.col("s0").alias("start_state"), F.inline(F.array(*structs)))
            .groupBy("start_state", "month")
            .agg(F.count(F.lit(1)).alias("cohort_size"),
                 F.count(F.when(F.col("present"), 1)).alias("retained"))
            .withColumn("share", F.col("retained") / F.col("cohort_size")))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's unbroken runs of months in one state, as validity intervals."""
    return M.state_runs(month_wide(spark, data_dir), MONTHS)


def segment_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runs of each length occur per state."""
    return (segment_history(spark, data_dir).groupBy("state", "months")
            .agg(F.count(F.lit(1)).alias("runs")))


def returns_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who were absent for some months and came back, by state before and after."""
    by_customer = Window.partitionBy("entity_id").orderBy("month_idx")
    steps = M.month_states_long(month_wide(spark, data_dir), MONTHS).select(
        "entity_id", F.lag("state").over(by_customer).alias("left_state"),
        (F.col("month_idx") - F.lag("month_idx").over(by_customer) - 1).alias("months_away"),
        F.col("state").alias("return_state"))
    return (steps.where(F.col("months_away") > 0).groupBy("left_state", "months_away", "return_state")
            .agg(F.count(F.lit(1)).alias("returns"), F.count_distinct("entity_id").alias("customers")))


def month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows dated exactly a 2024 month, with recoded segments."""
    rows = read_table(spark, data_dir, "segment_snapshots").where(F.col("reporting_date").isin(MONTHS))
    return recode_columns(rows.select("entity_id", "reporting_date", "segment", "balance", "loaded_at"),
                          ["segment"], read_table(spark, data_dir, "recode_rules"))


def latest_balance(rows: Column) -> Column:
    """The known balance loaded last among those ``rows`` holds for (ties to the larger balance)."""
    return F.max(F.when(rows & F.col("balance").isNotNull(), F.struct("loaded_at", "balance")))["balance"]


def balance_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean balance per month and state, one balance per customer-month.

    State and balance come from one aggregation over the customer's rows of the month.
    """
    per_customer = (month_rows(spark, data_dir).groupBy("entity_id", F.col("reporting_date").alias("month"))
                    .agg(F.max("segment").alias("state"), latest_balance(F.lit(True)).alias("balance"))
                    .where(F.col("state").isNotNull()))
    return (per_customer.groupBy("month", "state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("balance").alias("with_balance"),
                 F.sum("balance").alias("total_balance"))
            .withColumn("mean_balance", F.try_divide(F.col("total_balance"), F.col("with_balance"))))


def segment_balance_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance carried along each month-over-month segment transition.

    For customers present in both months of a consecutive pair: customers
    per (month, source state, target state), and the sums of their month
    balances in the first month (``balance_from``) and the second
    (``balance_to``); NULL where no customer has one. States and balances of
    all months come from one aggregation per customer.
    """
    months = [(i, F.col("reporting_date") == F.lit(m)) for i, m in enumerate(MONTHS)]
    wide = month_rows(spark, data_dir).groupBy("entity_id").agg(
        *[F.max(F.when(at, F.col("segment"))).alias(f"s{i}") for i, at in months],
        *[latest_balance(at).alias(f"b{i}") for i, at in months])
    structs = [F.struct(F.lit(MONTHS[i]).alias("month"), F.col(f"s{i}").alias("source_state"),
                        F.col(f"s{i + 1}").alias("target_state"), F.col(f"b{i}").alias("b_from"),
                        F.col(f"b{i + 1}").alias("b_to"))
               for i in range(len(MONTHS) - 1)]
    pairs = wide.select(F.inline(F.array(*structs))).where(
        F.col("source_state").isNotNull() & F.col("target_state").isNotNull())
    return pairs.groupBy("month", "source_state", "target_state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("b_from").alias("balance_from"),
        F.sum("b_to").alias("balance_to"))


def distinct_events(activity: DataFrame) -> DataFrame:
    """Each event once: repeated deliveries are exact copies of one row."""
    return activity.dropDuplicates(["event_id"])


def activity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and active customers per month, month state and event type.

    Events are first counted per customer, month and type, so a very active
    customer reaches the join as at most one row per type and month; the
    join with month states then has no hot key.
    """
    events = distinct_events(read_table(spark, data_dir, "activity_log")
                             .select("event_id", "entity_id", "event_ts", "event_type")
                             .where(F.col("event_ts").isNotNull()))
    per_customer = (events.groupBy("entity_id", F.trunc(F.to_date("event_ts"), "month").alias("month"),
                                   "event_type")
                    .agg(F.count(F.lit(1)).alias("__events")))
    states = M.month_states_long(month_wide(spark, data_dir), MONTHS).select("entity_id", "month", "state")
    joined = per_customer.join(states, ["entity_id", "month"], "left")
    return (joined.groupBy("month", "state", "event_type")
            .agg(F.sum("__events").alias("events"), F.count(F.lit(1)).alias("customers")))
