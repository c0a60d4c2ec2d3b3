"""How customers move: what they did before, how long they stayed, and one table with all of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.asof import latest_before
from cohortflow.operators.features import customer_months
from cohortflow.operators.monthly import state_runs
from cohortflow.plans.monthly import MONTHS, distinct_events, latest_balance, month_rows, month_wide
from cohortflow.sources.catalog import save_table
from cohortflow.sources.tables import read_table


def last_activity_before_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers last did before they changed state or stayed, over all pairs of consecutive months.

    The last activity is the latest event before the second month begins, or
    NULL if there is none; ``mean_days`` is the mean number of days in between.
    """
    events = read_table(spark, data_dir, "activity_log").select("entity_id", "event_ts", "event_id", "event_type")
    moments = [dt.datetime.combine(month, dt.time()) for month in MONTHS[1:]]
    last = latest_before(events, "entity_id", ["event_ts", "event_id"], ["event_type"], moments)
    steps = [F.struct(F.col(f"s{i}").alias("source_state"), F.col(f"s{i + 1}").alias("target_state"),
                      F.col(f"last{i}.event_type").alias("event_type"),
                      F.datediff(F.lit(MONTHS[i + 1]), F.to_date(f"last{i}.event_ts")).alias("days"))
             for i in range(len(MONTHS) - 1)]
    return (month_wide(spark, data_dir).join(last, "entity_id", "left").select(F.inline(F.array(*steps)))
            .where("source_state is not null and target_state is not null")
            .groupBy("source_state", "target_state", "event_type")
            .agg(F.count(F.lit(1)).alias("steps"), F.avg("days").alias("mean_days")))


def dwell_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers absent at the end of the year: their last month, its state, and how many months they had held it."""
    last = state_runs(month_wide(spark, data_dir), MONTHS).groupBy("entity_id").agg(
        F.max(F.struct("valid_to", "state", "months")).alias("run"))
    return (last.select("entity_id", F.add_months("run.valid_to", -1).alias("last_month"), "run.state",
                        F.col("run.months").alias("months_held"))
            .where(F.col("last_month") < F.lit(MONTHS[-1])))


def segment_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stays in a state that outlast each number of months (the Kaplan-Meier estimate).

    Stays under way in the first month have no known start and are left out;
    those that reach the last month count as at risk until then.
    """
    lengths = range(1, len(MONTHS))
    is_open = F.add_months("valid_to", -1) == F.lit(MONTHS[-1])

    def runs(of_length: Column) -> Column:
        return F.array(*[F.count_if(of_length & (F.col("months") == n)) for n in lengths])

    states = (state_runs(month_wide(spark, data_dir), MONTHS).where(F.col("valid_from") > F.lit(MONTHS[0]))
              .groupBy("state").agg(runs(~is_open).alias("ended"), runs(is_open).alias("open")))

    def total(counts: str, start: Column) -> Column:
        return F.aggregate(F.slice(counts, start, F.lit(len(lengths))), F.lit(0).cast("long"), lambda sum_, n: sum_ + n)

    rows = F.transform("ended", lambda ended, i: F.struct(
        (i + 1).alias("months"), (total("ended", i + 1) + total("open", i + 2)).alias("at_risk"), ended.alias("ended")))
    risks = states.select("state", F.filter(rows, lambda row: row["at_risk"] > 0).alias("rows"))
    survival = F.aggregate(F.slice("rows", 1, F.col("months")), F.lit(1.0),
                           lambda share, row: share * (1 - row["ended"] / row["at_risk"]))
    return (risks.select("state", "rows", F.inline("rows"))
            .select("state", "months", "at_risk", "ended", survival.alias("survival")))


def customer_month_panel(spark: SparkSession, data_dir: str, table: str = "customer_month_panel") -> DataFrame:
    """One row per customer and month of presence: state, time in it, balance, activity and attributes.

    Writes the panel table, replacing the previous one, and returns its scan.
    """
    states = customer_months(month_wide(spark, data_dir), MONTHS).select(
        "entity_id", "month", "state", F.col("prev_state").alias("previous_state"), F.col("run_length").alias("months_in_state"))
    balances = (month_rows(spark, data_dir).groupBy("entity_id", F.col("reporting_date").alias("month"))
                .agg(latest_balance(F.lit(True)).alias("balance")))
    payment = F.col("event_type") == "PAYMENT"
    events = distinct_events(read_table(spark, data_dir, "activity_log").where("event_ts is not null")
                             .select("event_id", "entity_id", "event_ts", "event_type", "amount"))
    activity = (events.groupBy("entity_id", F.trunc("event_ts", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(payment).alias("payments"),
                     F.sum(F.when(payment, F.col("amount"))).alias("paid")))
    customers = read_table(spark, data_dir, "entities").select("entity_id", "region", "primary_product")
    panel = (states.join(balances, ["entity_id", "month"], "left").join(activity, ["entity_id", "month"], "left")
             .join(customers, "entity_id", "left").fillna(0, ["events", "payments"]))
    return save_table(panel.select("entity_id", "month", "state", "previous_state", "months_in_state", "balance", "events",
                                   "payments", "paid", "region", "primary_product"), table)
