"""What goes with a customer's moves: traits, offers, and counts for every combination of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators.asof import with_latest
from cohortflow.operators.monthly import consecutive_pairs, month_states_long
from cohortflow.operators.paths import stage_names
from cohortflow.plans.monthly import MONTHS, distinct_events, month_wide
from cohortflow.sources.catalog import save_table
from cohortflow.sources.tables import read_table

# Customer attributes whose link with leaving is measured.
TRAITS = ["region", "home_branch", "primary_product", "risk_grade", "birth_year"]
# Customer attributes of the count table, from the highest bit of its level to the lowest.
CUBE_TRAITS = ["region", "primary_product", "risk_grade"]
# A loan answers an offer clicked at most this long before it.
ANSWER_TIME = "INTERVAL '720' HOUR"


def exit_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits per customer trait, next to those expected from month and state alone.

    Each month of presence up to November is a case, and an exit if the
    customer is absent the month after. Its expected exit is the share of
    exits in its month and state. ``ratio`` above 1 marks customers who leave
    more often than that. Cases are counted per month, state and trait value
    first; every trait covers all cases, so the shares come from those counts.
    """
    customers = read_table(spark, data_dir, "entities").select("entity_id", *TRAITS)
    traits = F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS])
    wide = month_wide(spark, data_dir).join(customers, "entity_id", "left").withColumn("traits", traits)
    counts = (consecutive_pairs(wide, MONTHS, keep_absent_target=True, keep=["traits"])
              .select("month", "source_state", F.col("target_state").isNull().alias("is_exit"), F.inline("traits"))
              .groupBy("month", "source_state", "trait", "value")
              .agg(F.count(F.lit(1)).alias("cases"), F.count_if("is_exit").alias("exits")))
    alike = Window.partitionBy("month", "source_state", "trait")
    expected = F.col("cases") * F.sum("exits").over(alike) / F.sum("cases").over(alike)
    return (counts.withColumn("expected", expected).groupBy("trait", "value")
            .agg(*[F.sum(c).alias(c) for c in ("cases", "exits", "expected")])
            .withColumn("ratio", F.try_divide("exits", "expected")))


def offer_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer clicks per month and state, and the loans that followed them.

    A loan is credited to the customer's latest offer click before it, if that
    was at most 30 days earlier. Clicks and loans are summed per customer and
    month of the click before they meet the customer's states.
    """
    click = F.col("event_type") == "OFFER_CLICK"
    events = distinct_events(read_table(spark, data_dir, "activity_log")
                             .where("event_ts is not null and event_type in ('OFFER_CLICK', 'DISBURSEMENT')")
                             .select("event_id", "entity_id", "event_ts", "event_type", "amount"))
    loans = (with_latest(events, "entity_id", "event_ts", "event_id", click, "click")
             .where(f"event_ts - click.event_ts <= {ANSWER_TIME}")
             .groupBy("entity_id", "click").agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount"))
             .select("entity_id", F.col("click.event_ts").alias("event_ts"), F.lit(1).alias("answered"), "loans", "amount"))
    clicks = events.where(click).select("entity_id", "event_ts", F.lit(1).alias("clicks"))
    counts = ["clicks", "answered", "loans"]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts] + [F.sum("amount").alias("amount")]
    per_customer = (clicks.unionByName(loans, allowMissingColumns=True)
                    .groupBy("entity_id", F.trunc("event_ts", "month").alias("month")).agg(*sums))
    states = month_states_long(month_wide(spark, data_dir), MONTHS).select("entity_id", "month", "state")
    return per_customer.join(states, ["entity_id", "month"], "left").groupBy("month", "state").agg(*sums)


def segment_cube(spark: SparkSession, data_dir: str, table: str = "segment_cube") -> DataFrame:
    """Distinct customers by month, state, region, product and risk grade, with every subtotal.

    ``level`` tells which of them are totalled: the sum of 16 for month, 8 for
    state, 4 for region, 2 for product and 1 for risk grade. A customer gives
    one row to each month, each state and each pair of them that it was in,
    and one to the total. It has one value of each attribute, so the subtotals
    over attributes are plain sums, and no set of customers is ever built.
    Writes the count table, replacing the previous one.
    """
    stages = stage_names(len(MONTHS))
    state_type = "struct<level: int, month: date, state: string>"

    def place(level: int, month, state) -> Column:
        return F.struct(F.lit(level), F.lit(month), state).cast(state_type)

    none = F.lit(None)
    by_month = [F.when(F.col(s).isNotNull(), place(level, month, F.col(s) if level == 0 else none))
                for s, month in zip(stages, MONTHS, strict=True) for level in (0, 8)]
    states = F.array_distinct(F.array_compact(F.array(*stages)))
    places = F.concat(F.array_compact(F.array(*by_month, place(24, None, none))),
                      F.transform(states, lambda state: place(16, None, state)))
    customers = read_table(spark, data_dir, "entities").select("entity_id", *CUBE_TRAITS)
    given = ["level", "month", "state"]
    counts = (month_wide(spark, data_dir).where(F.coalesce(*stages).isNotNull()).join(customers, "entity_id", "left")
              .select(*CUBE_TRAITS, F.inline(places)).groupBy(*given, *CUBE_TRAITS).agg(F.count(F.lit(1)).alias("customers")))
    subsets = [[t for i, t in enumerate(CUBE_TRAITS) if not totalled >> i & 1] for totalled in range(2 ** len(CUBE_TRAITS))]
    # The attributes stand last, so the grouping id is their part of the level.
    cube = (counts.groupingSets([[*given, *subset] for subset in subsets], *given, *CUBE_TRAITS)
            .agg(F.grouping_id().cast("int").alias("totalled"), F.sum("customers").alias("customers")))
    return save_table(cube.select((F.col("level") + F.col("totalled")).alias("level"), "month", "state", *CUBE_TRAITS,
                                  "customers"), table)
