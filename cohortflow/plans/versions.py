"""What was known when: restated months, versions of a customer's state, and exports next to their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators.paths import count_paths, label_gaps, pivot_states, FIRST_NEXT_LABEL
from cohortflow.operators.recode import recode_columns
from cohortflow.plans.monthly import month_rows
from cohortflow.plans.paths import FLOW_MONTHS, FLOW_STAGES
from cohortflow.sources.catalog import save_table
from cohortflow.sources.tables import PATH_STAGE_COLUMNS, read_table

# A row loaded this many days after its reporting date or later is a late one.
LATE_DAYS = 15


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month, state as first reported and state as known now.

    The first state comes from the rows that were not late, NULL if they give
    none. Both come from one aggregation over a customer's rows of the month.
    """
    in_time = F.col("loaded_at") < F.date_add("reporting_date", LATE_DAYS).cast("timestamp_ntz")
    states = (month_rows(spark, data_dir).groupBy("entity_id", F.col("reporting_date").alias("month"))
              .agg(F.max(F.when(in_time, F.col("segment"))).alias("first_state"), F.max("segment").alias("final_state")))
    return (states.where("final_state is not null").groupBy("month", "first_state", "final_state")
            .agg(F.count(F.lit(1)).alias("customers")))


def segment_versions(spark: SparkSession, data_dir: str, table: str = "segment_versions") -> DataFrame:
    """Every state that was the known one for a customer's month, and from when to when.

    A month's state is the greatest one loaded so far. So a state is known from
    its first load on, until a greater one is loaded; if one was there before,
    it never is. Writes the version table, replacing the previous one.
    """
    loads = (month_rows(spark, data_dir).where("segment is not null")
             .groupBy("entity_id", F.col("reporting_date").alias("month"), F.col("segment").alias("state"))
             .agg(F.min("loaded_at").alias("known_from")))
    greater = (Window.partitionBy("entity_id", "month").orderBy(F.desc("state"))
               .rowsBetween(Window.unboundedPreceding, -1))
    versions = loads.withColumn("known_to", F.min("known_from").over(greater)).where(
        "known_to is null or known_from < known_to")
    return save_table(versions.select("entity_id", "month", "known_from", "known_to", "state"), table)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported customers per population, region and path, next to those counted in the snapshots.

    A path found on one side only has 0 on the other. Customers are pivoted
    once for both populations: the cohort is the part with a state in June,
    where the labels of both agree. Then counts from both sides are stacked and
    summed, which matches NULL with NULL.
    """
    rules = read_table(spark, data_dir, "recode_rules")
    regions = read_table(spark, data_dir, "entities").select("entity_id", "region")
    wide = pivot_states(read_table(spark, data_dir, "segment_snapshots"), FLOW_MONTHS)
    labelled = label_gaps(wide.withColumn("in_june", F.col("s0").isNotNull()), FLOW_STAGES, next_label_at={0: FIRST_NEXT_LABEL})
    counted = count_paths(labelled.join(regions, "entity_id", "left"), ["in_june", "region", *FLOW_STAGES], "recomputed")
    populations = F.when(F.col("in_june"), F.array(F.lit("all"), F.lit("cohort"))).otherwise(F.array(F.lit("all")))
    stages = [F.col(c).alias(s) for c, s in zip(PATH_STAGE_COLUMNS, FLOW_STAGES, strict=True)]
    exported = (read_table(spark, data_dir, "path_extracts").groupBy("population", "region", *stages)
                .agg(F.sum("cnt").alias("exported")))
    both = counted.withColumn("population", F.explode(populations)).drop("in_june").unionByName(exported, allowMissingColumns=True)
    sides = [F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("exported", "recomputed")]
    return (recode_columns(both, FLOW_STAGES, rules).groupBy("population", "region", *FLOW_STAGES).agg(*sides)
            .withColumn("difference", F.col("exported") - F.col("recomputed")))
