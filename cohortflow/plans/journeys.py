"""Typical journeys of customers through the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.paths import stage_names
from cohortflow.operators.typical import most_common, typical_rows, with_types
from cohortflow.plans.monthly import MONTHS, month_wide
from cohortflow.session import reuse
from cohortflow.sources.catalog import save_table

# Journey types that a reader of the report can still tell apart.
JOURNEY_TYPES = 8


def journey_types(spark: SparkSession, data_dir: str, table: str = "journey_type_summary") -> DataFrame:
    """Each customer's journey type: the typical year, out of eight, that differs from its own in the fewest months.

    A month of absence counts as a state of its own. Customers are counted per
    distinct journey first, and the types are found on those counts. Writes
    the types, with their typical journey ``s0`` to ``s11`` and number of
    customers, to ``table``, replacing the previous ones.
    """
    stages = stage_names(len(MONTHS))
    customers = month_wide(spark, data_dir).where(F.coalesce(*stages).isNotNull())
    journeys = reuse(customers.groupBy(*stages).agg(F.count(F.lit(1)).alias("customers")))
    typical = typical_rows(journeys, stages, "customers", JOURNEY_TYPES)
    save_table(most_common(with_types(journeys, stages, typical, "journey_type"), stages, "customers", "journey_type"), table)
    journeys.unpersist()
    return with_types(customers, stages, typical, "journey_type").select("entity_id", "journey_type")
