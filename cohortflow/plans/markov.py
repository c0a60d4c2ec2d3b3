"""Markov-chain views of segment movement, pooled over the months of 2024."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import markov as K
from cohortflow.operators import monthly as M
from cohortflow.operators.paths import stage_names
from cohortflow.plans.monthly import MONTHS, month_wide


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled month-to-month transition matrix over the four main segments."""
    pairs = M.consecutive_pairs(month_wide(spark, data_dir), MONTHS)
    return K.pooled_probabilities(pairs)


def steady_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of customers per main segment under the pooled matrix."""
    return K.steady_state(transition_probabilities(spark, data_dir))


def segment_forecast(spark: SparkSession, data_dir: str, horizons: int = 6) -> DataFrame:
    """December 2024 main-segment counts projected one to six months ahead."""
    stages = stage_names(len(MONTHS))
    steps = [F.struct(F.col(a).alias("source_state"), F.col(b).alias("target_state"), F.lit(False).alias("latest"))
             for a, b in pairwise(stages)]
    latest = F.struct(F.col(stages[-1]).alias("source_state"), F.lit(None).cast("string").alias("target_state"),
                      F.lit(True).alias("latest"))
    moves = (month_wide(spark, data_dir).select(F.inline(F.array(*steps, latest)))
             .where(F.col("source_state").isin(K.MAIN_STATES)
                    & (F.col("latest") | F.col("target_state").isin(K.MAIN_STATES)))
             .groupBy("source_state", "target_state").agg(F.count(F.lit(1)).alias("customers")))
    return K.forecast(moves, dt.date(2025, 1, 1), horizons)
