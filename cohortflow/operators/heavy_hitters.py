"""Frequent items with a bounded error, from Spark's frequent-items sketch.

Each task summarises its rows in a sketch of fixed size, and the sketches are
merged, so neither memory nor the shuffle grows with the number of distinct
items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch with room for m items is off by at most this over m, as a share of all rows.
_SKETCH_ERROR = 3.5


def frequent_items(df: DataFrame, columns: Sequence[str], min_share: float, max_error: float) -> DataFrame:
    """Items (value tuples of ``columns``, NULL included) whose estimated count
    reaches ``min_share`` of all rows, with the estimate as ``weight``.

    An estimate is never below the true count, and above it by at most
    ``max_error`` of all rows, which must be less than half of ``min_share``.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be above 0 and less than half of min_share")
    tracked = math.ceil(_SKETCH_ERROR / max_error)
    # No more items than this can reach the share, even with estimates that are too high.
    most = math.ceil(1 / (min_share - max_error))
    # JSON leaves NULL fields out, so it tells NULL from every text.
    found = df.select(F.to_json(F.struct(*columns)).alias("item")).agg(
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("items"), F.count(F.lit(1)).alias("rows"))
    fields = df.select(*columns).schema
    return (found.select("rows", F.inline("items").alias("item", "weight"))
            .where(F.col("weight") >= F.col("rows") * F.lit(min_share))
            .select(F.from_json("item", fields).alias("item"), "weight").select("item.*", "weight"))
