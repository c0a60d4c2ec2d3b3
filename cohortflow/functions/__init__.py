"""Column expressions: shares, labels, node keys, unit scaling and dates.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and take part in whole-stage code generation.
"""

from cohortflow.functions.expressions import (
    compact_date,
    gap_label,
    half_even_share,
    node_key,
    node_label,
    scale_units,
    shift_date,
    split_node_key,
)

__all__ = ["compact_date", "gap_label", "half_even_share", "node_key", "node_label", "scale_units",
           "shift_date", "split_node_key"]
