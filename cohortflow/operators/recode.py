"""Whole-value recoding of state labels.

A value equal to a rule's raw value is replaced by the canonical value; any
other value, including one that merely contains a raw value or differs in
case or white space, is left alone. Rows are never merged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.lookup import active_renames, sized_broadcast


def recode_columns(df: DataFrame, columns: Sequence[str], rules: DataFrame) -> DataFrame:
    """Apply the active rename ``rules`` to each of ``columns`` of ``df``.

    Each column is matched with one left join against the (size-checked,
    broadcast) rename table, so the big side is never shuffled.
    """
    renames = sized_broadcast(active_renames(rules))
    out = df
    order = df.columns
    for c in columns:
        r = renames.select(F.col("raw_value").alias("__raw"), F.col("canonical_value").alias("__canon"))
        out = (out.join(r, out[c] == r["__raw"], "left")
               .withColumn(c, F.coalesce(F.col("__canon"), F.col(c)))
               .drop("__raw", "__canon"))
    return out.select(*order)


def replace_values(df: DataFrame, mapping: Mapping[str, str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Replace exact whole-cell matches in the string columns of ``df``.

    ``mapping`` is a small literal dictionary given by the caller; NULL cells
    stay NULL.
    """
    targets = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in targets:
            e = c
            for raw, canon in mapping.items():
                e = F.when(c == F.lit(raw), F.lit(canon)).otherwise(e)
            exprs.append(e.alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)
