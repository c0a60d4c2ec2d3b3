"""Stage stacking, adjacent-stage pairs and weighted links with shares.

All adjacent stage pairs come from one scan: every input row emits one
struct per pair through ``inline``, and a single aggregation groups them.
The link table is an aggregate whose size depends on the number of states,
not on the input, so the windows over it are cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import half_even_share, is_integral
from cohortflow.operators.lookup import sized_broadcast

Aggregate = str | Callable[[Column], Column]


def _mean(c: Column) -> Column:
    return F.avg(c)


# Named link aggregates. ``sum`` and ``prod`` of an all-NULL group give the
# empty sum and product (0 and 1); ``std`` and ``var`` are sample statistics.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long")),
    "prod": lambda c: F.coalesce(F.product(c), F.lit(1.0)),
    "count": lambda c: F.count(c),
    "size": lambda c: F.count(F.lit(1)),
    "nunique": lambda c: F.count_distinct(c),
    "mean": _mean,
    "median": lambda c: F.median(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "std": lambda c: F.stddev_samp(c),
    "var": lambda c: F.var_samp(c),
}


# Aggregates that depend on the order of rows.
ORDERED = {"first": F.min_by, "last": F.max_by}


def resolve_aggregate(agg: Aggregate, order: str | None = None) -> Callable[[Column], Column]:
    """A named aggregate, or the caller's ``Column -> Column`` function.

    ``first`` and ``last`` take the non-NULL value at the lowest and highest
    ``order``, a column with distinct values.
    """
    if callable(agg):
        return agg
    if agg in ORDERED:
        if order is None:
            raise ValueError(f"{agg!r} needs an order column")
        return lambda c: ORDERED[agg](c, F.when(c.isNotNull(), F.col(order)))
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; known: {sorted(AGGREGATES)}")
    return AGGREGATES[agg]


def stack_stages(df: DataFrame, stages: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and stage: ``*keep, stage_idx, state``; NULLs kept."""
    return df.select(*keep, F.posexplode(F.array(*[F.col(c).cast("string") for c in stages]))
                     .alias("stage_idx", "state"))


def stage_pairs(df: DataFrame, stages: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row and adjacent stage pair.

    Columns: ``stage_idx`` (of the source stage), ``source_state``,
    ``target_state`` and the ``carry`` columns.
    """
    if len(stages) < 2:
        raise ValueError("need at least two stages")
    structs = [F.struct(F.lit(i).alias("stage_idx"),
                        F.col(stages[i]).cast("string").alias("source_state"),
                        F.col(stages[i + 1]).cast("string").alias("target_state"),
                        *[F.col(c) for c in carry])
               for i in range(len(stages) - 1)]
    return df.select(F.inline(F.array(*structs)))


def pair_values(df: DataFrame, source: str, target: str, measure: str,
                agg: Aggregate = "sum") -> DataFrame:
    """Aggregate ``measure`` by one (source, target) pair of columns."""
    fn = resolve_aggregate(agg)
    return (df.groupBy(F.col(source).alias("source_state"), F.col(target).alias("target_state"))
            .agg(fn(F.col(measure)).alias("value")))


def link_values(df: DataFrame, stages: Sequence[str], measure: str,
                agg: Aggregate = "sum", by: Sequence[str] = (), order: str | None = None) -> DataFrame:
    """Aggregate ``measure`` per observed link between adjacent stages.

    Only observed pairs appear. The aggregate applies to the input rows as
    given, so repeated paths each count. ``order`` is the column that
    ``first`` and ``last`` go by.
    """
    fn = resolve_aggregate(agg, order)
    pairs = stage_pairs(df, stages, carry=list(dict.fromkeys([*by, measure, *([order] if order else [])])))
    keys = [*by, "stage_idx", "source_state", "target_state"]
    return pairs.groupBy(*keys).agg(fn(F.col(measure)).alias("value"))


def with_link_shares(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add node totals and shares to a link table.

    ``source_total``/``target_total`` sum ``value`` over links of the same
    stage pair with the same source/target; ``pair_total`` over all its
    links. Node shares are rounded half-even to two decimals, the link share
    (transition rate) to a whole percent; a zero divisor gives NULL.
    """
    integral = is_integral(links.schema["value"].dataType)
    stage = [*by, "stage_idx"]
    w_src = Window.partitionBy(*stage, "source_state")
    w_tgt = Window.partitionBy(*stage, "target_state")
    w_pair = Window.partitionBy(*stage)
    out = links.withColumns({
        "source_total": F.sum("value").over(w_src),
        "target_total": F.sum("value").over(w_tgt),
        "pair_total": F.sum("value").over(w_pair),
    })
    return out.withColumns({
        "source_pct": half_even_share("source_total", "pair_total", 2, integral),
        "target_pct": half_even_share("target_total", "pair_total", 2, integral),
        "link_pct": half_even_share("value", "source_total", 0, integral),
    })


def with_link_rate(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add only the transition rate ``link_pct`` (whole percent, half-even)."""
    integral = is_integral(links.schema["value"].dataType)
    w_src = Window.partitionBy(*by, "stage_idx", "source_state")
    return links.withColumn(
        "link_pct", half_even_share(F.col("value"), F.sum("value").over(w_src), 0, integral))


def hide_links(links: DataFrame, hidden: DataFrame) -> DataFrame:
    """Drop links matching a (stage_idx, source_state, target_state) rule.

    NULL matches NULL. Apply after shares are computed so that the remaining
    links keep their totals and rates.
    """
    rules = sized_broadcast(hidden.select(
        F.col("stage_idx").cast("int").alias("__h_stage"),
        F.col("source_state").alias("__h_src"),
        F.col("target_state").alias("__h_tgt")).distinct())
    cond = ((links["stage_idx"] == rules["__h_stage"])
            & links["source_state"].eqNullSafe(rules["__h_src"])
            & links["target_state"].eqNullSafe(rules["__h_tgt"]))
    return links.join(rules, cond, "left_anti")

