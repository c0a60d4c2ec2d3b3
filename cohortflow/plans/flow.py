"""Flow-graph jobs over the exported path tables (June-cohort paths).

Stages are the six monthly columns ``seg_jun .. seg_nov``; ``cnt`` is the
number of customers on a path. Before building the graph, stage values are
recoded with the active whole-value rename rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.expressions import node_key, ntz_literal, scale_units, split_node_key
from cohortflow.operators import nodes as N
from cohortflow.operators import transitions as T
from cohortflow.operators.recode import recode_columns
from cohortflow.operators.graph import FlowSettings, graph_of_links
from cohortflow.sources.catalog import save_table
from cohortflow.sources.tables import PATH_STAGE_COLUMNS as STAGES
from cohortflow.sources.tables import PATH_STAGE_NAMES as STAGE_NAMES
from cohortflow.sources.tables import cohort_extracts, read_table

NODE_COLUMNS = ["node_id", "stage_idx", "stage", "state", "value", "stage_total", "pct", "label"]


def recoded_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """June-cohort paths with every stage value recoded, and their summed ``cnt``.

    Extract rows are first summed per distinct raw path:
    every job reading this only sums ``cnt`` afterwards, so this is exact,
    and the renames then touch one row per distinct path instead of one per
    exported row. The number of distinct paths is bounded by the state
    vocabulary, not by the number of customers or extracts.
    """
    rules = read_table(spark, data_dir, "recode_rules")
    paths = cohort_extracts(spark, data_dir).groupBy(*STAGES).agg(F.sum("cnt").alias("cnt"))
    return recode_columns(paths, STAGES, rules)


def recoded_links(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Customers per link of the June-cohort paths, with both states recoded.

    Links are summed with their raw states first, so the renames touch one
    row per distinct link.
    """
    raw = T.link_values(cohort_extracts(spark, data_dir), STAGES, "cnt", "sum", by=by)
    ends = ["source_state", "target_state"]
    return (recode_columns(raw, ends, read_table(spark, data_dir, "recode_rules"))
            .groupBy(*by, "stage_idx", *ends).agg(F.sum("value").alias("value")))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_catalog")


def flow_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The (links, nodes) of the June-cohort flow graph.

    Stages are the six monthly columns, the measure is the customer count,
    display order comes from the segment catalog, and the hidden-link rules
    are applied after shares are computed (nodes keep every state).
    """
    return graph_of_links(recoded_links(spark, data_dir), STAGE_NAMES, FlowSettings(
        state_order=_catalog(spark, data_dir), hidden_links=read_table(spark, data_dir, "hidden_links")))


def flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between adjacent stages with totals, shares, rates and node ids;
    links named by the hidden-link rules are left out afterwards."""
    return flow_graph(spark, data_dir)[0]


def flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (stage, state) node with value, stage share, id and label."""
    return flow_graph(spark, data_dir)[1].select(*NODE_COLUMNS)


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with their catalog priority and in-stage rank."""
    return flow_graph(spark, data_dir)[1]


def rank_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage's states in catalog display order, ranked 1..n."""
    return graph_nodes(spark, data_dir).select("stage_idx", "state", "priority", "rank")


def node_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node positions for drawing: x per stage, y stacked in display order."""
    nodes = graph_nodes(spark, data_dir)
    return N.node_offsets(nodes, len(STAGES))


def state_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One color per state of the cohort graph: catalog color or palette slot."""
    states = T.stack_stages(cohort_extracts(spark, data_dir), STAGES).select("state").distinct()
    recoded = recode_columns(states, ["state"], read_table(spark, data_dir, "recode_rules"))
    return N.state_attributes(recoded, _catalog(spark, data_dir))


def ordered_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible links in report order (stage, source, target; NULL last),
    numbered 1..n."""
    links = flow_links(spark, data_dir)
    w = Window.partitionBy("stage_idx").orderBy(
        F.col("source_state").asc_nulls_last(), F.col("target_state").asc_nulls_last())
    ranked = links.withColumn("__rank", F.row_number().over(w))
    out = N.with_global_ids(ranked, "__rank", "position", base=1)
    return out.select("position", "stage_idx", "source_state", "target_state", "value")


def pair_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by September and October state, exact labels, all cohort rows."""
    return T.pair_values(cohort_extracts(spark, data_dir), "seg_sep", "seg_oct", "cnt", "sum")


def transition_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exported balance per link: a non-additive link measure."""
    return T.link_values(cohort_extracts(spark, data_dir), STAGES, "balance_sum", "mean")


def first_last_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last known exported balance per link, by export date and then extract."""
    rows = cohort_extracts(spark, data_dir).withColumn("exported", F.struct("export_date", "extract_id"))
    pairs = T.stage_pairs(rows, STAGES, carry=["balance_sum", "exported"])
    ends = [T.resolve_aggregate(end, "exported")(F.col("balance_sum")).alias(f"{end}_value") for end in ("first", "last")]
    return pairs.groupBy("stage_idx", "source_state", "target_state").agg(*ends)


def count_spread(c: Column) -> Column:
    """Largest minus smallest value of a group: a caller-defined link aggregate."""
    return F.max(c) - F.min(c)


def custom_measure(spark: SparkSession, data_dir: str,
                   agg: Callable[[Column], Column] = count_spread) -> DataFrame:
    """Links weighted by a caller's aggregate, here the spread of ``cnt``."""
    return T.link_values(cohort_extracts(spark, data_dir), STAGES, "cnt", agg)


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct exact state over the six stages of all exported rows."""
    return T.stack_stages(read_table(spark, data_dir, "path_extracts"), STAGES).select("state").distinct()


def stack_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six stage columns stacked into (stage_idx, state), NULLs kept."""
    return T.stack_stages(read_table(spark, data_dir, "path_extracts"), STAGES,
                          keep=["extract_id", "cnt"]).select("extract_id", "stage_idx", "state", "cnt")


def qualify_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-qualified node keys ``STAGE_state`` for every exported row."""
    df = read_table(spark, data_dir, "path_extracts")
    return df.select("extract_id", *[node_key(STAGE_NAMES[i], c).alias(f"k{i}")
                                     for i, c in enumerate(STAGES)])


def split_node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each exported row's node keys and recover the state from them."""
    df = read_table(spark, data_dir, "path_extracts")
    keys = df.select("extract_id", F.posexplode(F.array(*[node_key(STAGE_NAMES[i], c)
                                                           for i, c in enumerate(STAGES)]))
                     .alias("stage_idx", "node_key"))
    return keys.withColumn("state", split_node_key("node_key"))


def scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported path counts written in thousands for report labels."""
    df = read_table(spark, data_dir, "path_extracts")
    return df.select("extract_id", "cnt", scale_units("cnt", 1_000).alias("cnt_label"))


def top_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest recoded cohort paths, ranked 1..k.

    A top-k report: weights are summed per path, then the k largest are taken
    with ties broken by the states in code-point order, NULL last.
    """
    df = recoded_cohort(spark, data_dir)
    paths = df.groupBy(*[F.col(c).alias(f"s{i}") for i, c in enumerate(STAGES)]).agg(
        F.sum("cnt").alias("weight"))
    order = [F.col("weight").desc()] + [F.col(f"s{i}").asc_nulls_last() for i in range(len(STAGES))]
    top = paths.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *[f"s{i}" for i in range(len(STAGES))], "weight")


def path_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts of every path prefix, depth 1 (June alone) to 6."""
    df = recoded_cohort(spark, data_dir).select(
        *[F.col(c).alias(f"s{i}") for i, c in enumerate(STAGES)], "cnt")
    n = len(STAGES)
    cols = [f"s{i}" for i in range(n)]
    rolled = df.rollup(*cols).agg(F.sum("cnt").alias("weight"), F.grouping_id().alias("__gid"))
    # grouping_id has a 1 bit for every rolled-up column; prefixes leave a
    # run of trailing ones, so depth = n - (number of rolled-up columns).
    depth = F.lit(n) - F.bit_count(F.col("__gid"))
    return (rolled.withColumn("depth", depth.cast("int")).where(F.col("depth") >= 1)
            .select("depth", *cols, "weight"))


def flow_links_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort links and transition rates computed separately per region."""
    return T.with_link_rate(recoded_links(spark, data_dir, by=("region",)), by=["region"]).select(
        "region", "stage_idx", "source_state", "target_state", "value", "link_pct")


def flow_graph_export(spark: SparkSession, data_dir: str,
                      refreshed_at: dt.datetime = dt.datetime(2024, 12, 6, 8, 0, 0),
                      nodes_table: str = "flow_graph_nodes",
                      links_table: str = "flow_graph_links") -> DataFrame:
    """Publish the graph: node and link tables stamped with one refresh time.

    Both tables are replaced on every run. Returns a scan of the node table.
    """
    stamp = ntz_literal(refreshed_at).alias("refreshed_at")
    links, nodes = flow_graph(spark, data_dir)
    save_table(links.select("*", stamp), links_table)
    return save_table(nodes.select(*NODE_COLUMNS, stamp), nodes_table)
