"""Path jobs over the raw monthly snapshots.

A customer's raw state at a stage is the greatest non-NULL segment (code-point
order) among its rows dated exactly that stage's first-of-month; rows on other
dates never supply a state. Segments are used exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import paths as P
from cohortflow.operators import transitions as T
from cohortflow.operators.recode import recode_columns
from cohortflow.sources.catalog import save_table
from cohortflow.sources.tables import read_table

# The six reporting months of the flow report, June to November 2024.
FLOW_MONTHS = P.month_starts(dt.date(2024, 6, 1), 6)
# The twelve reporting months of 2024.
YEAR_MONTHS = P.month_starts(dt.date(2024, 1, 1), 12)
FLOW_STAGES = P.stage_names(6)
YEAR_STAGES = P.stage_names(12)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_snapshots")


def cohort_paths(spark: SparkSession, data_dir: str, table: str = "cohort_paths") -> DataFrame:
    """Customers per six-month path for customers holding a segment in June.

    Writes the path table (replacing the previous one) and returns its scan.
    """
    paths = P.cohort_paths(_snapshots(spark, data_dir), FLOW_MONTHS)
    return save_table(paths, table)


def population_paths(spark: SparkSession, data_dir: str,
                     table: str = "population_paths") -> DataFrame:
    """Customers per six-month path for every customer, late joiners included.

    Writes the path table (replacing the previous one) and returns its scan.
    """
    paths = P.population_paths(_snapshots(spark, data_dir), FLOW_MONTHS)
    return save_table(paths, table)


def label_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's June-November path with missing months labelled."""
    wide = P.pivot_states(_snapshots(spark, data_dir), FLOW_MONTHS)
    return P.label_gaps(wide, FLOW_STAGES)


def pivot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with its raw segment in each month of 2024."""
    return P.pivot_states(_snapshots(spark, data_dir), YEAR_MONTHS)


def count_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per full twelve-month raw history of 2024, NULL months included."""
    return P.count_paths(pivot_snapshots(spark, data_dir), YEAR_STAGES)


def never_moved_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the June cohort that keeps its June segment through November."""
    wide = P.cohort_wide(_snapshots(spark, data_dir), FLOW_MONTHS)
    stable = F.lit(True)
    for c in FLOW_STAGES[1:]:
        stable = stable & F.coalesce(F.col(c) == F.col("s0"), F.lit(False))
    return (wide.groupBy(F.col("s0").alias("start_state"))
            .agg(F.count(F.lit(1)).alias("cohort"),
                 F.count(F.when(stable, 1)).alias("stable"))
            .withColumn("share", F.col("stable") / F.col("cohort")))


def cohort_links_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """June-cohort links split by each customer's primary product.

    Both join sides hold one row per customer, so the join has no hot key
    even when one customer id owns a large share of the raw snapshots.
    """
    wide = P.cohort_wide(_snapshots(spark, data_dir), FLOW_MONTHS)
    ent = read_table(spark, data_dir, "entities").select("entity_id", F.col("primary_product").alias("product"))
    joined = wide.join(ent, "entity_id", "left")
    pairs = T.stage_pairs(joined, FLOW_STAGES, carry=["product"])
    return (pairs.groupBy("product", "stage_idx", "source_state", "target_state")
            .agg(F.count(F.lit(1)).alias("customers")))


def cohort_paths_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """June-cohort six-month paths counted per customer region.

    The region comes from the customer record; customers without a record or
    with no region form the NULL group. This is the source of regional path
    exports. Both join sides hold one row per customer.
    """
    wide = P.cohort_wide(_snapshots(spark, data_dir), FLOW_MONTHS)
    ent = read_table(spark, data_dir, "entities").select("entity_id", "region")
    return P.count_paths(wide.join(ent, "entity_id", "left"), ["region", *FLOW_STAGES])


def snapshot_flow_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(links, nodes) of the June-cohort flow graph built from the snapshots.

    Cohort paths as in ``cohort_paths``, stage values recoded with the active
    rules, then the same graph as the one built from the exported paths:
    totals, shares, rates, node ids in catalog order, hidden links removed
    from the links. Lets a report compare the exports with their source.
    """
    from cohortflow.operators.graph import build_flow_graph
    from cohortflow.sources.tables import PATH_STAGE_NAMES
    paths = P.cohort_paths(_snapshots(spark, data_dir), FLOW_MONTHS)
    recoded = recode_columns(paths, FLOW_STAGES, read_table(spark, data_dir, "recode_rules"))
    return build_flow_graph(recoded, dict(zip(FLOW_STAGES, PATH_STAGE_NAMES)), "weight", "sum",
                            state_order=read_table(spark, data_dir, "segment_catalog"),
                            hidden_links=read_table(spark, data_dir, "hidden_links"))


def flow_links_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of the June-cohort flow graph built from the snapshots."""
    return snapshot_flow_graph(spark, data_dir)[0]


def flow_nodes_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes (value, stage share, id, label) of the June-cohort flow graph
    built from the snapshots."""
    nodes = snapshot_flow_graph(spark, data_dir)[1]
    return nodes.select("node_id", "stage_idx", "stage", "state", "value", "stage_total", "pct", "label")


def segment_flow_report(spark: SparkSession, data_dir: str, prefix: str = "segment_flow") -> DataFrame:
    """Monthly report: raw snapshots to cohort paths, recoded paths, links and nodes.

    Writes four tables (``{prefix}_paths``, ``_paths_recoded``, ``_links``,
    ``_nodes``), each replaced on rerun; every step reads the table written
    before it, which also keeps each stage's lineage short. Returns the links.
    """
    from cohortflow.operators.nodes import node_values
    paths = save_table(P.cohort_paths(_snapshots(spark, data_dir), FLOW_MONTHS), f"{prefix}_paths")
    rules = read_table(spark, data_dir, "recode_rules")
    recoded = save_table(recode_columns(paths, FLOW_STAGES, rules), f"{prefix}_paths_recoded")
    links = T.with_link_rate(T.link_values(recoded, FLOW_STAGES, "weight", "sum"))
    links = save_table(links.select("stage_idx", "source_state", "target_state", "value", "link_pct"),
                       f"{prefix}_links")
    save_table(node_values(links), f"{prefix}_nodes")
    return links


def population_flow_chart(spark: SparkSession, data_dir: str, prefix: str = "population_flow") -> DataFrame:
    """Nodes of the flow of all customers, ready to draw: value, label, color and position.

    Writes the tables ``{prefix}_nodes`` and ``{prefix}_links`` (without hidden
    links), each replaced on a rerun, and returns the nodes.
    """
    from cohortflow.operators import nodes as N
    from cohortflow.operators.graph import FlowSettings, graph_of_links
    from cohortflow.sources.tables import PATH_STAGE_NAMES
    catalog = read_table(spark, data_dir, "segment_catalog")
    paths = recode_columns(P.population_paths(_snapshots(spark, data_dir), FLOW_MONTHS), FLOW_STAGES,
                           read_table(spark, data_dir, "recode_rules"))
    links, nodes = graph_of_links(T.link_values(paths, FLOW_STAGES, "weight", "sum"), PATH_STAGE_NAMES, FlowSettings(
        state_order=catalog, hidden_links=read_table(spark, data_dir, "hidden_links")))
    places = N.node_offsets(nodes, len(FLOW_STAGES)).select("node_id", "x", "y")
    save_table(links.select("stage_idx", "source_id", "target_id", "value", "link_pct"), f"{prefix}_links")
    return save_table(N.with_colors(nodes, catalog).join(places, "node_id").select(
        "node_id", "stage_idx", "stage", "state", "value", "pct", "label", "color", "x", "y"), f"{prefix}_nodes")
