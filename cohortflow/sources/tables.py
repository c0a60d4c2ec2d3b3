"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (rather than trusting each file's footer)
keeps column types stable across deliveries and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "segment_snapshots": (
        "entity_id BIGINT, reporting_date DATE, segment STRING, product STRING, "
        "branch_code STRING, balance DOUBLE, loaded_at TIMESTAMP_NTZ, source_file STRING"),
    "entities": (
        "entity_id BIGINT, opened_date DATE, region STRING, home_branch STRING, "
        "primary_product STRING, birth_year INT, risk_grade STRING, updated_at TIMESTAMP_NTZ"),
    "activity_log": (
        "event_id BIGINT, entity_id BIGINT, event_ts TIMESTAMP_NTZ, event_day STRING, "
        "event_type STRING, channel STRING, amount DOUBLE, note STRING, ingested_at TIMESTAMP_NTZ"),
    "path_extracts": (
        "extract_id BIGINT, export_date DATE, population STRING, region STRING, "
        "seg_jun STRING, seg_jul STRING, seg_aug STRING, seg_sep STRING, seg_oct STRING, "
        "seg_nov STRING, cnt BIGINT, balance_sum DOUBLE"),
    "segment_catalog": (
        "segment STRING, priority INT, color STRING, is_gap_label BOOLEAN, description STRING"),
    "recode_rules": "rule_id INT, raw_value STRING, canonical_value STRING, active BOOLEAN",
    "hidden_links": "rule_id INT, stage_idx INT, source_state STRING, target_state STRING",
}

# The six stage columns of an exported path table, June to November, in order.
PATH_STAGE_COLUMNS = ["seg_jun", "seg_jul", "seg_aug", "seg_sep", "seg_oct", "seg_nov"]
# Display names of those stages.
PATH_STAGE_NAMES = ["JUN", "JUL", "AUG", "SEP", "OCT", "NOV"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def cohort_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-extract rows of the June cohort population."""
    return read_table(spark, data_dir, "path_extracts").where("population = 'cohort'")
