"""Table maintenance jobs: date-range deletes and reloads, refreshes, file
recoding and JDBC extracts.

Each job is safe to rerun: a second run leaves the same table, and a run
stopped at any point and started again ends with the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.dates import outside_range
from cohortflow.operators.recode import replace_values
from cohortflow.session import held
from cohortflow.sources.catalog import (add_new_rows, partition_columns, pruned, refresh_table, replace_partitions,
                                        replace_rows, save_table)
from cohortflow.sources.csv import read_csv, write_csv
from cohortflow.sources.jdbc import read_jdbc
from cohortflow.sources.tables import SCHEMAS

# Whole-value rename applied to exported path files: the long active label
# becomes its short form.
PATH_FILE_RENAMES = {"1-Active Customer": "1-Active"}


def _in_range_partitions(spark: SparkSession, table: str, column: str, start, end) -> list[str]:
    """Partition values of ``column`` lying in ``[start, end)``."""
    values = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    dtype = dict((f.name, f.dataType) for f in spark.table(table).schema.fields)[column]
    lo, hi = str(start), str(end)
    if dtype.simpleString() == "date":
        lo_d, hi_d = dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)
        return [v for v in values if v != "__HIVE_DEFAULT_PARTITION__"
                and lo_d <= dt.date.fromisoformat(v) < hi_d]
    return [v for v in values if v != "__HIVE_DEFAULT_PARTITION__" and lo <= v < hi]


def _bounds(spark: SparkSession, table: str, column: str, start, end) -> tuple[Column, Column]:
    dtype = spark.table(table).schema[column].dataType.simpleString()
    return F.lit(start).cast(dtype), F.lit(end).cast(dtype)


def _without_range(spark: SparkSession, table: str, column: str, start, end, fresh: DataFrame | None = None) -> DataFrame:
    """Remove a range from ``table``, and add the rows of ``fresh`` in the same step.

    Only the partitions to write again are read. They are found once and broadcast, being few
    enough for the catalog to list. A shuffle would put all rows of a partition into one task.
    """
    lo, hi = _bounds(spark, table, column, start, end)
    rows, parts = spark.table(table), partition_columns(spark, table)
    kept = rows.where(F.col(column).isNull() | outside_range(column, lo, hi))
    if not parts:
        return replace_rows(kept if fresh is None else kept.unionByName(fresh), table)
    touched = rows.where((F.col(column) >= lo) & (F.col(column) < hi)).select(*parts)
    if fresh is not None and column not in parts:
        # Partitioned by the range's own column, no fresh row shares a partition with a row that stays.
        touched = touched.union(fresh.select(*parts))
    touched = held(touched.distinct())
    same = [F.col(f"kept.{c}").eqNullSafe(F.col(f"touched.{c}")) for c in parts]
    kept = pruned(kept, touched).alias("kept").join(F.broadcast(touched.alias("touched")), same, "left_semi")
    return replace_partitions(kept if fresh is None else kept.unionByName(fresh), table, touched)


def delete_date_range(spark: SparkSession, table: str, column: str, start, end) -> DataFrame:
    """Remove rows with ``start <= column < end`` from catalog table ``table``.

    Rows with a NULL ``column`` stay. Bounds are compared with the column's
    own type, so compact text days compare as text. When ``column`` is the
    table's only partition column, whole partitions are dropped and nothing
    else is touched. Otherwise the rows that stay are written to a new folder,
    to which the table, or each partition that loses rows, is then pointed: a
    stop leaves it as it was or without the range, and any job may run next.
    Returns a scan of the table.
    """
    if partition_columns(spark, table) != [column]:
        return _without_range(spark, table, column, start, end)
    values = _in_range_partitions(spark, table, column, start, end)
    if values:
        data_schema = spark.table(table).drop(column).schema
        empty = f"no_rows_{uuid.uuid4().hex[:10]}"
        spark.createDataFrame([], data_schema).createOrReplaceTempView(empty)
        for v in values:
            # Overwriting the partition with no rows removes its files even
            # for an external table; the drop then removes it from the catalog.
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{v}') "
                      f"SELECT * FROM {empty}")
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{v}')")
        spark.catalog.dropTempView(empty)
    return refresh_table(spark, table)


def reload_date_range(spark: SparkSession, table: str, source: DataFrame, column: str,
                      start, end) -> DataFrame:
    """Replace ``[start, end)`` of ``table`` with the distinct rows of ``source``
    in that range.

    Exact repeats among the fresh rows collapse. The table, or each of its
    partitions, changes from the old rows to the fresh ones at once, so a run
    stopped anywhere can be started again.
    """
    lo, hi = _bounds(spark, table, column, start, end)
    fresh = source.where((F.col(column) >= lo) & (F.col(column) < hi)).distinct()
    return _without_range(spark, table, column, start, end, fresh.select(*spark.table(table).columns))


def load_activity(delivery: DataFrame, table: str) -> DataFrame:
    """Add a delivery of the activity log to ``table``, which files each event once, under its day.

    The day is that of the event's time as ``yyyyMMdd``, so late events join
    their own day; without a time it is the delivered day. Events that an
    earlier delivery brought change nothing. A stop leaves the table as before
    or as after the load. Returns its scan; a filter on ``event_day`` reads that day only.
    """
    delivered_day = F.nullif(F.replace("event_day", F.lit("-"), F.lit("")), F.lit(""))
    day = F.coalesce(F.date_format("event_ts", "yyyyMMdd"), delivered_day)
    return add_new_rows(delivery.withColumn("event_day", day), table, "event_id", "event_day")


def refresh_snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh the catalog's view of ``table`` and return a scan of it."""
    return refresh_table(spark, table)


def recode_path_file(spark: SparkSession, in_path: str, out_path: str,
                     renames: Mapping[str, str] = PATH_FILE_RENAMES) -> DataFrame:
    """Read an exported path CSV, rename whole cells of its text columns and
    write it back as CSV; returns the written file read back."""
    schema = SCHEMAS["path_extracts"]
    df = read_csv(spark, in_path, schema)
    write_csv(replace_values(df, renames), out_path)
    return read_csv(spark, out_path, schema)


def jdbc_extract(spark: SparkSession, url: str, table: str, *, source_table: str = "activity_log",
                 properties: Mapping[str, str] | None = None, fetch_size: int | None = None,
                 column: str | None = "event_id", lower_bound: int | None = 7_000_000_000_000,
                 upper_bound: int | None = 7_000_001_000_000, num_partitions: int | None = 8) -> DataFrame:
    """Copy payment events from a remote database into catalog table ``table``.

    The remote query selects the payment rows; the read is split in ranges of
    ``column``. Settings are validated before anything is read or written.
    """
    query = (f"SELECT event_id, entity_id, event_day, amount FROM {source_table} "
             f"WHERE event_type = 'PAYMENT'")
    df = read_jdbc(spark, url, query, properties=properties, column=column, lower_bound=lower_bound,
                   upper_bound=upper_bound, num_partitions=num_partitions, fetch_size=fetch_size)
    return save_table(df, table)
