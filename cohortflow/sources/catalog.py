"""Catalog tables whose content changes all at once.

New rows always go to a new folder, a version, below the session's warehouse.
The catalog then points at it with a single change, for a whole table or for a
partition. A job that stops at any moment leaves the old rows or the new ones,
whatever runs next, and running readers keep the files they began with.

Earlier versions are not deleted. They stay until they are cleared from the
warehouse's ``_versions`` folder; ``version_of`` names the one in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import held, warehouse_root

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def new_version(spark: SparkSession, name: str) -> str:
    """A folder for new rows of table ``name``."""
    return f"{warehouse_root(spark)}/_versions/{name.replace('.', '/')}/{uuid.uuid4().hex}"


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def version_of(spark: SparkSession, name: str) -> str:
    """The folder that table ``name`` reads."""
    return _described(spark, name)["Location"]


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def replace_rows(df: DataFrame, name: str) -> DataFrame:
    """Give the existing table ``name``, without partitions, the rows of ``df``, which may be read from it."""
    spark = df.sparkSession
    folder = new_version(spark, name)
    df.select(*spark.table(name).columns).write.format(_described(spark, name)["Provider"]).save(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    return refresh_table(spark, name)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet",
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return a scan of it.

    A table that has partitions, or gets other columns, is built under another
    name first. It then takes the old one's place in two changes of the
    catalog; a job stopped between them leaves no table, and its rerun makes it.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if (exists and not partition_by and not properties and not partition_columns(spark, name)
            and _described(spark, name).get("Provider") == fmt and _columns(spark.table(name)) == _columns(df)):
        return replace_rows(df, name)
    made = f"{name}__{uuid.uuid4().hex[:10]}"
    writer = df.write.format(fmt).option("path", new_version(spark, name))
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(made)
    for key, value in (properties or {}).items():
        set_table_property(spark, made, key, value)
    drop_table(spark, name)
    spark.sql(f"ALTER TABLE {made} RENAME TO {name}")
    return refresh_table(spark, name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Make the next scan of ``name`` see files changed by another writer."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    return table_properties(spark, name).get(key)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{key}' = '{value}')")


def _partition(values: Mapping[str, str | None]) -> str:
    """A partition in SQL."""
    quoted = {c: "NULL" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for c, v in values.items()}
    return f"PARTITION ({', '.join(f'`{c}` = {v}' for c, v in quoted.items())})"


def _partitions(spark: SparkSession, name: str) -> dict[str, str]:
    """Each partition of a table as its folder's name, and in SQL."""
    out = {}
    for (folder,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        pairs = (part.split("=", 1) for part in folder.split("/"))
        out[folder] = _partition({unquote(c): None if v == _NO_VALUE else unquote(v) for c, v in pairs})
    return out


def replace_partitions(df: DataFrame, name: str, recomputed: DataFrame | None = None) -> DataFrame:
    """Replace the partitions of table ``name`` that ``df`` has rows for, each at once.

    ``recomputed`` lists partitions that ``df`` covers; those it has no rows
    for are dropped. ``df`` may be read from the table.
    """
    spark = df.sparkSession
    columns = partition_columns(spark, name)
    folder, made = new_version(spark, name), f"{name}__{uuid.uuid4().hex[:10]}"
    (df.select(*spark.table(name).columns).write.format(_described(spark, name)["Provider"]).partitionBy(*columns)
     .option("path", folder).saveAsTable(made))
    known, written, emptied = _partitions(spark, name), _partitions(spark, made), set()
    if recomputed is not None:
        values = recomputed.select(*[F.col(c).cast("string") for c in columns]).distinct().collect()
        emptied = {_partition(row.asDict()) for row in values} - set(written.values())
    for part, sql in written.items():
        change = f"{sql} SET LOCATION" if part in known else f"ADD {sql} LOCATION"
        spark.sql(f"ALTER TABLE {name} {change} '{folder}/{part}'")
    for sql in emptied:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {sql}")
    drop_table(spark, made)
    return refresh_table(spark, name)


def pruned(rows: DataFrame, values: DataFrame) -> DataFrame:
    """``rows`` of a partitioned table, read only where a join with the few partition ``values`` can find any.

    The values of each column become literals, by which Spark selects partitions before it lists their files.
    """
    found = values.select(*[F.col(c).cast("string") for c in values.columns]).collect()
    for i, column in enumerate(values.columns):
        some = {r[i] for r in found}
        known = [F.lit(v).cast(rows.schema[column].dataType) for v in some if v is not None]
        rows = rows.where(F.col(column).isin(known) | (F.lit(None in some) & F.col(column).isNull()))
    return rows


def upsert_latest(updates: DataFrame, table: str, keys: list[str], order: list[str], partition_col: str,
                  properties: Mapping[str, str] | None = None, touched: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` into ``table`` by ``keys``, keeping the greatest row by
    ``order`` (NULL lowest).

    Only the partitions (values of ``partition_col``) that the updates touch
    are read and rewritten. Keeping the greatest row is idempotent, so a rerun
    after a stop at any point gives the same table. ``properties`` are set on a new table.
    A caller that knows which partitions the updates touch gives their values as ``touched``.
    """
    from cohortflow.operators.latest import latest_rows
    from cohortflow.operators.lookup import sized_broadcast
    spark = updates.sparkSession
    columns = updates.columns
    if not spark.catalog.tableExists(table):
        latest = latest_rows(updates, keys, order, columns).select(*columns)
        return save_table(latest, table, partition_by=[partition_col], properties=properties)
    if touched is None:
        touched = held(updates.select(partition_col).distinct())
    current = pruned(spark.table(table).select(*columns), touched).join(sized_broadcast(touched), partition_col, "left_semi")
    return replace_partitions(latest_rows(current.unionByName(updates), keys, order, columns), table)


def add_new_rows(rows: DataFrame, name: str, key: str, partition_by: str) -> DataFrame:
    """Add the rows whose ``key`` view ``name`` doesn't hold yet, all at once, and return its scan.

    The view reads a table partitioned by ``partition_by``. Each call makes a
    new table: partitions that ``rows`` fall into are written again, the others
    are taken over as the files they are. Then the view is pointed at it with a
    single change, so a stop leaves all old rows or all new ones. Rows with the
    same key must be copies of each other. The first call creates the view.
    """
    spark = rows.sparkSession
    made, columns = f"{name}__{uuid.uuid4().hex[:10]}", rows.columns
    old = table_property(spark, name, "rows_in") if spark.catalog.tableExists(name) else None
    if old is not None:
        # One value per partition, as the catalog lists them; as literals they prune the scan.
        values = [r[0] for r in rows.select(partition_by).distinct().collect()]
        touched = F.col(partition_by).isin([v for v in values if v is not None])
        if None in values:
            touched = touched | F.col(partition_by).isNull()
        rows = rows.unionByName(spark.table(old).where(touched))
    (rows.dropDuplicates([key]).hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by)
     .option("path", new_version(spark, name)).saveAsTable(made))
    if old is not None:
        written = _partitions(spark, made)
        for folder, sql in _partitions(spark, old).items():
            if folder not in written:
                # The partition's own folder is listed before that of the table.
                about = spark.sql(f"DESCRIBE TABLE EXTENDED {old} {sql}").collect()
                files = next(r["data_type"] for r in about if r["col_name"] == "Location")
                spark.sql(f"ALTER TABLE {made} ADD {sql} LOCATION '{files}'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('rows_in' = '{made}') AS "
              f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {made}")
    if old is not None:
        drop_table(spark, old)
    return refresh_table(spark, name)
