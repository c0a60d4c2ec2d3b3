"""Where jobs keep their tables, and how they reuse results.

Outputs are catalog tables stored under the session's warehouse folder, the
shared location the cluster configures for tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The folder where catalog tables of this session are stored."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a table written by this library, under the warehouse."""
    return f"{warehouse_root(spark)}/{name.replace('.', '/')}"


def reuse(df: DataFrame) -> DataFrame:
    """Compute an intermediate result once for several consumers.

    The result is persisted in memory and on local disk, keeping its lineage:
    a block lost with an executor is recomputed, which is safe because the
    intermediates passed here are deterministic aggregates. Long pipelines
    cut lineage instead by writing tables.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def held(few: DataFrame) -> DataFrame:
    """The rows of a small result, computed now and kept in the plans that use them."""
    return few.sparkSession.createDataFrame(few.toArrow())
