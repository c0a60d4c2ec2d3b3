"""Parallel reads of a remote query over JDBC.

The query runs in the remote database as an aliased subquery. With a
partition column, Spark opens ``num_partitions`` connections, each reading
one stride of ``[lower_bound, upper_bound)``; the bounds only divide the
work, so rows outside them (and NULL keys) are still read by the first and
last partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, query: str, *, properties: Mapping[str, str] | None = None,
                 column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int | None = None) -> dict[str, str]:
    """Reader options for a (possibly partitioned) remote query.

    Raises ``ValueError`` when a partition column comes without both bounds
    and the partition count, or when bounds come without a column.
    """
    opts = {"url": url, "dbtable": f"({query}) q"}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    parts = (lower_bound, upper_bound, num_partitions)
    if column is not None:
        if any(p is None for p in parts):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        if num_partitions < 1:
            raise ValueError("num_partitions must be at least 1")
        if lower_bound >= upper_bound:
            raise ValueError("lower_bound must be below upper_bound")
        opts.update(partitionColumn=column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    elif any(p is not None for p in parts):
        raise ValueError("bounds and num_partitions need a partition column")
    if fetch_size is not None:
        opts["fetchsize"] = str(fetch_size)
    return opts


def read_jdbc(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """Read the rows of ``query`` through JDBC; see ``jdbc_options``."""
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kwargs)).load()
