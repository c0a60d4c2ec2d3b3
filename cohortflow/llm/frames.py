"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import warehouse_root


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder that the driver and all executors can reach.

    It lies below ``spark.checkpoint.dir``; where the cluster names none,
    below the warehouse, which is shared as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{(root or f'{warehouse_root(spark)}/_scratch').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved_folder(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write an intermediate table once to shared storage; the table read back, and its folder."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to shared storage and read it back.

    Later steps then start from files that survive lost executors, and read
    only the columns they use.
    """
    return saved_folder(df, name)[0]


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
