"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node in ``links`` (columns ``a`` and ``b``); the root is the smallest node reached.

    Each round a node takes the smallest root among its neighbours and then
    its root's root, so chains shorten by half; rounds end when no root
    changes. Every round is written to shared storage.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links").toDF("node", "next")
    roots = saved(both.groupBy("node").agg(F.least("node", F.min("next")).alias("root")), "roots")
    while True:
        near = (both.join(roots.toDF("next", "seen"), "next").groupBy("node").agg(F.min("seen").alias("seen"))
                .join(roots, "node").select("node", F.col("root").alias("old"), F.least("root", "seen").alias("root")))
        near = saved(near, "roots")
        if near.where("root <> old").isEmpty():
            return near.select("node", "root")
        above = near.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = saved(near.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")
