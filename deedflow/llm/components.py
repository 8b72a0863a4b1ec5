"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.workspace import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Every node with an edge, and the smallest node of its component: ``node``, ``root``.

    ``edges`` has long columns ``a`` and ``b``. Each round hangs all neighbours of a node
    on the smallest one near it, first the larger and then the smaller neighbours, until
    only stars around each component's smallest node are left. That takes about as many
    rounds as the logarithm of the longest path. Nothing is gathered per node but a
    minimum, so a node may have any number of edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select("u", "v").union(now.select(F.col("v").alias("u"), "v")).distinct().toDF("node", "root")
        before = state
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = smaller.union(least).distinct().checkpoint()
