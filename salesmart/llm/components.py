"""Connected components of links between ids, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.shared import stored


def components(links: DataFrame) -> DataFrame:
    """For every linked id (``id``) the least id it can reach (``component``).

    ``links`` has two id columns, ``a`` and ``b``. Each round hangs an id's
    larger neighbours, then its smaller ones, on the least of them, until only
    stars around the least ids are left. Groups of any size are summed with
    partial minima, so none meets in one task.
    """
    least = lambda edges: edges.groupBy("a").agg(F.min("b").alias("low"))
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.join(least(both).select("a", F.least("a", "low").alias("low")), "a").where("b > a")
        large = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = least(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
