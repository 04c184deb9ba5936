"""Connected components of links between rows, by alternating star contraction.

Every round joins and aggregates the remaining links, so no component is ever
gathered in one task.  Rounds are written to the shared state folder, which cuts
the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.sources.storage import new_location


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared state folder and read back."""
    path = new_location(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``links`` may hold either direction, repeats, links of a node to itself and
    nulls; the last two link nothing.  Returns ``node`` and ``root`` for every
    node that has a link to another one.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = found
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        far = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = far.groupBy("u").agg(F.min("v").alias("low"))
        near = far.join(low, "u")
        edges = stored(
            near.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(near.select("u", "low")).distinct(),
            "links",
        )
