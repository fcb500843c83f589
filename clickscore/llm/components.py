"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (left, right); a component is named by its smallest node.

    Each step hangs a node's neighbours on the smallest node it knows of, which
    about halves the remaining paths, so the rounds grow with the logarithm of the
    longest chain. A step needs a minimum per node and one join, both of which
    Spark combines or splits for nodes with very many links. Every round is
    stored in the shared folder. Links with a null end are ignored, and repeated
    links and links of a node to itself do no harm.
    """
    high, low = F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    known = links.where(F.col("left").isNotNull() & F.col("right").isNotNull())
    nodes = written(known.select(high, low).distinct(), "links")
    edges, state = nodes.where("high > low"), None
    while True:
        both = edges.union(edges.select("low", "high"))
        lowest = written(both.groupBy("high").agg(F.least(F.min("low"), "high").alias("first")), "lowest")
        edges = written(both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("first").alias("low")).distinct(), "large-star")
        lowest = written(edges.groupBy("high").agg(F.min("low").alias("first")), "lowest")
        moved = F.when(F.col("low") == F.col("first"), F.col("high")).otherwise(F.col("low"))
        edges = written(edges.join(lowest, "high").select(moved.alias("high"), F.col("first").alias("low")).distinct(), "small-star")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    alone = nodes.where("high = low").select("low").union(edges.select("low")).distinct()
    own = alone.join(edges.select(F.col("high").alias("low")), "low", "left_anti")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(own.select("low", "low"))
