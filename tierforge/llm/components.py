"""Connected components of a graph given as links, without gathering it anywhere.

Alternates two steps until the links no longer change. In the first, every node
links its larger neighbours to the smallest node next to it; in the second, its
smaller neighbours. The links then form stars around the smallest node of each
component, after a number of rounds that grows with the logarithm of the graph.
Minimums are combined before the shuffle, and a node with very many links is
only ever one side of a join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.config import checkpoint_dir


def _star(links: DataFrame) -> DataFrame:
    """Links each ``dst`` to the smallest ``dst`` of the same ``src``, and ``src`` too."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.withColumn("least", F.least("src", "least"))
    moved = links.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).where("src <> dst").distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("sum")).first()
    return row["n"], row["sum"]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that ``links`` connects to another.

    ``links`` has ``src`` and ``dst``; direction, repeats and links of a node to
    itself make no difference, and links with a NULL end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("least"))
        larger = (both.where("dst > src").join(least, "src")
                  .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())
        links = _star(larger).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
