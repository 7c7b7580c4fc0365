"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(pairs: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node, at the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every linked node with the smallest node it reaches.

    ``links`` has two columns of one orderable type; rows with nulls and loops
    are ignored.  Returns ``(node, component)`` for every node that is not its
    component's smallest.  Alternates the large-star and small-star steps of
    Kiveris et al. (2014): each aggregates before it shuffles, so a node with
    very many links stays cheap, and the number of rounds is logarithmic.
    ``save`` materialises a round, which cuts the lineage.
    """
    a, b = links.columns
    stars = save(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.withColumnRenamed("other", "component")
        seen = state
        both = stars.union(stars.select("other", "node"))
        large = (
            _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        small = _star(large)
        small = small.select(F.explode(F.array(F.struct("other", "least"), F.struct(F.col("node").alias("other"), "least"))).alias("s"))
        stars = save(small.select(F.col("s.other").alias("node"), F.col("s.least").alias("other")).where("node != other").distinct())
