"""Connected components of a graph given as a table of links.

Each round, every node joins its neighbour of lowest random priority, and the
links are redrawn between the joined nodes. That shrinks chains as fast as
stars, so the number of rounds grows with the logarithm of the longest chain.
No node's links are ever gathered in one place: neighbours are only compared by
a minimum, which Spark takes per task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.stored import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every linked node.

    Links have no direction. Repeated links and links of a node to itself
    change nothing; NULL ends are left out.
    """
    edges = stored(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct(),
        "links",
    )
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(steps))
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        lowest = F.min(F.struct(F.xxhash64("other", seed).alias("priority"), "other"))
        lower = F.col("lowest.priority") < F.xxhash64("node", seed)
        step = stored(
            ends.groupBy("node")
            .agg(lowest.alias("lowest"))
            .select("node", F.when(lower, F.col("lowest.other")).otherwise(F.col("node")).alias("joined")),
            "joined",
        )
        steps.append(step)
        for end in ("a", "b"):
            edges = edges.join(step, F.col(end) == F.col("node")).drop("node", end).withColumnRenamed("joined", end)
        edges = stored(
            edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Follow the rounds backwards: where a node went is known from where its successor went.
    known = steps[-1]
    for step in reversed(steps[:-1]):
        later = known.select(F.col("node").alias("was"), F.col("joined").alias("went"))
        known = stored(
            step.join(later, F.col("joined") == F.col("was"), "left").select("node", F.coalesce("went", "joined").alias("joined")), "joined"
        )
    smallest = known.groupBy(F.col("joined").alias("root")).agg(F.min("node").alias("component"))
    return known.join(smallest, F.col("joined") == F.col("root")).select("node", "component")
