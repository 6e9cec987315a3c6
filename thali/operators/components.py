"""Connected components of a link table, without collecting it anywhere.

Alternates the "large star" and "small star" rewrites: every round each node
hands its neighbours over to the smallest neighbour it knows, which keeps the
components and shortens all paths, so the number of rounds grows with the
logarithm of the longest chain. Rounds go on until every node has just one
link, to a node that has none of its own to a smaller one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_stars(links: DataFrame) -> bool:
    """Whether each node either has one link to a smaller node or is such a smaller node."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` that has a link.

    ``edges`` has two columns of one orderable type; direction, repeated rows
    and self-links don't matter and rows with a NULL end are ignored. The
    component is named by its smallest node. No edges give no rows.
    """
    links = edges.toDF("a", "b").where("a <> b").distinct().checkpoint()
    finished = False
    while not finished:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        finished = _all_stars(links)
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
