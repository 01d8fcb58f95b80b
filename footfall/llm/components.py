"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); nodes have one root if links connect them.

    In each round every node follows the neighbour with the least hash, twice,
    and links between nodes that met vanish. Hashes are in random order, so long
    chains shrink by a constant factor per round. No task holds a whole component.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = stored(nodes.withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("n"))
        here = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        hop = stored(least.select(F.col("a").alias("from"), F.least(F.col("n"), here)["b"].alias("to")), "hops")
        further = hop.select(F.col("from").alias("to"), F.col("to").alias("end"))
        hop = stored(hop.join(further, "to").select("from", "end"), "hops")
        roots = stored(
            roots.join(hop, F.col("root") == F.col("from"), "left").select("node", F.coalesce("end", "root").alias("root")), "roots"
        )
        a, b = hop.toDF("a", "new_a"), hop.toDF("b", "new_b")
        links = links.join(a, "a").join(b, "b").where("new_a <> new_b")
        links = stored(links.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    return roots
