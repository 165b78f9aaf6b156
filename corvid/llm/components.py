"""Connected components of a link table, by randomised contraction.

Every round each node moves onto the neighbour (or itself) with the smallest hash of that
round; links between merged nodes go away. A fresh hash order per round makes the number of
nodes fall by a constant factor whatever the ids look like, so long chains need only
logarithmically many rounds. Rounds are plain aggregates and joins between checkpointed
tables, which Spark can split when one node has a large share of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    Links have no direction; repeated links, links of a node to itself and links with a null
    end are allowed and change nothing (a node with only such links doesn't appear).
    """
    checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u != v")
    open_links = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    placed = open_links.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    turn = 0
    while not open_links.isEmpty():
        turn += 1
        order = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("h"), F.col(name).alias("id"))
        moves = (open_links.groupBy("u").agg(F.min(order("v")).alias("best"))
                 .select(F.col("u").alias("old"), F.least(F.col("best"), order("u"))["id"].alias("new")).checkpoint())
        placed = (placed.join(moves, F.col("root") == F.col("old"), "left")
                  .select("node", F.coalesce("new", "root").alias("root")).checkpoint())
        open_links = (open_links.join(moves, F.col("u") == F.col("old")).select(F.col("new").alias("u"), "v")
                      .join(moves, F.col("v") == F.col("old")).select("u", F.col("new").alias("v"))
                      .where("u != v").distinct().checkpoint())
    smallest = placed.groupBy("root").agg(F.min("node").alias("component")).checkpoint()
    return placed.join(smallest, "root").select("node", "component")
