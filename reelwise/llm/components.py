"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelwise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node that is linked to a smaller one; ``root`` is the smallest node
    it can reach.  Nodes that are themselves smallest, and unlinked ones, have no row.

    Every round points nodes at the smallest neighbour of their neighbours and passes leftover
    links on to the smaller ends, so the depth of chains falls by a factor a round.  Each round is
    checkpointed to the shared folder, which keeps the lineage short and survives lost executors.
    Null ends and self links are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    up = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
          .where("node <> `to`").distinct().checkpoint())
    while True:
        least = up.groupBy("node").agg(F.min("to").alias("low"), F.max("to").alias("high"))
        settled = least.where("low < high").isEmpty() and up.join(
            least.select(F.col("node").alias("to")), "to", "left_semi").isEmpty()
        if settled:
            return up.select("node", F.col("to").alias("root"))
        # Follow each link one step further down ...
        onward = least.select(F.col("node").alias("to"), F.col("low").alias("next"))
        lifted = up.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to")).distinct()
        # ... then keep a node's lowest link and hand the others to their own lower ends.
        lowest = lifted.groupBy("node").agg(F.min("to").alias("low"))
        up = (lifted.join(lowest, "node").select(
            F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("low").alias("to"))).distinct().checkpoint()
