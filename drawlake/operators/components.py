"""Connected components of a bipartite graph by iterative minimum-label propagation.

Nodes on the ``node`` side are linked when they share a ``via`` value (a retailer shares a
farmer with another retailer). Each round moves labels one hop across the edges with two
grouped minimums, lets every node adopt its label's own label (pointer jumping, so long
chains shrink geometrically), then checkpoints the labels to the shared checkpoint folder so the lineage
stays one round deep and a lost executor only recomputes the current round. The loop ends
when no label changes, so the result is exact. Nodes, shared values and labels that hold a large
share of the rows are joined without being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.joins import frequent_keys, join_lookup
from drawlake.session import checkpoint_dir


def connected_components(edges: DataFrame, node: str, via: str,
                         max_rounds: int | None = None) -> DataFrame:
    """Return (``node``, component) where component is the smallest node of its component.

    ``edges`` holds (node, via) pairs; only nodes with at least one edge appear.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    links = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    links = links.checkpoint()
    labels = links.select("n").distinct().select("n", F.col("n").alias("label")).checkpoint()
    rounds = 0
    n_links, n_nodes = links.count(), labels.count()
    often_n, often_v = frequent_keys(links, "n", n_links), frequent_keys(links, "v", n_links)
    while True:
        rounds += 1
        via_label = join_lookup(links, labels, "n", often_n).groupBy("v").agg(F.min("label").alias("vl"))
        proposed = join_lookup(links, via_label, "v", often_v).groupBy("n").agg(F.min("vl").alias("pl"))
        hooked = (labels.join(proposed, "n", "left")
                  .select("n", F.least("label", F.coalesce("pl", "label")).alias("label")).checkpoint())
        # Pointer jumping: take the label of the label, halving long chains each round.
        jumps = hooked.select(F.col("n").alias("label"), F.col("label").alias("next"))
        updated = (join_lookup(hooked, jumps, "label", frequent_keys(hooked, "label", n_nodes))
                   .select("n", F.least("label", "next").alias("label")).checkpoint())
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "n")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
