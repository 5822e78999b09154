"""Connected components of a large undirected graph, as DataFrame joins.

Every node starts labelled with itself; labels only decrease, and the loop ends
when a round changes nothing, with every node labelled by the smallest node of
its component.  The label table is checkpointed to the shared checkpoint
folder, so the lineage (and a lost executor's recomputation) stays one round
long.
"""

from pyspark.sql import DataFrame, functions as F


def _next_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: the smallest label among a node's neighbours is offered to
    the node and to the node whose label it carries, then every node takes its
    label's own label.  Offers are reduced to one per node before they are
    joined, so a node with very many edges costs one row."""
    offers = (edges.join(labels, edges["dst"] == labels["node"])
              .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("offer")))
    offered = (labels.join(offers, "node", "left")
               .select("node", "label", F.least("label", F.coalesce("offer", "label")).alias("offer")))
    passed_on = offered.groupBy(F.col("label").alias("node")).agg(F.min("offer").alias("passed"))
    taken = (offered.join(passed_on, "node", "left")
             .select("node", F.col("label").alias("old"), F.least("offer", F.coalesce("passed", "offer")).alias("taken")))
    ahead = taken.select(F.col("node").alias("taken"), F.col("taken").alias("ahead"))
    return (taken.join(ahead, "taken", "left")
            .select("node", F.least("taken", F.coalesce("ahead", "taken")).alias("label"), "old"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)`` where
    ``component`` is the smallest node of the node's component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        new = _next_labels(labels, both).checkpoint()
        labels = new.drop("old")
        if new.where(F.col("label") < F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
