"""Connected components of accounts linked through shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.session import work_root


def connected_components(edges: DataFrame, node: str = "node", via: str = "via") -> DataFrame:
    """Label every node of a bipartite graph (node - via) with its component's smallest node.

    Min-label propagation: a ``via`` value takes the smallest label of its
    nodes, then each node takes the smallest label of its ``via`` values.
    Each round is two map-side combined aggregations and two joins against
    one-row-per-key tables, so a ``via`` value shared by a large share of the
    nodes does not form pairs.  Rounds continue until no label changes.  The loop runs on the driver only to test
    convergence (a count of changed labels); lineage is cut with reliable
    checkpoints in the shared checkpoint folder.
    """
    work_root(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct().checkpoint(eager=True)
    labels = e.groupBy("n").agg(F.min("n").alias("label"))
    # Labels only decrease, so the loop ends; it runs until nothing changes,
    # never capped.
    while True:
        via_label = e.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        new = e.join(via_label, "v").groupBy("n").agg(F.min("vl").alias("label2"))
        step = labels.join(new, "n", "left").select(
            "n", F.col("label").alias("old"), F.least("label", F.coalesce("label2", "label")).alias("label")
        )
        # Pointer jumping: a label is itself a node, so take the label's label
        # too (one row per key on the right, no pairs); rounds shrink from the
        # path length to about its logarithm.
        jump = step.select(F.col("n").alias("ln"), F.col("label").alias("ll"))
        nxt = step.join(jump, step.label == jump.ln, "left").select(
            "n",
            F.least("label", F.coalesce("ll", "label")).alias("label"),
            (F.least("label", F.coalesce("ll", "label")) < F.col("old")).alias("changed"),
        ).checkpoint(eager=True)
        changed = nxt.filter("changed").limit(1).count()
        labels = nxt.select("n", "label")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def shared_value_clusters(pairs: DataFrame, min_size: int = 2) -> DataFrame:
    """Accounts linked through shared values, for components of at least ``min_size`` accounts."""
    comp = connected_components(pairs, "account", "value")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").filter(F.col("cluster_size") >= min_size).select(
        "account", F.col("component").alias("cluster_id"), "cluster_size"
    )
