"""Connected components of an edge table by minimum-label propagation.

Every node starts with its own label; each round sends labels along edges, keeps
the smallest per node (a partially aggregated ``min``, so a hub node costs no more
than any other) and then lets each node take its label's label (pointer jumping), so
long chains converge in a logarithmic number of rounds. Rounds stop when no label changes; labels are written to the
shared checkpoint folder each round so the lineage stays short and a lost executor
recomputes only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import freeze, freeze_path, remove_path


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, component)`` where the
    component is the smallest node (binary order) reachable from the node."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = freeze(both.where(F.col("src") != F.col("dst")).distinct(), "graph")
    spark = nodes.sparkSession
    labels, path = freeze_path(nodes.select("node").distinct().select("node", F.col("node").alias("label")), "graph")
    for _ in range(max_rounds):
        none = F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        sent = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), "label", none)
        own = labels.select("node", "label", F.col("label").alias("old"))
        merged = own.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        # Pointer jumping: a node also takes its label's own label, so chains shrink
        # geometrically instead of by one edge per round.
        hop = merged.select(F.col("node").alias("_via"), F.col("label").alias("_next"))
        jumped = merged.join(hop, merged.label == hop._via, "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_next"), F.col("label"))).alias("label"), "old"
        )
        updated, new_path = freeze_path(jumped, "graph")
        changed = not updated.where(F.col("label") != F.col("old")).isEmpty()
        updated = updated.drop("old")
        # The previous round's labels are no longer read by anything.
        remove_path(spark, path)
        labels, path = updated, new_path
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component")
