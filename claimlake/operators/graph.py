"""Connected components of a large graph with DataFrame joins.

Min-label propagation with pointer jumping: every node starts with its own
id as label; each round a node takes the smallest label among itself and its
neighbours, then the label of its label. Each round is a join and a
group-by, checkpointed to the shared work folder so lineage stays short and
a lost executor only recomputes one round. The loop ends when no label
changes; the number of rounds grows with the logarithm of the diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.sources.catalog import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (taken as
    undirected). Returns ``id, component``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label", F.lit(None).alias("old"))
        # The label of the round before comes along, so that changes show without another join.
        best = labels.withColumn("old", F.col("label")).unionByName(offered)
        best = best.groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        hop = best.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = best.join(hop, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce("label_of_label", F.col("label"))).alias("label"), "old"
        )
        jumped = jumped.checkpoint(eager=True)
        changed = not jumped.filter(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.drop("old")
        if not changed:
            break
    return labels.withColumnRenamed("label", "component")
