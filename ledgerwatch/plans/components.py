"""Connected components of a large undirected graph with DataFrame joins.

Labels start as the vertex ids.  Each round takes, for every vertex, the
smallest label among itself and its neighbours, then jumps pointers (a
vertex adopts the label of its label), which roughly halves path lengths per
round.  Rounds repeat until no label changes, so chains of any length end in
the component's smallest id.  Every round is checkpointed to the session's
checkpoint folder, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of ``edges`` with the smallest vertex id of its component.

    Returns (vertex, component).  Labels only ever get smaller, so the rounds end.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u != v")
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = both.checkpoint(eager=True)
    labels = (both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
              .withColumnRenamed("u", "vertex")).checkpoint(eager=True)
    while True:
        # Smallest label among each vertex's neighbours.
        hood = (both.join(labels.withColumnRenamed("vertex", "v"), "v")
                .groupBy("u").agg(F.min("label").alias("nbr")))
        step = (labels.join(hood.withColumnRenamed("u", "vertex"), "vertex", "left")
                .select("vertex", F.least("label", F.coalesce("nbr", "label")).alias("label")))
        # Pointer jumping: adopt the label of the current label.
        jump = step.alias("s").join(step.alias("p"), F.col("s.label") == F.col("p.vertex"), "left") \
            .select(F.col("s.vertex").alias("vertex"),
                    F.least(F.col("s.label"), F.coalesce(F.col("p.label"), F.col("s.label")))
                    .alias("label"))
        new = jump.checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "vertex")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
