"""Connected components by union-find in tasks, whose forests are then joined.

A task merges all links that it holds, and passes on one link for each vertex
at most.  Links that fit in one task are done with that; otherwise rounds over
the whole cluster join the tasks' forests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.plans.components import connected_components
from ledgerwatch.session import scratch_path

LINKS_PER_TASK = 250_000


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vertex with the smallest one that the task's links join it to."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = above[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            above[high] = low
    yield pa.record_batch({"vertex": pa.array(above, pa.int64()), "component": pa.array(map(root, list(above)), pa.int64())})


def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Every vertex of ``links`` (a, b; two different whole numbers) with the smallest vertex of its component.

    Returns (vertex, component); no links give no rows.
    """
    spark = links.sparkSession
    tasks = -(-links.count() // links_per_task) or 1
    path = scratch_path(spark, "forest")
    links.select("a", "b").coalesce(tasks).mapInArrow(_merge, "vertex long, component long").write.parquet(path)
    forest = spark.read.schema("vertex long, component long").parquet(path)
    return forest if tasks == 1 else connected_components(forest, "vertex", "component")
