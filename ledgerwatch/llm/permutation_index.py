"""Nearest neighbours through a permutation index.

A vector is represented by its nearest pivots, in order.  Vectors that are
close order the pivots alike, so the footrule distance of two such orders (how
far each pivot moved) stands in for their own distance.  Every block of the
index posts its vectors in one inverted file per pivot; a query reads the files
of its own pivots, ranks what it meets there by footrule, and compares only the
best with the original vectors.

Equal vectors are indexed once, with the smallest ids that share them, so a
vector that makes up a third of the table is one entry.  Blocks of queries meet
blocks of the index; each pair of blocks is a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import scratch_path

PIVOTS = 256
# Pivots in a vector's order, and the share of a block that is compared in full (at least LEAST rows).
ORDERED = 64
SHARE, LEAST = 0.12, 200
INDEX_BLOCK, QUERY_BLOCK = 4096, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return flat / np.sqrt((flat / (peak := np.abs(flat).max(1, keepdims=True))) ** 2 @ np.ones((flat.shape[1], 1))) / peak


def _orders(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    near = units @ pivots.T
    few = min(ORDERED, len(pivots))
    some = np.argpartition(-near, few - 1, axis=1)[:, :few]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


class Block:
    """Inverted files of one block: for each pivot, the rows that have it in their order, and its place there."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.rows, self.few = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.row, self.place = by_pivot // self.few, by_pivot % self.few
        self.cuts = np.searchsorted(flat[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of each row's order from ``order``; a pivot missing from one side counts as just past its end."""
        gain = np.zeros(self.rows)
        for place, pivot in enumerate(order.tolist()):
            a, b = self.cuts[pivot], self.cuts[pivot + 1]
            gain[self.row[a:b]] += (self.few - place) + (self.few - self.place[a:b]) - np.abs(self.place[a:b] - place)
        return self.few * (self.few + 1) - gain


def _search(index: pa.Table, queries: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """The best entries of one block for each query of another."""
    found: tuple[list, list, list] = ([], [], [])
    if len(index) and len(queries):
        have, ask = _unit(index["vector"].combine_chunks()), _unit(queries["vector"].combine_chunks())
        block, orders = Block(_orders(have, pivots), len(pivots)), _orders(ask, pivots)
        most = min(len(have), max(LEAST, k + 1, int(SHARE * len(have))))
        for i, order in enumerate(orders):
            near = np.argpartition(block.footrule(order), most - 1)[:most]
            score = have[near] @ ask[i]
            best = np.flatnonzero(score >= np.partition(score, -min(k + 1, most))[-min(k + 1, most)] - 1e-12)
            found[0].append(np.full(len(best), i))
            found[1].append(near[best])
    if not found[0]:
        return pa.table({"query": queries["entry"][:0], "entry": index["entry"][:0]})
    return pa.table({"query": queries["entry"].take(pa.array(np.concatenate(found[0]))),
                     "entry": index["entry"].take(pa.array(np.concatenate(found[1])))})


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays of numbers in double precision."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows nearest by cosine to each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns (query_id, rank, vec_id, score), nearest first and ties by the
    smaller vec_id; a row isn't its own neighbour.  Vectors that are null, zero
    or hold null or non-finite components, and rows without an id, take no
    part.  All vectors must have the same length.  Of repeated ids, one row
    for each different vector counts.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    path = scratch_path(spark, "vectors")
    # Of equal vectors, the k + 1 smallest ids can be anyone's neighbours.
    ranked = rows.groupBy("vector", "vec_id").agg(F.max("asks").alias("asks"))
    order = Window.partitionBy("vector").orderBy("vec_id")
    (ranked.withColumn("nth", F.row_number().over(order)).where(F.col("asks") | (F.col("nth") <= k + 1))
     .withColumn("entry", F.xxhash64("vector")).write.parquet(path))
    rows = spark.read.parquet(path)
    entries = rows.where("nth = 1").select("entry", "vector")
    n = entries.count()
    pivots = entries.orderBy("entry").limit(PIVOTS).toArrow()["vector"].combine_chunks()
    if not n:
        return spark.createDataFrame([], f"query_id {vectors.schema['vec_id'].dataType.simpleString()}, rank int, vec_id long, score double")
    points = spark.sparkContext.broadcast(_unit(pivots))
    asking = rows.where("asks").select("entry", "vector").distinct()
    index_blocks, query_blocks = -(-n // INDEX_BLOCK), -(-asking.count() // QUERY_BLOCK) or 1
    blocks = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    left = entries.withColumn("i", F.pmod("entry", F.lit(index_blocks)).cast("int")).withColumn("q", blocks(query_blocks))
    right = asking.withColumn("q", F.pmod("entry", F.lit(query_blocks)).cast("int")).withColumn("i", blocks(index_blocks))
    pairs = left.groupBy("i", "q").cogroup(right.groupBy("i", "q")).applyInArrow(
        lambda a, b: _search(a, b, points.value, k), "query long, entry long")

    asked = rows.where("asks").select(F.col("entry").alias("query"), F.col("vec_id").alias("query_id"))
    vector = rows.where("nth = 1")
    scored = (pairs.join(vector.select("entry", F.col("vector").alias("b")), "entry")
              .join(vector.select(F.col("entry").alias("query"), F.col("vector").alias("a")), "query")
              .select("query", "entry", cosine(F.col("a"), F.col("b")).alias("score")))
    scored = scored.withColumn("r", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("r") <= k + 1).drop("r")
    near = rows.where(F.col("nth") <= k + 1).select("entry", "vec_id")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(scored.join(near, "entry"), "query").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
