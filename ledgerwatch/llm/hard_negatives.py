"""Hard negatives: vectors of another label that score nearly as high as an anchor's own positives.

Scores are inner products, so long vectors score high and a search by angle
alone would miss them.  Vectors are therefore met in buckets of falling length.
In a bucket, an anchor needs only vectors within a certain angle; from its
largest coordinates follow the ranges in which theirs must lie, and sorted lists
of each coordinate give the vectors within all ranges.  These are scored
exactly.  What an anchor has found so far narrows the ranges, and lets it skip
buckets of short vectors altogether.

Anchors are taken in blocks, and each block meets all vectors, in ``STRIPES``
tasks that read them as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import scratch_path

STRIPES, ANCHOR_BLOCK, BUCKET = 16, 8192, 4096
# Coordinates whose ranges are intersected, and the share of a bucket above which scoring all of it is cheaper.
FOCUS, WORTH = 6, 0.3
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


class Bucket:
    """Vectors of similar length, with a sorted list of each coordinate of their directions."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids, self.labels = batch["id"].to_numpy(), batch["label"].to_numpy()
        self.vectors = _matrix(batch["vector"], width)
        lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(1))
        self.longest = float(lengths.max())
        self.units = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.lists = np.take_along_axis(self.units, self.order, 0)
        # Products of smaller numbers are exact as floats, which are faster.
        self.largest = int(np.abs(self.vectors).max(initial=0)) * width
        self.floats = self.vectors.astype(float)

    def within(self, unit: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Rows whose coordinates allow at least ``cosine`` with the direction ``unit``."""
        if cosine <= 0:
            return slice(None)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        angle, spread = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(angle + spread, np.pi)) - 1e-9, np.cos(np.maximum(angle - spread, 0)) + 1e-9
        cuts = [(np.searchsorted(self.lists[:, f], a), np.searchsorted(self.lists[:, f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        best = min(range(len(cuts)), key=lambda k: cuts[k][1] - cuts[k][0])
        if cuts[best][1] - cuts[best][0] > WORTH * len(self.ids):
            return slice(None)
        rows = self.order[slice(*cuts[best]), focus[best]]
        values = self.units[np.ix_(rows, focus)]
        return rows[((values >= low) & (values <= high)).all(1)]

    def scores(self, rows: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        if self.largest * int(np.abs(anchor).max(initial=0)) < 2**53:
            return (self.floats[rows] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor


class Search:
    """One anchor's best finds so far: per window of scores, the ``k`` highest."""

    def __init__(self, anchor: int, label: int, vector: np.ndarray, low: list[int], high: list[int], k: int):
        self.anchor, self.label, self.vector, self.k = anchor, label, vector, k
        self.length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        self.low, self.high = low, high
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in low]

    def meet(self, bucket: Bucket, same: bool) -> None:
        least, reach = min(self.low), self.length * bucket.longest
        if least > reach * (1 + 1e-9):
            return
        rows = bucket.within(self.vector / max(self.length, 1e-300), least * (1 - 1e-9) / reach if least > 0 else 0.0)
        scores, ids = bucket.scores(rows, self.vector), bucket.ids[rows]
        fits = ((bucket.labels[rows] == self.label) == same) & (ids != self.anchor) & (scores >= least)
        scores, ids = scores[fits], ids[fits]
        for w, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            some = (scores >= low) & (scores <= high)
            if some.any():
                have, names = np.append(self.found[w][0], scores[some]), np.append(self.found[w][1], ids[some])
                if len(have) >= self.k:
                    self.low[w] = int(np.partition(have, -self.k)[-self.k])
                    have, names = have[keep := have >= self.low[w]], names[keep]
                best = np.lexsort((names, -have))[: self.k]
                self.found[w] = have[best], names[best]


def _search(batches: Iterator[pa.RecordBatch], width: int, k: int, same: bool) -> Iterator[pa.RecordBatch]:
    searches: list[Search] = []
    for batch in batches:
        asks = batch["low"].is_valid().to_numpy(zero_copy_only=False)
        new = batch.filter(pa.array(asks))
        for row, vector in zip(new.select(["id", "label", "low", "high"]).to_pylist(), _matrix(new["vector"], width), strict=True):
            searches.append(Search(row["id"], row["label"], vector, row["low"], row["high"], k))
        rest = batch.filter(pa.array(~asks))
        for a in range(0, len(rest), BUCKET):
            bucket = Bucket(rest.slice(a, BUCKET), width)
            for search in searches:
                search.meet(bucket, same)
    for s in searches:
        sizes = [len(scores) for scores, _ in s.found]
        yield pa.record_batch({
            "anchor": pa.array(np.full(sum(sizes), s.anchor)), "window": pa.array(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)),
            "id": pa.array(np.concatenate([ids for _, ids in s.found])), "score": pa.array(np.concatenate([scores for scores, _ in s.found]))})


def _best(anchors: DataFrame, rows: DataFrame, width: int, blocks: int, k: int, same: bool) -> DataFrame:
    """The ``k`` highest scores within each window of each anchor (id, label, vector, low, high), ties by smaller id.

    ``low`` and ``high`` are arrays, one window of scores each.  Returns
    (anchor, window, id, score, rank), of rows with the same label or of others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches, width, k, same)

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asks = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("stripe", each(STRIPES))
    have = (rows.select("id", "label", "vector", F.lit(None).cast("array<long>").alias("low"), F.lit(None).cast("array<long>").alias("high"), "length")
            .withColumn("block", each(blocks)).withColumn("stripe", F.pmod(F.hash("id"), F.lit(STRIPES))))
    # A block's anchors come first in each task, then the vectors from the longest to the shortest.
    stream = (asks.withColumn("length", F.lit(float("inf"))).unionByName(have)
              .repartition("block", "stripe").sortWithinPartitions("block", "stripe", F.col("low").isNull(), F.desc("length")))
    found = stream.groupBy("block", "stripe").applyInArrow(run, "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for each pair of an anchor and one of its positives.

    ``vectors`` holds (vec_id, embedding, label); anchors are the rows where
    ``is_anchor`` holds.  Components count as whole numbers, ``floor(scale * x)``,
    and a row's score is its inner product with the anchor.  An anchor's
    positives are the ``positives`` best other rows of its label.  The
    negatives of a pair are the ``negatives`` best rows of other labels whose
    score lies from ``least`` to ``most`` percent of the positive's.  Higher
    scores come first, ties by smaller vec_id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Rows with a null in vec_id, label or vector, or a
    component that isn't finite, take no part.  Of rows that share a vec_id,
    the one with the smallest label and vector counts.  Short vectors count as
    if filled up with zeros; an empty table gives no rows.  Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    path, found = scratch_path(spark, "vectors"), scratch_path(spark, "positives")
    (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
     .select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"),
             F.coalesce(is_anchor, F.lit(False)).alias("asks"))
     .groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select("id", "row.*", "asks")
     .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).write.parquet(path))
    rows = spark.read.parquet(path)
    size = rows.agg(F.max(F.size("vector")).alias("width"), F.count_if("asks").alias("anchors")).first()
    width, blocks = size["width"] or 0, -(-size["anchors"] // ANCHOR_BLOCK) or 1

    anchors = rows.where("asks").select("id", "label", "vector")
    whole_range = [F.array(F.lit(v).cast("long")).alias(n) for n, v in (("low", LOWEST), ("high", HIGHEST))]
    _best(anchors.select("*", *whole_range), rows, width, blocks, positives, True).write.parquet(found)
    # A negative's hundredfold lies between least and most times the positive's score, in whole numbers; none does below zero.
    pairs = (spark.read.parquet(found).where("score >= 0").select(
        F.col("anchor").alias("id"), F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                              F.expr(f"(score * {least} + 99) div 100").alias("low"),
                                              F.expr(f"score * {most} div 100").alias("high")).alias("pair"))
             .groupBy("id").agg(F.sort_array(F.collect_list("pair")).alias("pairs")))
    asks = anchors.join(pairs, "id").select("id", "label", "vector", F.col("pairs.low").alias("low"), F.col("pairs.high").alias("high"))
    best = _best(asks, rows, width, blocks, negatives, False)
    return (best.withColumnsRenamed({"id": "negative_id", "score": "negative_score", "anchor": "id"}).join(pairs, "id")
            .withColumn("pair", F.get("pairs", "window"))
            .select(F.col("id").alias("anchor_id"), "pair.positive_id", "rank", "negative_id", "pair.positive_score", "negative_score"))
