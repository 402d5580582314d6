"""Weighted rendezvous (highest-random-weight) placement of records on shards.

Every shard draws a pseudo-random score from the record's key, and the record
goes to the shard with the highest score.  A shard's draws do not depend on
how many other shards there are, so one more shard only takes records over:
none moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import scratch_path

# Draws are this many bits wide, which a double holds exactly.
DRAW_BITS = 52


def _scored(key: Column, shard: Column, weight: Column) -> Column:
    draw = F.pmod(F.xxhash64(key, shard.cast("int")), F.lit(1 << DRAW_BITS))
    return F.struct((-weight / F.log((draw + 0.5) / (1 << DRAW_BITS))).alias("score"),
                    shard.cast("int").alias("shard"))


def choose_shard(key: Column, weights: Sequence[float]) -> Column:
    """Struct (score, shard) of the winning shard; a share of keys in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    table = F.array(*[F.lit(float(w)) for w in weights])
    shards = F.sequence(F.lit(0), F.lit(len(weights) - 1))
    return F.array_max(F.transform(shards, lambda i: _scored(key, i, F.get(table, i))))


def place_records(docs: DataFrame, weights: Sequence[float], grown_weight: float = 1.0) -> DataFrame:
    """Place every document on a shard and number the rows of each shard.

    Returns (doc_id, size, text_crc32, shard, slot, grown_shard); ``size`` is
    the text's UTF-8 bytes plus 16, ``slot`` numbers a shard's rows from 0
    without gaps, and ``grown_shard`` is the place after adding one shard of
    ``grown_weight``.  Rows with the same doc_id share a shard but have slots
    of their own.  A null doc_id is a key like any other; a null text has no
    bytes and the checksum of the empty text.  An empty table gives no rows.

    Slots come from counts by (shard, input partition), so no task sees more
    of a shard than one partition held, however often a key occurs.
    """
    spark = docs.sparkSession
    best = choose_shard(F.col("doc_id"), weights)
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    extra = _scored(F.col("doc_id"), F.lit(len(weights)), F.lit(float(grown_weight)))
    placed = (docs.select("doc_id", (F.octet_length(body) + 16).cast("long").alias("size"),
                          F.crc32(body).alias("text_crc32"), best.alias("best"), extra.alias("extra"))
              .select("doc_id", "size", "text_crc32", F.col("best.shard").alias("shard"),
                      F.greatest("best", "extra")["shard"].alias("grown_shard"),
                      F.spark_partition_id().alias("part")))
    # Written once, so that a repeated task can't deal the rows to parts anew.
    path = scratch_path(spark, "placed")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("nth", F.row_number().over(within))
            .join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("nth") - 1).cast("long").alias("slot"), "grown_shard"))
