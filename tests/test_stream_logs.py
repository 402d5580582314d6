"""Logs of handled rows and running totals, over several batches with rows that arrive again."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.streaming import common

ROW = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.LongType())])


def test_each_key_is_new_once(spark, tmp_path):
    """Repeats within a batch, from earlier batches and without an id are left out; a replay finds the same rows."""
    log = str(tmp_path / "seen")

    def new(epoch, *ids):
        batch = spark.createDataFrame([(i, 1) for i in ids], ROW)
        return sorted((r.id for r in common.keep_new(spark, batch, log, epoch, ["id"]).collect()), key=str)

    assert new(0, 1, 2, 2, None) == [1, 2, None]
    assert new(1, 2, 3, None) == [3]
    assert new(1, 2, 3, None) == [3]
    common.compact_log(spark, log, T.StructType(ROW.fields[:1]))
    assert new(2, 1, 3, 4) == [4]


def test_totals_grow_by_each_batch_once(spark, tmp_path):
    """A replayed batch adds nothing, also when its totals are in a snapshot by then."""
    log = str(tmp_path / "totals")

    def add(epoch, *rows):
        common.add_to_totals(spark, spark.createDataFrame(rows, ROW), log, ROW, epoch, ["id"], [F.sum("amount").alias("amount")])
        return {r.id: r.amount for r in common.current_rows(spark, log, ROW, ["id"]).collect()}

    assert add(0, (1, 5), (1, 2), (None, 1)) == {1: 7, None: 1}
    assert add(1, (1, 1), (2, 4), (None, 1)) == {1: 8, 2: 4, None: 2}
    common.compact_log(spark, log, ROW, keys=["id"])
    assert add(1, (1, 1), (2, 4), (None, 1)) == {1: 8, 2: 4, None: 2}
    assert add(2, (2, 1)) == {1: 8, 2: 5, None: 2}
