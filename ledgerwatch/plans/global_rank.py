"""Exact global row numbers and ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  The
global order here comes from range partitioning instead:

1. range-partition by the order key (sampled boundaries spread even one hot
   value over several partitions) and checkpoint, so partition contents stay
   fixed across the passes below;
2. sort within partitions and take each row's position from
   ``monotonically_increasing_id`` (partition id in the high bits, position in
   the low bits);
3. count rows per partition and prefix-sum those counts (one row per
   partition, broadcast back - its size is the partition count, not the data);
4. row number = partition offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PID = "_pid"
_POS = "_pos"


def global_row_number(df: DataFrame, order: list[str], partitions: int | None = None,
                      name: str = "row_number", total: str | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` (the order columns must form a unique key).

    With ``total`` the overall row count is added as well, taken from the
    per-partition counts.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    positioned = (ranged.sortWithinPartitions(*order)
                  .withColumn(_PID, F.shiftright(mid, 33))
                  .withColumn(_POS, mid - F.shiftleft(F.col(_PID), 33)))
    counts = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(everything).alias("_all"))
    out = (positioned.join(F.broadcast(offsets), _PID, "inner")
           .withColumn(name, F.col("_off") + F.col(_POS) + 1))
    if total:
        out = out.withColumnRenamed("_all", total)
    return out.drop(_PID, _POS, "_off", "_all")


def ntile_of(row_number: F.Column, total: F.Column, buckets: int) -> F.Column:
    """NTILE bucket of a 1-based row number: the first ``total % buckets`` buckets are one larger."""
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = rem * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1) \
        .otherwise(F.floor((row_number - 1 - big) / F.greatest(q, F.lit(1))) + rem + 1).cast("int")


def rank_by_value(numbered: DataFrame, value: str, row_number: str = "row_number",
                  name: str = "rank") -> DataFrame:
    """RANK over ``value``: the row number of the first row holding the same value.

    A partial aggregate per distinct value, joined back on the value (AQE
    splits the join if one value holds many rows).
    """
    first = numbered.groupBy(value).agg(F.min(row_number).alias(name))
    return numbered.join(first, value, "inner")
