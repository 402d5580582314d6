"""Per-key time windows split into time buckets, so no key lands in one task.

A window partitioned only by account puts every row of the pooled hot account
into one task, and AQE cannot split a window.  These helpers partition by
(key, time bucket) instead.  Each bucket sees a thin *halo* of rows from the
neighbouring bucket, enough to answer a bounded look-ahead or look-back
exactly, or receives per-bucket prefix totals for unbounded running values.

Because replayed transaction rows are identical, copies fall into the same
(key, bucket) partition: the txn_id dedup runs inside that partitioning and
costs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import epoch_seconds

BUCKET = "_bucket"
SECS = "_secs"
PRIMARY = "_primary"


def bucketed(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    """Add epoch seconds and the time bucket of ``time_col``."""
    return (df.withColumn(SECS, epoch_seconds(time_col))
            .withColumn(BUCKET, F.floor(F.col(SECS) / F.lit(bucket_seconds)).cast("bigint")))


def with_halo(df: DataFrame, bucket_seconds: int, halo_seconds: int,
              forward: bool) -> DataFrame:
    """Rows of their own bucket plus halo copies for the neighbouring bucket.

    ``forward``: rows in the first ``halo_seconds`` of bucket b are copied into
    b-1 (look-ahead windows).  Otherwise rows in the last ``halo_seconds`` of
    b are copied into b+1 (look-back windows).  Copies carry ``_primary`` false.
    """
    if halo_seconds > bucket_seconds:
        raise ValueError("halo must not exceed the bucket length")
    offset = F.col(SECS) - F.col(BUCKET) * F.lit(bucket_seconds)
    if forward:
        edge = df.where(offset < halo_seconds).withColumn(BUCKET, F.col(BUCKET) - 1)
    else:
        edge = df.where(offset >= bucket_seconds - halo_seconds).withColumn(BUCKET, F.col(BUCKET) + 1)
    return (df.withColumn(PRIMARY, F.lit(True))
            .unionByName(edge.withColumn(PRIMARY, F.lit(False))))


def cluster(df: DataFrame, key: str, id_col: str | None = "txn_id", partitions: int | None = None) -> DataFrame:
    """Hash-partition by (key, bucket) and drop repeated ids inside that partitioning.

    The later window on (key, bucket) reuses this partitioning, so the dedup
    and the window share one shuffle.  It has the session's number of
    partitions unless ``partitions`` is given.
    """
    out = df.repartition(partitions, key, BUCKET) if partitions else df.repartition(key, BUCKET)
    if id_col is not None:
        keys = [key, BUCKET, id_col] + ([PRIMARY] if PRIMARY in df.columns else [])
        out = out.dropDuplicates(keys)
    return out


def bucket_window(key: str, *order: str | Column) -> Window:
    """Window over one (key, bucket) partition in the given order."""
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def bucket_prefix(df: DataFrame, key: str, sums: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Per (key, bucket): totals of earlier buckets of the same key.

    ``sums`` maps an output name to a column to add up.  The window runs over
    one row per (key, non-empty bucket), which is bounded by the covered time
    span divided by the bucket length, however large the key grows.  With few
    rows per bucket there are nearly as many buckets as rows, so ``partitions``
    matters here as in :func:`cluster`.
    """
    per_bucket = df.groupBy(key, BUCKET).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    if partitions:
        per_bucket = per_bucket.repartition(partitions, key)
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(key, BUCKET, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n)
                                            for n in sums])
