"""Shared pieces of the streaming jobs: sources, epoch logs and runs.

Sinks are written per micro-batch from ``foreachBatch`` into
``<log>/epoch=<id>`` with overwrite.  Spark replays an epoch only if it did
not commit it, and a replay rewrites the same folder with the same rows, so
every epoch lands exactly once.  Keyed results are read back as the row of
the latest epoch per key; additive results as the sum over epochs.

A log grows by one folder per micro-batch.  :func:`compact_log` folds every
committed epoch into one snapshot (``<log>/_snapshot/upto=<n>``): the latest
row per key for keyed logs, the plain rows for append-only logs.  Readers
then take the snapshot plus the epochs after it, so a read scans the tail,
not the whole history.  Epoch folders covered by a snapshot are never read
again and may be removed by the storage retention policy.

What a stream has to remember, such as the ids it has handled, is kept in such
logs too.  :func:`keep_new` compares a batch with them by a join, so a backlog
costs about as much as a batch job over the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ledgerwatch.session import STATE_STORE_CONF, exists, list_dir

EPOCH = "epoch"
SNAPSHOT = "_snapshot"
UPTO = "upto"


def stream_source_path(base: str, name: str) -> str:
    """Glob naming table ``name`` under ``base`` (a file or a folder of files).

    The file stream source needs a folder or a pattern; the bracket keeps the
    pattern from matching any other table.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` in file order with a declared schema.

    A micro-batch takes every file that arrived since the last one, so a
    backlog costs one pass over its rows however many files it has.
    ``files_per_trigger`` splits it into smaller batches, each with the fixed
    cost of a batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def write_epoch(df: DataFrame, log: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to the epoch log (idempotent on replay)."""
    df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("overwrite") \
        .parquet(f"{log}/{EPOCH}={epoch_id}")


def _numbered(names: list[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix) + 1:]) for n in names if n.startswith(prefix + "="))


def snapshot_epoch(spark: SparkSession, log: str) -> int | None:
    """Last epoch folded into the newest complete snapshot of ``log`` (None when none)."""
    root = f"{log}/{SNAPSHOT}"
    for upto in reversed(_numbered(list_dir(spark, root), UPTO)):
        if exists(spark, f"{root}/{UPTO}={upto}/_SUCCESS"):
            return upto
    return None


def last_committed_epoch(spark: SparkSession, log: str) -> int | None:
    """Newest epoch whose write finished.  Epochs run in order, so all before it did too."""
    for epoch in reversed(_numbered(list_dir(spark, log), EPOCH)):
        if exists(spark, f"{log}/{EPOCH}={epoch}/_SUCCESS"):
            return epoch
    return None


def read_log(spark: SparkSession, log: str, schema: T.StructType,
             partitions: list[T.StructField] | None = None) -> DataFrame:
    """All rows of a log: its snapshot plus the epochs after it.

    The result has ``schema``, the epoch and the ``partitions`` columns (folders
    inside each epoch), and is empty when nothing was written.
    """
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())] + (partitions or []))
    names = list_dir(spark, log)
    parts = []
    if _numbered(names, EPOCH):
        parts.append(spark.read.schema(full).option("basePath", log).parquet(f"{log}/{EPOCH}=*"))
    upto = snapshot_epoch(spark, log) if SNAPSHOT in names else None
    if upto is not None:
        snap = f"{log}/{SNAPSHOT}/{UPTO}={upto}"
        parts = [p.where(F.col(EPOCH) > upto) for p in parts]
        parts.append(spark.read.schema(full).option("basePath", snap).parquet(snap))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def earlier_rows(spark: SparkSession, log: str, schema: T.StructType, epoch_id: int) -> DataFrame | None:
    """Rows that epochs before ``epoch_id`` left in ``log``, with their epoch; None when there were none."""
    names = list_dir(spark, log)
    if SNAPSHOT not in names and not any(e < epoch_id for e in _numbered(names, EPOCH)):
        return None
    return read_log(spark, log, schema).where(F.col(EPOCH) < epoch_id)


def matching(rows: DataFrame, other: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``rows`` with (``left_semi``) or without (``left_anti``) equal ``keys`` in ``other``; nulls are equal."""
    other = other.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    return rows.join(other, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys], how)


def keep_new(spark: SparkSession, batch: DataFrame, log: str, epoch_id: int, keys: list[str]) -> DataFrame:
    """Log a micro-batch's rows whose ``keys`` no earlier epoch has, one per key, and read them back.

    A first batch has nothing to be compared with.  Later ones read the log only
    where the first key lies in their own range, so ids that grow with time
    leave most of its files unread.
    """
    rows = batch.dropDuplicates(keys)
    earlier = earlier_rows(spark, log, T.StructType([batch.schema[k] for k in keys]), epoch_id)
    if earlier is not None:
        low, high = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
        near = F.col(keys[0]).between(low, high) | F.col(keys[0]).isNull()
        rows = matching(rows, earlier.where(near), keys, "left_anti")
    write_epoch(rows, log, epoch_id)
    return spark.read.schema(batch.schema).parquet(f"{log}/{EPOCH}={epoch_id}")


def is_written(spark: SparkSession, log: str, epoch_id: int) -> bool:
    """Whether the epoch's rows are in ``log`` in full, in its own folder or in a snapshot."""
    upto = snapshot_epoch(spark, log)
    return (upto is not None and upto >= epoch_id) or exists(spark, f"{log}/{EPOCH}={epoch_id}/_SUCCESS")


def add_to_totals(spark: SparkSession, changes: DataFrame, log: str, schema: T.StructType, epoch_id: int,
                  keys: list[str], totals: list[Column]) -> None:
    """Log the new totals of the keys in ``changes``: their latest ones in ``log`` and the changes, put together by ``totals``.

    A replayed epoch whose totals are in the log already adds nothing.
    """
    if is_written(spark, log, epoch_id):
        return
    earlier = earlier_rows(spark, log, schema, epoch_id)
    if earlier is not None:
        changes = changes.unionByName(latest_per_key(matching(earlier, changes, keys, "left_semi"), keys))
    write_epoch(changes.groupBy(*keys).agg(*totals), log, epoch_id)


def current_rows(spark: SparkSession, log: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row per key of a log whose epochs hold each key once; a single epoch is taken as it is."""
    rows, names = read_log(spark, log, schema), list_dir(spark, log)
    if SNAPSHOT not in names and len(_numbered(names, EPOCH)) <= 1:
        return rows.drop(EPOCH)
    return latest_per_key(rows, keys)


def latest_per_key(df: DataFrame, keys: list[str], keep_epoch: bool = False) -> DataFrame:
    """The row of the latest epoch for each key (one partial aggregate, no window)."""
    values = [c for c in df.columns if c not in keys and (keep_epoch or c != EPOCH)]
    if keep_epoch and EPOCH not in values:
        values.append(EPOCH)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, "_v.*")


def compact_log(spark: SparkSession, log: str, schema: T.StructType,
                keys: list[str] | None = None, partitions: list[T.StructField] | None = None,
                spread: int = 8) -> int | None:
    """Fold every committed epoch of ``log`` into a new snapshot; returns its last epoch.

    Keyed logs (``keys`` given) keep only the latest row per key, with the epoch
    it came from, so readers resolve snapshot and tail rows the same way.
    Append-only logs keep all rows; compaction then only merges small files.
    Partitioned logs are written per partition value, each value spread over
    ``spread`` tasks so that no task writes a whole hot partition.  Safe to run
    while the stream runs: epochs written after the chosen one stay in the tail.
    Finished epochs are recognised by Spark's ``_SUCCESS`` marker (written by
    default); where markers are switched off, nothing is compacted.
    """
    upto = last_committed_epoch(spark, log)
    done = snapshot_epoch(spark, log)
    if upto is None or (done is not None and upto <= done):
        return done
    rows = read_log(spark, log, schema, partitions).where(F.col(EPOCH) <= upto)
    if keys:
        rows = latest_per_key(rows, keys, keep_epoch=True)
    pcols = [f.name for f in partitions or []]
    writer = rows.select(*[f.name for f in schema.fields], EPOCH, *pcols)
    if pcols:
        spread_by = F.pmod(F.xxhash64(*[F.col(f.name) for f in schema.fields]), F.lit(spread))
        writer = writer.repartition(*[F.col(c) for c in pcols], spread_by)
    (writer.write.mode("overwrite").partitionBy(*pcols)
     .parquet(f"{log}/{SNAPSHOT}/{UPTO}={upto}"))
    return upto


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's settings are put back after."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE_CONF}
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_end(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable from ``checkpoint``)."""
    with state_on_disk(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append") -> None:
    """Run ``fn(batch, epoch_id)`` on every micro-batch until the input is exhausted."""
    run_to_end(stream.sparkSession, stream.writeStream.outputMode(mode).foreachBatch(fn), checkpoint)
