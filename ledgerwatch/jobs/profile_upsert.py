"""Account risk profile table kept current by merging in touched accounts.

Transactions and alerts arrive as one stream (both shaped to a common row);
each micro-batch appends its new rows to stores, finds the accounts it
touches - owners of new transactions and of transactions that new alerts
point to - and recomputes just those accounts' profiles from the stores with
the batch profile operator.  The recomputed rows are merged by account_id
into the profile table: an epoch log whose latest row per account is the
current profile, seeded with every owned account's empty profile, so the
table holds one row per account at every commit.

An alert that arrives before its transaction touches no account yet; when
the transaction arrives, the recompute reads the stored alert and counts it.
The transaction store is laid out by account bucket so the recompute reads
only the buckets of touched accounts.  A first batch, such as a backlog, touches
all accounts that the stores know, so it reads them without looking for these.

Rows may arrive again.  The profile counts a transaction once however often the
store has it; an alert is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schema as S
from ledgerwatch.operators.views import account_risk_profile_view
from ledgerwatch.session import exists
from ledgerwatch.streaming.common import (EPOCH, compact_log, earlier_rows, for_each_batch, keep_new,
                                          latest_per_key, read_log, snapshot_epoch, write_epoch)

BUCKETS = 64
BUCKET_SPREAD = 8
TXN_COLS = ["txn_id", "account_id", "amount", "txn_type", "txn_time", "location_city",
            "device_id", "ip_address", "merchant_category", "status"]
ALERT_COLS = ["alert_id", "txn_id", "fraud_type", "risk_score", "alert_time", "resolved", "notes"]


def unified_rows(txn_stream: DataFrame, alert_stream: DataFrame) -> DataFrame:
    """Both streams as one: kind, key, and every transaction and alert column."""
    t = txn_stream.select(F.lit("t").alias("kind"), F.col("txn_id").alias("key"),
                          *[F.col(c).alias(f"t_{c}") for c in TXN_COLS],
                          *[F.lit(None).cast(S.FRAUD_ALERTS[c].dataType).alias(f"a_{c}")
                            for c in ALERT_COLS])
    a = alert_stream.select(F.lit("a").alias("kind"), F.col("alert_id").alias("key"),
                            *[F.lit(None).cast(S.TRANSACTIONS[c].dataType).alias(f"t_{c}")
                              for c in TXN_COLS],
                            *[F.col(c).alias(f"a_{c}") for c in ALERT_COLS])
    return t.unionByName(a)


class ProfileTable:
    """Stores and the merged profile log under ``root``."""

    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame, customers: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.accounts, self.customers = accounts, customers

    def _store(self, name: str, schema: T.StructType, partition: str | None = None) -> DataFrame:
        parts = [T.StructField(partition, T.IntegerType())] if partition else None
        return read_log(self.spark, f"{self.root}/{name}", schema, parts)

    def transactions(self) -> DataFrame:
        return self._store("txn_store", S.TRANSACTIONS, "bucket").drop(EPOCH)

    def alerts(self) -> DataFrame:
        return self._store("alert_store", S.FRAUD_ALERTS).drop(EPOCH)

    def seed(self) -> None:
        """Every owned account with empty measures (epoch -1), written once."""
        log = f"{self.root}/profile"
        if exists(self.spark, f"{log}/{EPOCH}=-1") or snapshot_epoch(self.spark, log) is not None:
            return
        empty_t = self.spark.createDataFrame([], S.TRANSACTIONS)
        empty_a = self.spark.createDataFrame([], S.FRAUD_ALERTS)
        write_epoch(account_risk_profile_view(self.accounts, self.customers, empty_t, empty_a,
                                              publish=False), f"{self.root}/profile", -1)

    def merge_batch(self, batch: DataFrame, epoch_id: int) -> None:
        new_t = batch.where("kind = 't'").select(*[F.col(f"t_{c}").alias(c) for c in TXN_COLS])
        new_a = batch.where("kind = 'a'").select(*[F.col(f"a_{c}").alias(c) for c in ALERT_COLS])
        # A hot account fills one bucket, so each bucket is written by
        # BUCKET_SPREAD tasks split on txn_id rather than by one.
        (new_t.withColumn("bucket", F.pmod(F.hash("account_id"), F.lit(BUCKETS)))
         .withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
         .repartition("bucket", F.pmod(F.xxhash64("txn_id"), F.lit(BUCKET_SPREAD)))
         .write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/txn_store/{EPOCH}={epoch_id}"))
        new_a = keep_new(self.spark, new_a, f"{self.root}/alert_store", epoch_id, ["alert_id"])
        # The written epoch stands in for the batch from here on.
        store_t = self.transactions()
        if earlier_rows(self.spark, f"{self.root}/alert_store", S.FRAUD_ALERTS, epoch_id) is None:
            write_epoch(account_risk_profile_view(self.accounts, self.customers, store_t, self.alerts(), publish=False),
                        f"{self.root}/profile", epoch_id)
            return
        new_t = self._store("txn_store", S.TRANSACTIONS, "bucket").where(F.col(EPOCH) == epoch_id) \
            .select(*TXN_COLS)
        touched = (new_t.select("account_id")
                   .unionByName(store_t.join(new_a.select("txn_id"), "txn_id", "left_semi")
                                .select("account_id"))
                   .distinct())
        buckets = touched.select(F.pmod(F.hash("account_id"), F.lit(BUCKETS)).alias("bucket")).distinct()
        t = (store_t.join(buckets, "bucket", "left_semi")
             .join(touched, "account_id", "left_semi").drop("bucket"))
        a = self.alerts().join(t.select("txn_id"), "txn_id", "left_semi")
        accts = self.accounts.join(touched, "account_id", "left_semi")
        rows = account_risk_profile_view(accts, self.customers, t, a, publish=False)
        write_epoch(rows, f"{self.root}/profile", epoch_id)

    def _profile_schema(self) -> T.StructType:
        return account_risk_profile_view(
            self.accounts, self.customers, self.spark.createDataFrame([], S.TRANSACTIONS),
            self.spark.createDataFrame([], S.FRAUD_ALERTS), publish=False).schema

    def current(self) -> DataFrame:
        """The profile table: latest merged row per account."""
        return latest_per_key(read_log(self.spark, f"{self.root}/profile", self._profile_schema()),
                              ["account_id"])

    def compact(self) -> None:
        """Fold the stores and the profile log into snapshots (runs beside the stream)."""
        compact_log(self.spark, f"{self.root}/txn_store", S.TRANSACTIONS,
                    partitions=[T.StructField("bucket", T.IntegerType())])
        compact_log(self.spark, f"{self.root}/alert_store", S.FRAUD_ALERTS)
        compact_log(self.spark, f"{self.root}/profile", self._profile_schema(), keys=["account_id"])


def risk_profile_upsert(spark: SparkSession, txn_stream: DataFrame, alert_stream: DataFrame,
                        accounts: DataFrame, customers: DataFrame, root: str) -> ProfileTable:
    """Run the merge stream to the end of the available input; returns the table."""
    table = ProfileTable(spark, root, accounts, customers)
    table.seed()
    for_each_batch(unified_rows(txn_stream, alert_stream), table.merge_batch,
                   f"{root}/checkpoint")
    return table
