"""Streams whose state is a keyed aggregate: balances, alert counts, risk components.

Each micro-batch appends the new values of the keys it changed to an epoch log,
whose latest row per key is the current value.  Alert counts have few keys, which
Spark keeps in its state store.  Balances and risk components count every
transaction once, so these streams also log the transactions they have counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schema as S
from ledgerwatch.functions.text import canon, canonical_enum, text_eq, text_in
from ledgerwatch.operators.common import owners
from ledgerwatch.operators.risk import RISKY_MERCHANTS, score_accounts
from ledgerwatch.streaming.common import (add_to_totals, compact_log, current_rows, for_each_batch, keep_new,
                                          write_epoch)

BALANCE_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("txn_count", T.LongType()),
    T.StructField("net_flow", T.DecimalType(25, 2)),
    T.StructField("last_txn_time", T.TimestampNTZType()), T.StructField("last_txn_id", T.LongType()),
])


def account_balance_stream(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Keep txn_count, net_flow and the latest (txn_time, txn_id) per account current."""
    signed = (F.when(text_eq("txn_type", "CREDIT"), F.col("amount"))
              .when(text_eq("txn_type", "DEBIT"), -F.col("amount")))
    last = F.max(F.struct("last_txn_time", "last_txn_id"))

    def add(batch: DataFrame, epoch_id: int) -> None:
        new = keep_new(spark, batch, f"{root}/seen", epoch_id, ["txn_id"])
        changes = new.select("account_id", F.lit(1).cast("bigint").alias("txn_count"),
                             F.col("signed").cast("decimal(25,2)").alias("net_flow"),
                             F.col("txn_time").alias("last_txn_time"), F.col("txn_id").alias("last_txn_id"))
        add_to_totals(spark, changes, f"{root}/log", BALANCE_SCHEMA, epoch_id, ["account_id"], [
            F.sum("txn_count").alias("txn_count"), F.sum("net_flow").cast("decimal(25,2)").alias("net_flow"),
            last["last_txn_time"].alias("last_txn_time"), last["last_txn_id"].alias("last_txn_id")])

    for_each_batch(stream.select("txn_id", "account_id", "txn_time", signed.alias("signed")), add, f"{root}/checkpoint")


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current balance row per account."""
    return current_rows(spark, f"{root}/log", BALANCE_SCHEMA, ["account_id"])


DAILY_SCHEMA = T.StructType([
    T.StructField("alert_date", T.DateType()), T.StructField("fraud_type", T.StringType()),
    T.StructField("alerts", T.LongType()), T.StructField("risk_sum", T.LongType()),
    T.StructField("max_risk_score", T.ByteType()),
])


def daily_alert_counts_stream(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Alert count, risk sum and top score per (alert day, fraud type), late alerts included.

    No watermark: an alert weeks older than the ones before it still updates
    its own day, and the state is one row per (day, type).
    """
    agg = (stream.groupBy(F.to_date("alert_time").alias("alert_date"),
                          canonical_enum("fraud_type", S.FRAUD_TYPES).alias("fraud_type"))
           .agg(F.count(F.lit(1)).alias("alerts"),
                F.sum(F.col("risk_score").cast("bigint")).alias("risk_sum"),
                F.max("risk_score").alias("max_risk_score")))
    for_each_batch(agg, lambda df, eid: write_epoch(df, f"{root}/log", eid),
                   f"{root}/checkpoint", mode="update")


def daily_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts per (alert_date, fraud_type)."""
    cur = current_rows(spark, f"{root}/log", DAILY_SCHEMA, ["alert_date", "fraud_type"])
    return cur.select("alert_date", "fraud_type", "alerts",
                      (F.col("risk_sum") / F.col("alerts")).cast("double").alias("avg_risk_score"),
                      "max_risk_score")


COMPONENT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("total_txns", T.LongType()),
    T.StructField("total_volume", T.DecimalType(25, 2)), T.StructField("failed_count", T.LongType()),
    T.StructField("high_value_n", T.LongType()), T.StructField("night_n", T.LongType()),
    T.StructField("merchant_n", T.LongType()), T.StructField("city_n", T.LongType()),
    T.StructField("device_n", T.LongType()),
])


def composite_risk_stream(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Keep every account's composite-risk components current.

    Two logs hold what was counted: each transaction once, and each
    (account, city) and (account, device) pair once.  What a batch adds to them
    is added to the totals of its accounts, which are exactly the batch components.
    """
    rows = stream.select(
        "txn_id", "account_id", "amount", text_eq("status", "FAILED").alias("failed"),
        (F.col("amount") > 50000).alias("high_value"), F.hour("txn_time").between(1, 3).alias("night"),
        text_in("merchant_category", RISKY_MERCHANTS).alias("merchant"),
        canon("location_city").alias("city"), canon("device_id").alias("device"))
    used = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("city", "device")])
    counts = [f.name for f in COMPONENT_SCHEMA if f.name not in ("account_id", "total_volume")]

    def parts(new: DataFrame, volume: Column, **flags: Column) -> DataFrame:
        """One row per account; components without a flag are 0."""
        return new.groupBy("account_id").agg(
            F.sum(volume).cast("decimal(25,2)").alias("total_volume"),
            *[F.count_if(flags.get(c, F.lit(False))).alias(c) for c in counts])

    def add(batch: DataFrame, epoch_id: int) -> None:
        new = keep_new(spark, batch.drop("city", "device"), f"{root}/seen", epoch_id, ["txn_id"])
        pairs = keep_new(spark, batch.select("account_id", F.inline(used)).where("value is not null"),
                         f"{root}/pairs", epoch_id, ["account_id", "kind", "value"])
        changes = parts(new, F.col("amount"), total_txns=F.lit(True), failed_count=F.col("failed"),
                        high_value_n=F.col("high_value"), night_n=F.col("night"), merchant_n=F.col("merchant")).unionByName(
            parts(pairs, F.lit(None).cast("decimal(25,2)"), city_n=F.col("kind") == "city", device_n=F.col("kind") == "device"))
        add_to_totals(spark, changes, f"{root}/log", COMPONENT_SCHEMA, epoch_id, ["account_id"], [
            F.sum("total_volume").cast("decimal(25,2)").alias("total_volume"), *[F.sum(c).alias(c) for c in counts]])

    for_each_batch(rows, add, f"{root}/checkpoint")


def composite_scores(spark: SparkSession, root: str, accounts: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Current composite risk per owned account, readable while the stream runs."""
    comp = current_rows(spark, f"{root}/log", COMPONENT_SCHEMA, ["account_id"])
    comp = comp.where(F.col("total_txns") > 0)
    dims = owners(accounts, customers, ["account_type", "branch_name", "status"], ["full_name"])
    return (score_accounts(comp).join(dims, "account_id", "inner")
            .select("account_id", "full_name", "account_type", "branch_name",
                    F.col("status").alias("account_status"), "total_txns", "total_volume",
                    "failed_count", "composite_risk_score", "risk_category"))


# What later batches need of the counted transactions and pairs.
COUNTED = {"seen": T.StructType([T.StructField("txn_id", T.LongType())]),
           "pairs": T.StructType([T.StructField("account_id", T.LongType()), T.StructField("kind", T.StringType()),
                                  T.StructField("value", T.StringType())])}

# Key columns of each keyed log, for compaction.
LOG_KEYS = {
    "balances": (BALANCE_SCHEMA, ["account_id"]),
    "daily_alert_counts": (DAILY_SCHEMA, ["alert_date", "fraud_type"]),
    "composite_risk": (COMPONENT_SCHEMA, ["account_id"]),
}


def compact_aggregate_log(spark: SparkSession, root: str, kind: str) -> int | None:
    """Fold the logs of the ``kind`` stream under ``root`` (a LOG_KEYS name) into snapshots."""
    schema, keys = LOG_KEYS[kind]
    for name, counted in COUNTED.items():
        compact_log(spark, f"{root}/{name}", counted)
    return compact_log(spark, f"{root}/log", schema, keys=keys)


STREAM_ACCOUNT_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT account_id, count(*) AS txn_count,
       sum(CASE WHEN upper(rtrim(txn_type)) = 'CREDIT' THEN amount WHEN upper(rtrim(txn_type)) = 'DEBIT' THEN -amount END) AS net_flow,
       max(txn_time) AS last_txn_time, arg_max(txn_id, (txn_time, txn_id)) AS last_txn_id
FROM t GROUP BY account_id
"""

STREAM_DAILY_ALERT_COUNTS_SQL = """
SELECT CAST(alert_time AS DATE) AS alert_date,
       CASE upper(rtrim(fraud_type)) WHEN 'REPEATED FAILED ATTEMPTS' THEN 'Repeated Failed Attempts'
            WHEN 'NIGHT-TIME HIGH VALUE' THEN 'Night-Time High Value' WHEN 'HIGH VALUE TRANSFER' THEN 'High Value Transfer'
            WHEN 'UNUSUAL MERCHANT PATTERN' THEN 'Unusual Merchant Pattern' ELSE fraud_type END AS fraud_type,
       count(*) AS alerts, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM fraud_alerts GROUP BY 1, 2
"""
