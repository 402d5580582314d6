"""Alert streams: rule alerts as transactions arrive, and alert enrichment for BI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schema as S
from ledgerwatch.functions.text import text_eq
from ledgerwatch.operators import rules as R
from ledgerwatch.operators.views import export_alert_summary
from ledgerwatch.streaming.common import (compact_log, earlier_rows, for_each_batch, keep_new, matching, read_log,
                                          write_epoch)

ALERT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("fraud_type", T.StringType()),
    T.StructField("risk_score", T.ByteType()), T.StructField("alert_time", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])

# What later batches need of the rows handled before.
SEEN_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType())])
FAILURE_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("account_id", T.LongType())])

ROW_RULES = [R.HIGH_VALUE, R.NIGHT, R.UNUSUAL_MERCHANT]


def rule_alerts_stream(spark: SparkSession, stream: DataFrame, fraud_alerts: DataFrame,
                       root: str, as_of=S.DEFAULT_AS_OF) -> None:
    """Raise High Value, Night-Time and Unusual Merchant alerts as transactions arrive.

    Transactions that hit a rule are logged once, so a replayed row, however
    late, raises nothing twice; existing alerts are excluded by an anti-join with
    the static alert table in every micro-batch.
    """
    hits = (R._high_value_hit() | R._night_hit() | R._merchant_hit())
    cand = (stream.select("txn_id", "account_id", "amount", "txn_type", "txn_time",
                          "merchant_category", "status")
            .where(hits))

    def emit(batch: DataFrame, epoch_id: int) -> None:
        new = keep_new(spark, batch, f"{root}/seen", epoch_id, ["txn_id"])
        alerts = R.all_rule_candidates(new, fraud_alerts, as_of, rules=ROW_RULES)
        write_epoch(alerts, f"{root}/alerts", epoch_id)

    for_each_batch(cand, emit, f"{root}/checkpoint")


def streamed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts emitted so far by an alert stream."""
    return read_log(spark, f"{root}/alerts", ALERT_SCHEMA).drop("epoch")


def compact_alerts(spark: SparkSession, root: str) -> int | None:
    """Merge the epoch files of an alert stream's output, and of the rows it has handled, into snapshots."""
    compact_log(spark, f"{root}/seen", SEEN_SCHEMA)
    compact_log(spark, f"{root}/failures", FAILURE_SCHEMA)
    return compact_log(spark, f"{root}/alerts", ALERT_SCHEMA)


def repeated_failed_stream(spark: SparkSession, stream: DataFrame, fraud_alerts: DataFrame,
                           root: str, as_of=S.DEFAULT_AS_OF, min_failed: int = 3) -> None:
    """Raise Repeated Failed Attempts alerts as failures arrive.

    Every failure is logged once.  When an account reaches ``min_failed``, its
    earlier failures are released together with the new ones, and every later
    failure is released as it arrives - each exactly once.
    """
    def emit(batch: DataFrame, epoch_id: int) -> None:
        log = f"{root}/failures"
        rows = keep_new(spark, batch, log, epoch_id, ["txn_id"]).withColumn("earlier", F.lit(False))
        earlier = earlier_rows(spark, log, FAILURE_SCHEMA, epoch_id)
        if earlier is not None:
            waiting = matching(earlier, rows, ["account_id"], "left_semi")
            rows = rows.unionByName(waiting.select("txn_id", "account_id", F.lit(True).alias("earlier")))
        counts = (rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("failed"), F.count_if("earlier").alias("before"))
                  .where(F.col("failed") >= min_failed))
        released = rows.join(counts, "account_id").where(~F.col("earlier") | (F.col("before") < min_failed))
        cand = released.select("txn_id", R._failed_alert().alias("a")).select("txn_id", "a.*")
        write_epoch(R._finish(cand, fraud_alerts, as_of), f"{root}/alerts", epoch_id)

    for_each_batch(stream.where(text_eq("status", "FAILED")).select("txn_id", "account_id"), emit, f"{root}/checkpoint")


SUMMARY_COLUMNS = ["alert_id", "txn_id", "fraud_type", "risk_score", "alert_time", "alert_date",
                   "alert_month", "amount", "txn_type", "location_city", "merchant_category",
                   "account_type", "full_name", "city", "state", "risk_level"]


def alert_summary_stream(spark: SparkSession, stream: DataFrame, transactions: DataFrame,
                         accounts: DataFrame, customers: DataFrame, out_path: str,
                         root: str) -> None:
    """Append each arriving alert, enriched for BI, to an epoch log exactly once.

    Every micro-batch takes only the transactions that its own alerts name
    before it collapses repeated ones and looks up their owners.
    """
    def enrich(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(export_alert_summary(batch, transactions, accounts, customers), out_path, epoch_id)

    for_each_batch(stream, enrich, f"{root}/checkpoint")


def enriched_alerts(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The alerts written by :func:`alert_summary_stream`."""
    return read_log(spark, out_path, schema).drop("epoch")
