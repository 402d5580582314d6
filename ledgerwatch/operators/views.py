"""Published views and BI exports.

The transaction summary joins alerts before owners: the txn_id dedup leaves
transactions hash-partitioned by txn_id, so the alert join adds no shuffle of
the fact side, and only one further shuffle (by account_id, skew-split by
AQE) is needed for the owner join.  The risk profile pre-aggregates per
account, weighting each transaction by its alert count to reproduce the
source's join fan-out without materialising the fanned-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.money import day_name, month_name
from ledgerwatch.functions.text import canon, text_eq
from ledgerwatch.operators.common import alerted_txns, ladder, owners, txns

SUMMARY_VIEW = "vw_transaction_summary"
PROFILE_VIEW = "vw_account_risk_profile"

# The transaction details repeat owner fields on every row: as plain text they are several times the bank's tables.
BI_COMPRESSION = "gzip"


def _summary_rows(transactions, accounts, customers, fraud_alerts) -> DataFrame:
    t = txns(transactions, ["account_id", "amount", "txn_type", "txn_time", "location_city",
                            "device_id", "merchant_category", "status"])
    fa = fraud_alerts.select("txn_id", "alert_id", "fraud_type", "risk_score")
    dims = owners(accounts, customers,
                  ["account_type", "branch_name", "balance", "status"],
                  ["full_name", "city", "state", "age", "gender"]).withColumnRenamed(
        "status", "account_status")
    return t.join(fa, "txn_id", "left").join(dims, "account_id", "inner")


def transaction_summary_view(transactions, accounts, customers, fraud_alerts,
                             publish: bool = True) -> DataFrame:
    """One enriched row per transaction and matching alert (k rows for k alerts)."""
    out = _summary_rows(transactions, accounts, customers, fraud_alerts).select(
        "txn_id", "txn_time", "amount", "txn_type", F.col("status").alias("txn_status"),
        "location_city", "merchant_category", "device_id", "account_id", "account_type",
        "branch_name", "balance", "customer_id", "full_name",
        F.col("city").alias("customer_city"), "state", "age", "gender", "alert_id",
        "fraud_type", "risk_score")
    if publish:
        out.createOrReplaceTempView(SUMMARY_VIEW)
    return out


def export_transaction_details(transactions, accounts, customers, fraud_alerts) -> DataFrame:
    """BI rows of the transaction summary with calendar parts and a fraud label."""
    r = _summary_rows(transactions, accounts, customers, fraud_alerts)
    return r.select(
        "txn_id", "txn_time", F.year("txn_time").alias("txn_year"),
        F.month("txn_time").alias("txn_month"), month_name("txn_time").alias("txn_month_name"),
        F.to_date("txn_time").alias("txn_date"), F.hour("txn_time").alias("txn_hour"),
        day_name("txn_time").alias("day_of_week"), "amount", "txn_type", "status",
        "location_city", "merchant_category", "device_id", "account_id", "account_type",
        "branch_name", "balance", "account_status", "customer_id", "full_name", "age", "gender",
        F.col("city").alias("customer_city"), "state",
        F.coalesce("fraud_type", F.lit("Normal")).alias("fraud_type"),
        F.coalesce("risk_score", F.lit(0).cast("tinyint")).alias("risk_score"),
        F.when(F.col("alert_id").isNull(), "No").otherwise("Yes").alias("is_fraud"))


def export_alert_summary(fraud_alerts, transactions, accounts, customers) -> DataFrame:
    """One BI row per alert with its transaction, account type, customer and risk level."""
    t = alerted_txns(transactions, fraud_alerts, ["account_id", "amount", "txn_type",
                                                  "location_city", "merchant_category"])
    dims = owners(accounts, customers, ["account_type"], ["full_name", "city", "state"])
    j = (fraud_alerts.select("alert_id", "txn_id", "fraud_type", "risk_score", "alert_time")
         .join(t, "txn_id", "inner").join(dims, "account_id", "inner"))
    return alert_summary_columns(j).orderBy(F.desc("risk_score"), "alert_id")


def alert_summary_columns(j: DataFrame) -> DataFrame:
    """Column list of the alert summary (shared with the streaming enrichment)."""
    return j.select(
        "alert_id", "txn_id", "fraud_type", "risk_score", "alert_time",
        F.to_date("alert_time").alias("alert_date"), month_name("alert_time").alias("alert_month"),
        "amount", "txn_type", "location_city", "merchant_category", "account_type", "full_name",
        "city", "state",
        ladder(F.col("risk_score"), [(80, "Critical"), (60, "High"), (40, "Medium")], "Low",
               inclusive=True).alias("risk_level"))


def _distinct_count(transactions: DataFrame, column: str, canonical: bool) -> DataFrame:
    value = canon(column) if canonical else F.col(column)
    return (transactions.where(F.col(column).isNotNull())
            .select("account_id", value.alias("v")).distinct()
            .groupBy("account_id").agg(F.count(F.lit(1)).alias(f"u_{column}")))


def account_risk_profile_view(accounts, customers, transactions, fraud_alerts,
                              dedup: bool = False, publish: bool = True) -> DataFrame:
    """One risk profile row per owned account.

    Without ``dedup`` a transaction with k alerts counts k times in every
    measure (the join fan-out of the source); with ``dedup`` it counts once.
    Distinct city and device counts are unaffected by either.
    """
    t = txns(transactions, ["account_id", "amount", "status"])
    per_txn_alerts = (fraud_alerts.groupBy("txn_id")
                      .agg(F.count("alert_id").alias("k"), F.sum("risk_score").alias("risk_sum")))
    j = t.join(per_txn_alerts, "txn_id", "left").fillna(0, ["k"])
    w = F.lit(1) if dedup else F.greatest(F.col("k"), F.lit(1))
    per_account = (j.groupBy("account_id")
                   .agg(F.sum(w).alias("total_transactions"),
                        F.sum(F.col("amount") * w).cast("decimal(25,2)").alias("total_volume"),
                        F.max("amount").alias("max_amount"),
                        F.sum(F.when(text_eq("status", "FAILED"), w).otherwise(0))
                        .alias("failed_txn_count"),
                        F.sum("k").alias("fraud_alert_count"),
                        F.sum("risk_sum").alias("risk_sum")))
    cities = _distinct_count(transactions, "location_city", canonical=True)
    devices = _distinct_count(transactions, "device_id", canonical=False)
    dims = owners(accounts, customers, ["account_type", "branch_name", "balance", "status"],
                  ["full_name", "city", "state"])
    out = (dims.join(per_account, "account_id", "left")
           .join(cities, "account_id", "left").join(devices, "account_id", "left")
           .select("account_id", "account_type", "branch_name", "balance", "status", "full_name",
                   "city", "state",
                   F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
                   "total_volume",
                   (F.col("total_volume") / F.col("total_transactions")).cast("double").alias("avg_amount"),
                   "max_amount",
                   F.coalesce("failed_txn_count", F.lit(0)).cast("bigint").alias("failed_txn_count"),
                   F.coalesce("u_location_city", F.lit(0)).cast("bigint").alias("unique_cities"),
                   F.coalesce("u_device_id", F.lit(0)).cast("bigint").alias("unique_devices"),
                   F.coalesce("fraud_alert_count", F.lit(0)).cast("bigint").alias("fraud_alert_count"),
                   F.coalesce((F.col("risk_sum") / F.nullif(F.col("fraud_alert_count"), F.lit(0)))
                              .cast("double"), F.lit(0.0)).alias("avg_risk_score")))
    if publish and not dedup:
        out.createOrReplaceTempView(PROFILE_VIEW)
    return out


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write a BI hand-off folder: CSV part files with a header, one per task.

    Quotes within a field are doubled, as common CSV readers expect.  With
    ``compression`` "gzip" the files end in ``.csv.gz``.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"').option("compression", compression)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a BI folder written by :func:`write_csv` back with its declared schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
            .csv(path))
