"""Signals of transactions that occur together in alerted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import lower_key
from ledgerwatch.operators.common import txns
from ledgerwatch.session import scratch_path


def with_signals(transactions: DataFrame) -> DataFrame:
    """Each transaction with its signals, in alphabetical order."""
    named = [F.concat(F.lit(f"{name}="), lower_key(column))
             for name, column in (("type", "txn_type"), ("status", "status"), ("merchant", "merchant_category"), ("city", "location_city"))]
    night = F.when(F.hour("txn_time").between(1, 3), F.lit("night"))
    high = F.when(F.col("amount") > 50_000, F.lit("high"))
    cols = ["txn_type", "status", "merchant_category", "location_city", "txn_time", "amount"]
    return txns(transactions, cols).select("txn_id", F.sort_array(F.array_compact(F.array(*named, night, high))).alias("signals"))


def alert_signal_sets(transactions: DataFrame, fraud_alerts: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of signals found together in at least ``min_support`` of the alerted transactions.

    Transactions with the same signals collapse into one row with two counts.
    Signals that are too rare by themselves go before any set is formed: what is
    left are few different rows, however many transactions there are.
    """
    spark = transactions.sparkSession
    path = scratch_path(spark, "signals")
    alerted = fraud_alerts.select("txn_id").distinct().withColumn("alerted", F.lit(1))
    (with_signals(transactions).join(alerted, "txn_id", "left").groupBy("signals")
     .agg(F.count(F.lit(1)).alias("all_txns"), F.count("alerted").alias("alerted_txns")).write.parquet(path))
    seen = spark.read.parquet(path)
    n_all, n_alerted = seen.agg(F.sum("all_txns"), F.sum("alerted_txns")).first()
    enough = F.col("alerted_txns") / F.lit(n_alerted or 1) >= min_support
    counts = [F.sum("all_txns").alias("all_txns"), F.sum("alerted_txns").alias("alerted_txns")]
    # At most six signals in a transaction: no more than 6 / min_support of them can be common.
    common = [r["signal"] for r in seen.where("alerted_txns > 0").select(F.explode("signals").alias("signal"), "all_txns", "alerted_txns")
              .groupBy("signal").agg(*counts).where(enough).collect()]
    none = F.array(F.array().cast("array<string>"))
    sets = F.aggregate("signals", none, lambda have, x: F.concat(have, F.transform(have, lambda s: F.concat(s, F.array(x)))))
    kept = F.filter("signals", lambda s: s.isin(common))
    found = (seen.groupBy(kept.alias("signals")).agg(*counts).select(F.explode(sets).alias("set"), "all_txns", "alerted_txns")
             .where(F.size("set") > 0).groupBy("set").agg(*counts).where(enough))
    confidence = F.col("alerted_txns") / F.col("all_txns")
    return found.select(F.array_join("set", ", ").alias("signals"), "alerted_txns", "all_txns", (F.col("alerted_txns") / F.lit(n_alerted or 1)).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.lit(n_alerted or 1) / F.lit(n_all or 1))).alias("lift"))
