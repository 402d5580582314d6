"""Percentile rank and quartile of every debit across all debits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import text_eq
from ledgerwatch.plans.global_rank import global_row_number, ntile_of, rank_by_value
from ledgerwatch.plans.sizing import partitions_for
from ledgerwatch.sources.tables import distinct_txns

# Labels of the amount quartiles, highest first.
BUCKET_LABELS = {4: "Top 25% - High Value", 3: "Upper Mid", 2: "Lower Mid", 1: "Bottom 25%"}


def amount_percentiles(transactions: DataFrame, buckets: int = 4,
                       partitions: int | None = None) -> DataFrame:
    """Every DEBIT with its percentile rank (1 dp) and quartile by amount.

    Ordered by (amount, txn_id) through the range-partitioned global row
    number; percentile_rank uses RANK (ties share the smallest row number).
    """
    debits = distinct_txns(transactions.where(text_eq("txn_type", "DEBIT"))
                           .select("txn_id", "account_id", "amount", "txn_type",
                                   "merchant_category"))
    numbered = global_row_number(debits, ["amount", "txn_id"], partitions or partitions_for(transactions), "_rn", "_total")
    ranked = rank_by_value(numbered, "amount", "_rn", "_rank")
    pct = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
        F.round((F.col("_rank") - 1) * 100.0 / (F.col("_total") - 1), 1))
    quartile = ntile_of(F.col("_rn"), F.col("_total"), buckets)
    label = F.lit(BUCKET_LABELS[1])
    for k in (2, 3, 4):
        label = F.when(F.col("quartile") == k, BUCKET_LABELS[k]).otherwise(label)
    return (ranked.withColumn("percentile_rank", pct.cast("double"))
            .withColumn("quartile", quartile)
            .withColumn("value_bucket", label if buckets == 4 else F.col("quartile").cast("string"))
            .select("txn_id", "account_id", "amount", "txn_type", "merchant_category",
                    "percentile_rank", "quartile", "value_bucket")
            .orderBy(F.desc("amount"), F.desc("txn_id")))


def debit_amount_quantiles_approx(transactions: DataFrame,
                                  quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quartile cut points of DEBIT amounts (Greenwald-Khanna sketch).

    ``accuracy`` 10,000 bounds the rank error to N/10,000, well inside 1% of N.
    """
    debits = distinct_txns(transactions.where(text_eq("txn_type", "DEBIT"))
                           .select("txn_id", "amount"))
    cuts = debits.agg(F.percentile_approx("amount", list(quantiles), accuracy).alias("v"))
    return (cuts.select(F.posexplode("v").alias("i", "amount"))
            .select(F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1)
                    .cast("double").alias("q"), F.col("amount").cast("decimal(15,2)").alias("amount")))
