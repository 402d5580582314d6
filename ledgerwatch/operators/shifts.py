"""Lasting changes in how much an account spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.text import text_eq
from ledgerwatch.operators.common import txns

# Strength that daily sums without a shift exceed in one case of twenty.
SIGNIFICANT = 1.36


def spending_shift(transactions: DataFrame) -> DataFrame:
    """The day after which each account's daily spending changed most, by cumulative sums.

    A day's drift is the sum of daily spending up to it, less what the mean would
    give; the shift comes after the day with the largest.  Between two days with
    spending the drift runs in a line, so its extremes lie at either end of the
    gap: windows run over days with spending, and no calendar is filled in.
    Drifts are compared in whole cents.  Accounts with equal sums on all days
    are left out.
    """
    spent = txns(transactions.where(text_eq("txn_type", "DEBIT") & text_eq("status", "SUCCESS")), ["account_id", "amount", "txn_time"])
    daily = spent.groupBy("account_id", F.to_date("txn_time").alias("day")).agg(F.sum("amount").cast("decimal(25,2)").alias("spent"))

    account = Window.partitionBy("account_id")
    by_day = account.orderBy("day")
    first, last = F.min("day").over(account), F.max("day").over(account)
    known = daily.select(
        "account_id", "spent", F.count(F.lit(1)).over(account).alias("active"), (F.datediff(last, first) + 1).alias("days"),
        F.sum("spent").over(account).cast("decimal(25,2)").alias("total"),
        F.sum("spent").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(25,2)").alias("upto"), first.alias("first"),
        (F.datediff("day", first) + 1).alias("day_no"), (F.datediff(F.lead("day").over(by_day), first)).alias("gap_end"))
    # days * drift, in exact decimals.
    drift = F.abs(F.col("days") * F.col("upto") - F.col("nth") * F.col("total"))
    mean = F.col("total").cast("double") / F.col("days")
    ends = F.array(F.struct(F.col("day_no").alias("nth"), F.pow(F.col("spent").cast("double") - mean, F.lit(2)).alias("square")),
                   F.struct(F.coalesce("gap_end", "day_no").alias("nth"), F.lit(0.0).alias("square")))
    best = (known.select("*", F.inline(ends)).groupBy("account_id", "days", "total", "first", "active")
            .agg(F.max(F.struct(drift.alias("drift"), (-F.col("nth")).alias("earlier"), "upto")).alias("best"), F.sum("square").alias("squares")))
    n, k = F.col("days"), -F.col("best.earlier")
    deviation = F.sqrt(F.col("squares") + (n - F.col("active")) * F.pow(F.col("total").cast("double") / n, F.lit(2)))
    return (best.where("best.drift > 0")
            .select("account_id", "days", F.date_add("first", k - 1).alias("shift_after"), (F.col("best.upto").cast("double") / k).alias("avg_before"),
                    ((F.col("total") - F.col("best.upto")).cast("double") / (n - k)).alias("avg_after"),
                    (F.col("best.drift").cast("double") / n / deviation).alias("strength"))
            .withColumn("shifted", F.col("strength") > SIGNIFICANT))
