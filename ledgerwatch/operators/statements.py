"""Monthly statements of accounts, worked back from their current balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.text import text_eq
from ledgerwatch.operators.common import txns


def account_statements(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance of every account and month.

    ``accounts.balance`` is what an account holds after all its transactions, of
    which only successful ones move money.  Months run from the first to the
    last of the whole table, and an account without activity keeps its balance.
    Without transactions there are no months, hence no rows.  A repeated account
    row has statements of its own.

    Transactions are summed by account and month before anything is joined, so
    the window sees one row per month however busy the account is.
    """
    month = F.trunc("txn_time", "month")
    first, last = transactions.agg(F.min(month), F.max(month)).first()
    moved = txns(transactions.where(text_eq("status", "SUCCESS")), ["account_id", "amount", "txn_type", "txn_time"])
    total = lambda kind: F.sum(F.when(text_eq("txn_type", kind), F.col("amount")))
    active = (moved.groupBy("account_id", month.alias("month"))
              .agg(total("CREDIT").alias("credits"), total("DEBIT").alias("debits"), F.count(F.lit(1)).alias("txn_count")))
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    sum_or_zero = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(25,2)").alias(name)
    later = Window.partitionBy("account_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    sheet = (accounts.select("account_id").distinct().select("account_id", months.alias("month"))
             .join(active, ["account_id", "month"], "left")
             .select("account_id", "month", sum_or_zero("credits"), sum_or_zero("debits"), F.coalesce("txn_count", F.lit(0)).alias("txn_count"))
             .withColumn("after", F.coalesce(F.sum(F.col("credits") - F.col("debits")).over(later), F.lit(0))))
    closing = F.col("balance") - F.col("after")
    return sheet.join(accounts.select("account_id", "balance"), "account_id").select(
        "account_id", F.date_format("month", "yyyy-MM").alias("month"),
        (closing - F.col("credits") + F.col("debits")).cast("decimal(25,2)").alias("opening_balance"),
        "credits", "debits", "txn_count", closing.cast("decimal(25,2)").alias("closing_balance"))
