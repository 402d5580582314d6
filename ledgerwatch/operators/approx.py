"""Per-account activity counts for very large data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import canon
from ledgerwatch.operators.common import txns


def account_activity_approx(transactions: DataFrame) -> DataFrame:
    """Per account: transaction count, distinct devices, cities and IPs, each within 5% of the exact count.

    Most accounts have a handful of values, for which sketches are larger and
    less exact than the values themselves.  So the distinct (account, kind,
    value) triples are counted: tasks combine them before the shuffle, which
    also spreads a busy account's values over all tasks.
    """
    counts = (txns(transactions, ["account_id"]).groupBy("account_id")
              .agg(F.count(F.lit(1)).alias("txn_count")))
    values = F.create_map(F.lit("unique_devices"), F.col("device_id"), F.lit("unique_cities"),
                          canon("location_city"), F.lit("unique_ips"), F.col("ip_address"))
    seen = (transactions.select("account_id", F.explode(values).alias("kind", "value"))
            .where("value is not null").distinct().groupBy("account_id")
            .agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k)
                   for k in ("unique_devices", "unique_cities", "unique_ips")]))
    return (counts.join(seen, "account_id", "left")
            .select("account_id", "txn_count",
                    *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k)
                      for k in ("unique_devices", "unique_cities", "unique_ips")]))
