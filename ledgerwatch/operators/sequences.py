"""Per-account event sequences: bursts, city hops and running balances.

All three run on (account, time-bucket) partitions from
:mod:`ledgerwatch.plans.buckets`, so the pooled hot account is spread over
as many tasks as it has buckets and is still handled in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import minutes_between
from ledgerwatch.functions.text import canon, text_eq
from ledgerwatch.operators.common import owners, with_owner
from ledgerwatch.plans import buckets as B
from ledgerwatch.plans.sizing import partitions_for


def burst_counts(transactions: DataFrame, window_seconds: int = 600,
                 bucket_seconds: int = 3600, extra: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Per transaction: how many other transactions of the account follow within the window.

    Counts rows with txn_time in [t, t + window], both ends inclusive,
    same-second rows included, earlier rows not.  Rows in the first
    ``window_seconds`` of each hour are copied into the previous hour's
    partition, which makes every look-ahead local to one partition.
    """
    cols = ["txn_id", "account_id", "txn_time", *extra]
    rows = B.bucketed(transactions.select(*cols), "txn_time", bucket_seconds)
    rows = B.cluster(B.with_halo(rows, bucket_seconds, window_seconds, forward=True), "account_id", partitions=partitions)
    frame = B.bucket_window("account_id", B.SECS).rangeBetween(0, window_seconds)
    return (rows.withColumn("burst_count", F.count(F.lit(1)).over(frame) - 1)
            .where(F.col(B.PRIMARY)).drop(B.PRIMARY, B.BUCKET, B.SECS))


def rapid_burst(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                window_seconds: int = 600, min_others: int = 2,
                bucket_seconds: int = 3600) -> DataFrame:
    """Transactions followed by at least ``min_others`` more of the account within 10 minutes."""
    counted = burst_counts(transactions, window_seconds, bucket_seconds, ("amount", "status"), partitions_for(transactions))
    hits = counted.where(F.col("burst_count") >= min_others)
    rows = with_owner(hits, accounts, customers, (), ["full_name"])
    return (rows.select("txn_id", "account_id", "full_name", "txn_time", "amount",
                        (F.col("burst_count") + 1).cast("bigint").alias("transactions_in_window"),
                        "status")
            .orderBy(F.desc("transactions_in_window"), "txn_time", "txn_id"))


def city_steps(transactions: DataFrame, max_minutes: int = 120, bucket_seconds: int = 21600,
               extra: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Every transaction with its account's previous one; ``hit`` marks city changes in under ``max_minutes``.

    The predecessor is the previous row by (txn_time, txn_id).  Rows in the
    last ``max_minutes`` of each bucket are copied into the next one's partition:
    a predecessor outside that halo is at least ``max_minutes`` earlier and
    could never qualify, so ``hit`` is exact for every row.  The fields of an
    earlier predecessor may be null.
    """
    cols = ["txn_id", "account_id", "txn_time", "location_city", *extra]
    rows = B.bucketed(transactions.select(*cols), "txn_time", bucket_seconds)
    rows = B.cluster(B.with_halo(rows, bucket_seconds, max_minutes * 60, forward=False),
                     "account_id", partitions=partitions)
    w = B.bucket_window("account_id", "txn_time", "txn_id")
    hit = (canon("city_from") != canon("location_city")) & (F.col("minutes_apart") < max_minutes)
    return (rows.withColumn("city_from", F.lag("location_city").over(w))
            .withColumn("time_from", F.lag("txn_time").over(w)).where(B.PRIMARY)
            .withColumn("minutes_apart", minutes_between("time_from", "txn_time"))
            .withColumn("hit", F.coalesce(hit, F.lit(False)))
            .withColumnsRenamed({"location_city": "city_to", "txn_time": "time_to"})
            .drop(B.PRIMARY, B.BUCKET, B.SECS))


def city_hops(transactions: DataFrame, max_minutes: int = 120, bucket_seconds: int = 21600,
              extra: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Consecutive transactions of an account in different cities less than ``max_minutes`` apart."""
    return city_steps(transactions, max_minutes, bucket_seconds, extra, partitions).where("hit").drop("hit")


def geo_velocity(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                 max_minutes: int = 120) -> DataFrame:
    """City changes between consecutive transactions less than two hours apart."""
    hops = city_hops(transactions, max_minutes, extra=("amount",), partitions=partitions_for(transactions))
    rows = with_owner(hops, accounts, customers, (), ["full_name"])
    return (rows.select("account_id", "full_name", "txn_id", "city_from", "city_to", "time_from",
                        "time_to", "minutes_apart", "amount")
            .orderBy("minutes_apart", "txn_id"))


def amount_ranks(rows: DataFrame, key: str = "account_id", width: int = 1000, partitions: int | None = None) -> DataFrame:
    """Per (key, amount): 1 + number of the key's rows with a larger amount.

    Ties collapse first ((key, amount) counts), then amounts are grouped into
    value bands of ``width``: a band holds at most ``width * 100`` distinct
    cent amounts, and a key has at most (amount range / width) bands, so both
    windows stay bounded even for the hot account.  Amounts seldom repeat, so
    ``partitions`` should follow the number of rows.
    """
    rows = rows.withColumn("_band", F.floor(F.col("amount") / width).cast("bigint"))
    if partitions:
        rows = rows.repartition(partitions, key, "_band")
    counts = rows.groupBy(key, "_band", "amount").agg(F.count(F.lit(1)).alias("n"))
    bands = counts.groupBy(key, "_band").agg(F.sum("n").alias("band_n"))
    above_band = Window.partitionBy(key).orderBy(F.desc("_band")).rowsBetween(
        Window.unboundedPreceding, -1)
    bands = bands.select(key, "_band", F.coalesce(F.sum("band_n").over(above_band), F.lit(0))
                         .alias("above_band"))
    in_band = Window.partitionBy(key, "_band").orderBy(F.desc("amount")).rowsBetween(
        Window.unboundedPreceding, -1)
    return (counts.withColumn("above_in", F.coalesce(F.sum("n").over(in_band), F.lit(0)))
            .join(bands, [key, "_band"])
            .select(key, "amount", (F.col("above_band") + F.col("above_in") + 1).cast("int")
                    .alias("amount_rank")))


def running_balances(transactions: DataFrame, bucket_seconds: int = 3600, owned: DataFrame | None = None) -> DataFrame:
    """Per transaction: running signed balance, 1-based sequence and amount rank in its account.

    Running values are the bucket's own running values plus the totals of the
    account's earlier buckets (a window over one row per bucket).  With
    ``owned`` (account_id and further columns), only its accounts' transactions
    are returned, with these columns; they join the buckets' totals, so an
    account with very many transactions isn't one task.

    Every shuffle of the transactions has a number of partitions that follows
    their count, so the memory of a task stays the same as they grow.
    """
    signed = (F.when(text_eq("txn_type", "CREDIT"), F.col("amount"))
              .when(text_eq("txn_type", "DEBIT"), -F.col("amount")))
    n = partitions_for(transactions)
    rows = B.bucketed(transactions.select("txn_id", "account_id", "txn_time", "amount",
                                          "txn_type"), "txn_time", bucket_seconds)
    rows = B.cluster(rows, "account_id", partitions=n).withColumn("_signed", signed)
    prefix = B.bucket_prefix(rows, "account_id", {
        "_n_before": F.lit(1), "_s_before": F.col("_signed"),
        "_c_before": F.when(F.col("_signed").isNotNull(), 1).otherwise(0)}, n)
    if owned is not None:
        prefix = prefix.join(owned, "account_id")
    w = B.bucket_window("account_id", "txn_time", "txn_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    run = (rows.withColumn("_n", F.row_number().over(w)).withColumn("_c", F.count("_signed").over(upto))
           .withColumn("_s", F.sum("_signed").over(upto))
           .join(prefix, ["account_id", B.BUCKET], "inner")
           .withColumn("txn_sequence", (F.col("_n_before") + F.col("_n")).cast("int"))
           .withColumn("running_balance",
                       F.when(F.col("_c_before") + F.col("_c") > 0,
                              (F.col("_s_before") + F.coalesce("_s", F.lit(0))).cast("decimal(25,2)"))))
    ranks = amount_ranks(rows.select("account_id", "amount"), partitions=n)
    more = [c for c in owned.columns if c != "account_id"] if owned is not None else []
    return (run.select("txn_id", "account_id", "txn_time", "amount", "txn_type", "running_balance", "txn_sequence", *more)
            .repartition(n, "account_id", "amount").join(ranks, ["account_id", "amount"], "inner")
            .select("txn_id", "account_id", "txn_time", "amount", "txn_type", "running_balance",
                    "txn_sequence", "amount_rank", *more))


def running_balance_all(transactions: DataFrame, accounts: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Running balance, sequence and amount rank for every transaction of every owned account."""
    owned = owners(accounts, customers, (), ["full_name"]).select("account_id", "full_name")
    return running_balances(transactions, owned=owned).select(
        "account_id", "full_name", "txn_id", "txn_time", "amount", "txn_type", "running_balance", "txn_sequence", "amount_rank")


def running_balance(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                    n: int = 500) -> DataFrame:
    """The first ``n`` rows of the running balance by (account_id, txn_time, txn_id).

    Only the ``n`` smallest owned accounts with transactions can contribute, so
    they are picked first (a distributed top-n over per-account counts) and
    the sequence work runs on those accounts alone.
    """
    owned = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi").select("account_id")
    active = transactions.select("account_id").distinct().join(owned, "account_id", "left_semi")
    first = active.orderBy("account_id").limit(n)
    subset = transactions.join(first, "account_id", "left_semi")
    return (running_balance_all(subset, accounts, customers)
            .orderBy("account_id", "txn_time", "txn_id").limit(n))
