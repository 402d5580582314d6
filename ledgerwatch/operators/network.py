"""Accounts as a network: linked to the devices and IP addresses that they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.text import canon
from ledgerwatch.operators.common import alerted_txns
from ledgerwatch.plans.components import connected_components
from ledgerwatch.session import scratch_path


def account_links(transactions: DataFrame) -> DataFrame:
    """Each account and identifier that occur together, once; a device and an address are never the same identifier."""
    used = F.explode(F.array(F.struct(F.lit("device").alias("kind"), canon("device_id").alias("value")),
                             F.struct(F.lit("address").alias("kind"), canon("ip_address").alias("value"))))
    return (transactions.select("account_id", used.alias("identifier")).where("identifier.value is not null")
            .distinct())


def alert_risk_spread(transactions: DataFrame, fraud_alerts: DataFrame, jump: float = 0.15, tolerance: float = 0.001) -> DataFrame:
    """Closeness of every account to alerted ones: where a random walk that keeps returning to these spends its steps.

    With chance ``jump``, and where there is no link, the walker jumps to an
    alerted account; otherwise it follows a link.  Returns (account_id, alerted,
    risk_share), within ``tolerance`` of the exact shares and 0 where no chain of
    links leads to an alerted account.

    Two steps, from account to identifier to account, make one round.  What
    comes back to the account it left is solved for instead of iterated.  So
    identifiers of a single account, nearly all of them, drop out of the rounds.
    """
    spark = transactions.sparkSession
    keep = (1 - jump) ** 2
    alerted = alerted_txns(transactions, fraud_alerts, ["account_id"]).select("account_id").distinct().withColumn("alerted", F.lit(True))
    links, ranks = scratch_path(spark, "account-links"), scratch_path(spark, "risk-spread")
    account_links(transactions).write.parquet(links)
    pairs = spark.read.parquet(links)
    users = pairs.groupBy("identifier").agg(F.count(F.lit(1)).alias("users"))
    own = (pairs.join(users, "identifier").groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("links"), F.sum(1 / F.col("users")).alias("back")))
    start = (transactions.select("account_id").distinct().join(alerted, "account_id", "left").join(own, "account_id", "left")
             .select("account_id", F.coalesce("alerted", F.lit(False)).alias("alerted"), "links",
                     F.coalesce(keep * F.col("back") / F.col("links"), F.lit(0.0)).alias("returns")))
    start.write.parquet(f"{ranks}/accounts")
    accounts = spark.read.parquet(f"{ranks}/accounts")
    sources, unlinked = accounts.where("alerted").agg(F.count(F.lit(1)), F.count_if(F.col("links").isNull())).first()
    if not sources:
        return accounts.select("account_id", "alerted", F.lit(0.0).alias("risk_share"))
    # Steps spent anywhere per jump, from the balance of steps and jumps.
    steps = (1 - (1 - jump) * unlinked / sources) / jump
    share = F.when(F.col("alerted"), 1.0 / sources).otherwise(0.0)

    (pairs.join(users.where("users > 1"), "identifier").join(accounts.select("account_id", "links"), "account_id")
     .write.parquet(f"{ranks}/shared"))
    shared = spark.read.parquet(f"{ranks}/shared")
    now = accounts.withColumn("steps", share / (1 - F.col("returns")))
    rounds = 0
    while True:
        rounds += 1
        sent = (shared.join(now.where("steps > 0").select("account_id", "steps"), "account_id")
                .groupBy("identifier").agg(F.sum(F.col("steps") / F.col("links")).alias("flow")))
        got = (shared.join(sent, "identifier").groupBy("account_id").agg(F.sum(F.col("flow") / F.col("users")).alias("flow"),
                                                                         F.sum(1 / F.col("users")).alias("own")))
        # What an account sent to shared identifiers and got back itself is part of its returns already.
        others = F.greatest(keep * (F.col("flow") - F.col("steps") * F.col("own") / F.col("links")), F.lit(0.0))
        new = (share + F.coalesce(others, F.lit(0.0))) / (1 - F.col("returns"))
        (now.join(got, "account_id", "left").select(*accounts.columns, new.alias("steps"), F.col("steps").alias("before"))
         .write.parquet(f"{ranks}/{rounds}"))
        now = spark.read.parquet(f"{ranks}/{rounds}")
        change = now.where("steps > 0").agg(F.max(F.abs(F.col("steps") - F.col("before")) / F.col("steps"))).first()[0]
        # Later rounds add at most the last change once more for each round that steps have travelled.
        if change * rounds <= tolerance:
            return now.select("account_id", "alerted", (F.col("steps") / steps).alias("risk_share"))


def _lowered(links: DataFrame, one: str, other: str) -> DataFrame:
    """Links with new levels of ``one`` end: the largest k for which it has k links to ends of level k or more.

    Links are counted per level first, so an end with very many links isn't one task.
    """
    counts = links.groupBy(one, F.least(f"{one}_level", f"{other}_level").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy(one).orderBy(F.desc("k")))
    levels = counts.select(one, F.least("k", reached).alias("k")).groupBy(one).agg(F.max("k").alias("k"))
    return links.join(levels, one).select("account_id", "identifier", F.col("k").alias(f"{one}_level"), f"{other}_level",
                                          (F.col("k") < F.col(f"{one}_level")).alias("lowered"))


def _core_levels(links: DataFrame, root: str) -> DataFrame:
    """Links with the highest level, in the sense of :func:`dense_account_groups`, of their account and identifier.

    Levels start as numbers of links.  Accounts and identifiers are lowered in
    turn until one turn changes nothing; all levels settle in the same turns.
    """
    ends, turns, lowered = ("identifier", "account_id"), 0, True
    while lowered or turns < 2:
        _lowered(links, *ends).write.parquet(f"{root}/levels-{turns}")
        links = links.sparkSession.read.parquet(f"{root}/levels-{turns}")
        lowered = links.agg(F.max("lowered")).first()[0]
        ends, turns = ends[::-1], turns + 1
    return links


def dense_account_groups(transactions: DataFrame) -> DataFrame:
    """Tightly knit groups of accounts that use many of the same devices and addresses.

    In a group of level k every account, device and address has at least k links
    to other members.  Returns one row per account with a link: its highest
    level, and the smallest account, the accounts and the identifiers of its
    group there.  An account without device and address has no row.

    Most identifiers serve one account.  They count in groups of level 1 only and
    take no part in the search for levels.  The groups of all levels are found
    together, as components of accounts that are repeated for each level.
    """
    spark = transactions.sparkSession
    root = scratch_path(spark, "dense-groups")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    pairs = stored(account_links(transactions), "pairs")
    shared = stored(pairs.groupBy("identifier").agg(F.count(F.lit(1)).alias("identifier_level")).where("identifier_level > 1")
                    .withColumn("number", F.monotonically_increasing_id()), "shared")
    links = stored(pairs.join(shared, "identifier", "left")
                   .select("account_id", F.col("number").alias("identifier"), "identifier_level"), "links")
    own = links.groupBy("account_id").agg(F.count("identifier").alias("account_id_level"),
                                          F.count_if(F.col("identifier").isNull()).alias("unshared"))
    core = _core_levels(links.where("identifier is not null").join(own.drop("unshared"), "account_id"), root)
    reached = core.groupBy("account_id").agg(F.max("account_id_level").alias("highest"))
    accounts = stored(own.join(reached, "account_id", "left")
                      .select("account_id", "unshared", F.coalesce("highest", F.lit(1)).alias("highest")), "accounts")

    levels = F.array(*[F.lit(r.highest) for r in accounts.select("highest").distinct().collect()]).cast("array<long>")
    each_level = lambda highest: F.explode(F.filter(levels, lambda k: k <= F.col(highest))).alias("level")
    # An identifier's account of the highest level is in all its groups, so tying the others to that one is enough.
    centres = (core.groupBy("identifier").agg(F.max("identifier_level").alias("highest"),
                                              F.max(F.struct("account_id_level", "account_id")).alias("top"))
               .select("identifier", "highest", F.col("top.account_id").alias("centre")))
    ties = (core.join(centres, "identifier").where("account_id != centre").groupBy("account_id", "centre")
            .agg(F.max(F.least("account_id_level", "identifier_level")).alias("highest"))
            .select("account_id", "centre", each_level("highest")))
    labels = connected_components(ties.select(F.struct("level", "account_id").alias("a"),
                                              F.struct("level", F.col("centre").alias("account_id")).alias("b")), "a", "b")
    held = (centres.groupBy(F.col("centre").alias("account_id"), "highest").agg(F.count(F.lit(1)).alias("n"))
            .select("account_id", "n", each_level("highest")).groupBy("level", "account_id").agg(F.sum("n").alias("held")))
    members = stored(accounts.select("account_id", "highest", "unshared", each_level("highest"))
                     .join(labels.select("vertex.*", F.col("component.account_id").alias("group_id")), ["level", "account_id"], "left")
                     .join(held, ["level", "account_id"], "left")
                     .select("account_id", "highest", "level", F.coalesce("group_id", "account_id").alias("group_id"),
                             (F.coalesce("held", F.lit(0)) + F.when(F.col("level") == 1, F.col("unshared")).otherwise(0)).alias("held")),
                     "members")
    sizes = members.groupBy("level", "group_id").agg(F.count(F.lit(1)).alias("group_accounts"), F.sum("held").alias("group_identifiers"))
    return (members.where("level = highest").join(sizes, ["level", "group_id"])
            .select("account_id", F.col("level").cast("int").alias("level"), "group_id", "group_accounts", "group_identifiers"))
