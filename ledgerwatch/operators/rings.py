"""Device-sharing rings: accounts tied together, directly or through chains, by devices.

Accounts that share a device are linked to that device's smallest account
(a star per device), which keeps the edge list linear in (account, device)
pairs even for a device shared by very many accounts; the stars connect the
same accounts as all pairs would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import canon, text_eq
from ledgerwatch.operators.common import txns
from ledgerwatch.plans.components import connected_components


def device_pairs(transactions: DataFrame) -> DataFrame:
    """Distinct (account_id, device key) pairs; device keys ignore case and trailing spaces."""
    return (transactions.where(F.col("device_id").isNotNull())
            .select("account_id", canon("device_id").alias("device")).distinct())


def shared_devices(pairs: DataFrame) -> DataFrame:
    """Devices used by at least two accounts, with their smallest account (the star centre)."""
    return (pairs.groupBy("device").agg(F.count(F.lit(1)).alias("accounts"),
                                        F.min("account_id").alias("centre"))
            .where(F.col("accounts") >= 2))


def device_ring_components(transactions: DataFrame) -> DataFrame:
    """One row per account linked to another: account_id, ring_id (smallest member), ring_size."""
    pairs = device_pairs(transactions)
    stars = (pairs.join(shared_devices(pairs).select("device", "centre"), "device")
             .select(F.col("account_id").alias("src"), F.col("centre").alias("dst")))
    labels = connected_components(stars)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return (labels.join(sizes, "component")
            .select(F.col("vertex").alias("account_id"), F.col("component").alias("ring_id"),
                    F.col("ring_size").cast("bigint")))


def ring_risk_summary(transactions: DataFrame, fraud_alerts: DataFrame,
                      rings: DataFrame | None = None) -> DataFrame:
    """Per ring: size, shared devices, activity, failures and alert rows."""
    rings = rings if rings is not None else device_ring_components(transactions)
    members = rings.select("account_id", "ring_id", "ring_size")
    pairs = device_pairs(transactions)
    shared = (shared_devices(pairs).select("device", "centre")
              .join(members.select(F.col("account_id").alias("centre"), "ring_id"), "centre")
              .groupBy("ring_id").agg(F.count(F.lit(1)).alias("shared_devices")))
    t = txns(transactions, ["account_id", "amount", "status"]).join(
        members.select("account_id", "ring_id"), "account_id")
    alerts = fraud_alerts.groupBy("txn_id").agg(F.count(F.lit(1)).alias("alerts"))
    activity = (t.join(alerts, "txn_id", "left").groupBy("ring_id")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.sum("amount").cast("decimal(25,2)").alias("total_volume"),
                     F.count(F.when(text_eq("status", "FAILED"), 1)).alias("failed_count"),
                     F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("alert_count")))
    sizes = members.select("ring_id", "ring_size").distinct()
    return (sizes.join(shared, "ring_id", "left").join(activity, "ring_id", "left")
            .select("ring_id", "ring_size",
                    F.coalesce("shared_devices", F.lit(0)).cast("bigint").alias("shared_devices"),
                    F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
                    "total_volume",
                    F.coalesce("failed_count", F.lit(0)).cast("bigint").alias("failed_count"),
                    F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"))
            .orderBy(F.desc("alert_count"), "ring_id"))


DEVICE_RING_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT account_id AS a, upper(rtrim(device_id)) AS d FROM transactions WHERE device_id IS NOT NULL),
e AS (SELECT DISTINCT p1.a AS src, p2.a AS dst FROM pairs p1 JOIN pairs p2 ON p1.d = p2.d AND p1.a <> p2.a),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
m AS (SELECT src, min(dst) AS lo, count(DISTINCT dst) FILTER (WHERE dst <> src) AS others FROM reach GROUP BY src)
SELECT src AS account_id, least(src, lo) AS ring_id, others + 1 AS ring_size FROM m
"""

RING_RISK_SUMMARY_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT account_id AS a, upper(rtrim(device_id)) AS d FROM transactions WHERE device_id IS NOT NULL),
e AS (SELECT DISTINCT p1.a AS src, p2.a AS dst FROM pairs p1 JOIN pairs p2 ON p1.d = p2.d AND p1.a <> p2.a),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
m AS (SELECT src AS account_id, least(src, min(dst)) AS ring_id, count(DISTINCT dst) FILTER (WHERE dst <> src) + 1 AS ring_size
      FROM reach GROUP BY src),
sd AS (SELECT m.ring_id, count(DISTINCT p.d) AS shared_devices FROM pairs p JOIN m ON p.a = m.account_id
       WHERE p.d IN (SELECT d FROM pairs GROUP BY d HAVING count(*) >= 2) GROUP BY 1),
t AS (SELECT DISTINCT * FROM transactions),
al AS (SELECT txn_id, count(*) AS n FROM fraud_alerts GROUP BY 1),
act AS (SELECT m.ring_id, count(*) AS txn_count, sum(t.amount) AS total_volume,
               count(*) FILTER (WHERE upper(rtrim(t.status)) = 'FAILED') AS failed_count, coalesce(sum(al.n), 0) AS alert_count
        FROM t JOIN m ON t.account_id = m.account_id LEFT JOIN al ON al.txn_id = t.txn_id GROUP BY 1)
SELECT r.ring_id, r.ring_size, coalesce(sd.shared_devices, 0) AS shared_devices, coalesce(act.txn_count, 0) AS txn_count,
       act.total_volume, coalesce(act.failed_count, 0) AS failed_count, coalesce(act.alert_count, 0) AS alert_count
FROM (SELECT DISTINCT ring_id, ring_size FROM m) r LEFT JOIN sd ON sd.ring_id = r.ring_id LEFT JOIN act ON act.ring_id = r.ring_id
ORDER BY alert_count DESC, r.ring_id
"""
