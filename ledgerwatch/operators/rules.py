"""Alert rules and the job that appends their new alerts.

The four rules read one projection of transactions: rows matching any rule
are kept before the txn_id dedup, each row yields an array of the rules it
hits (exploded), Repeated Failed Attempts adds a semi-join on the per-account
failure count, and a single anti-join on (txn_id, fraud_type) against the
existing alerts keeps only new ones.  Because each rule emits at most one
alert per transaction and reads only its own fraud_type, this is equivalent
to running the four inserts one after another.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema as S
from ledgerwatch.functions.money import RUPEE, amount_text, time_of_day
from ledgerwatch.functions.text import canon, text_eq, text_in
from ledgerwatch.plans.global_rank import global_row_number
from ledgerwatch.session import list_dir, write_marker
from ledgerwatch.sources.tables import distinct_txns

HIGH_VALUE = "High Value Transfer"
NIGHT = "Night-Time High Value"
REPEATED_FAILED = "Repeated Failed Attempts"
UNUSUAL_MERCHANT = "Unusual Merchant Pattern"

# Order in which the rules run (and in which new alert ids are handed out).
RULE_ORDER = [HIGH_VALUE, NIGHT, REPEATED_FAILED, UNUSUAL_MERCHANT]

# Merchant categories the Unusual Merchant Pattern rule watches.
WATCHED_MERCHANTS = ["Crypto Exchange", "International", "Gaming"]

ALERT_COLUMNS = ["txn_id", "fraud_type", "risk_score", "alert_time", "notes"]


def _ts(as_of: str | dt.datetime) -> Column:
    value = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.lit(value).cast("timestamp_ntz")


def _high_value_hit() -> Column:
    return text_eq("txn_type", "DEBIT") & text_eq("status", "SUCCESS") & (F.col("amount") > 80000)


def _night_hit() -> Column:
    return (F.hour("txn_time").between(1, 3) & (F.col("amount") > 10000)
            & text_eq("txn_type", "DEBIT"))


def _merchant_hit() -> Column:
    return text_in("merchant_category", WATCHED_MERCHANTS) & (F.col("amount") > 50000)


def _failed() -> Column:
    return text_eq("status", "FAILED")


def _high_value_alert() -> Column:
    score = (F.when(F.col("amount") > 200000, 95).when(F.col("amount") > 100000, 85).otherwise(75))
    note = F.concat(F.lit(f"Amount {RUPEE}"), amount_text("amount"), F.lit(" exceeds threshold"))
    return F.struct(F.lit(HIGH_VALUE).alias("fraud_type"), score.cast("tinyint").alias("risk_score"),
                    note.alias("notes"))


def _night_alert() -> Column:
    note = F.concat(F.lit("Transaction at "), time_of_day("txn_time"), F.lit(f" for {RUPEE}"),
                    amount_text("amount"))
    return F.struct(F.lit(NIGHT).alias("fraud_type"), F.lit(80).cast("tinyint").alias("risk_score"),
                    note.alias("notes"))


def _failed_alert() -> Column:
    return F.struct(F.lit(REPEATED_FAILED).alias("fraud_type"),
                    F.lit(70).cast("tinyint").alias("risk_score"),
                    F.lit("Account has multiple failed transactions").alias("notes"))


def _merchant_alert() -> Column:
    return F.struct(F.lit(UNUSUAL_MERCHANT).alias("fraud_type"),
                    F.lit(65).cast("tinyint").alias("risk_score"),
                    F.concat(F.lit("High-risk merchant: "), F.col("merchant_category")).alias("notes"))


def not_yet_alerted(candidates: DataFrame, fraud_alerts: DataFrame) -> DataFrame:
    """Candidates whose (txn_id, fraud_type) has no existing alert (case-insensitive type)."""
    existing = fraud_alerts.select("txn_id", canon("fraud_type").alias("_k"))
    return (candidates.withColumn("_k", canon("fraud_type"))
            .join(existing, ["txn_id", "_k"], "left_anti").drop("_k"))


def _finish(cand: DataFrame, fraud_alerts: DataFrame, as_of) -> DataFrame:
    return not_yet_alerted(cand, fraud_alerts).select(
        "txn_id", "fraud_type", "risk_score", _ts(as_of).alias("alert_time"), "notes")


def _rule_rows(transactions: DataFrame, hit: Column, alert: Column) -> DataFrame:
    cols = ["txn_id", "account_id", "amount", "txn_type", "txn_time", "merchant_category", "status"]
    rows = distinct_txns(transactions.select(*cols).where(hit))
    return rows.select("txn_id", alert.alias("a")).select("txn_id", "a.*")


def failing_accounts(transactions: DataFrame, min_failed: int = 3) -> DataFrame:
    """Accounts with at least ``min_failed`` FAILED transactions (once per txn_id)."""
    failed = distinct_txns(transactions.where(_failed()).select("txn_id", "account_id"))
    return (failed.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_failed).select("account_id"))


def _failed_rows(transactions: DataFrame, min_failed: int = 3) -> DataFrame:
    failed = distinct_txns(transactions.where(_failed()).select("txn_id", "account_id"))
    return (failed.join(failing_accounts(transactions, min_failed), "account_id", "left_semi")
            .select("txn_id", _failed_alert().alias("a")).select("txn_id", "a.*"))


def rule_high_value_transfer(transactions, fraud_alerts, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """High Value Transfer proposals: successful debits above 80,000 not yet alerted."""
    return _finish(_rule_rows(transactions, _high_value_hit(), _high_value_alert()),
                   fraud_alerts, as_of)


def rule_night_high_value(transactions, fraud_alerts, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Night-Time High Value proposals: debits above 10,000 between 01:00 and 03:59."""
    return _finish(_rule_rows(transactions, _night_hit(), _night_alert()),
                   fraud_alerts, as_of)


def rule_repeated_failed(transactions, fraud_alerts, as_of=S.DEFAULT_AS_OF,
                         min_failed: int = 3) -> DataFrame:
    """Repeated Failed Attempts proposals: every failure of accounts with three or more."""
    return _finish(_failed_rows(transactions, min_failed), fraud_alerts, as_of)


def rule_unusual_merchant(transactions, fraud_alerts, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Unusual Merchant Pattern proposals: amounts above 50,000 at watched categories."""
    return _finish(_rule_rows(transactions, _merchant_hit(), _merchant_alert()),
                   fraud_alerts, as_of)


def all_rule_candidates(transactions: DataFrame, fraud_alerts: DataFrame,
                        as_of=S.DEFAULT_AS_OF, min_failed: int = 3,
                        rules: list[str] | None = None) -> DataFrame:
    """New alerts of all (or the named) rules from one scan of transactions."""
    rules = rules or RULE_ORDER
    row_rules = [(HIGH_VALUE, _high_value_hit, _high_value_alert),
                 (NIGHT, _night_hit, _night_alert),
                 (UNUSUAL_MERCHANT, _merchant_hit, _merchant_alert)]
    row_rules = [r for r in row_rules if r[0] in rules]
    parts = []
    if row_rules:
        cols = ["txn_id", "account_id", "amount", "txn_type", "txn_time", "merchant_category",
                "status"]
        any_hit = None
        for _, hit, _ in row_rules:
            any_hit = hit() if any_hit is None else any_hit | hit()
        rows = distinct_txns(transactions.select(*cols).where(any_hit))
        hits = F.array(*[F.when(hit(), alert()) for _, hit, alert in row_rules])
        parts.append(rows.select("txn_id", F.explode(F.filter(hits, lambda x: x.isNotNull()))
                                 .alias("a")).select("txn_id", "a.*"))
    if REPEATED_FAILED in rules:
        parts.append(_failed_rows(transactions, min_failed))
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    return _finish(cand, fraud_alerts, as_of)


# Alert store ----------------------------------------------------------------

@dataclass
class AlertStore:
    """Alerts as a read-only base table plus appended, committed batches.

    Each run writes its new alerts to ``<root>/batches/batch=<n>`` and then a
    marker ``<root>/_commits/<n>``.  Readers take only batches with a marker,
    so a run stopped before its marker leaves nothing visible and its rerun
    (under a new batch number) neither loses nor doubles alerts.  The base
    table is never written.  Ids of new alerts start at ``first_id`` or above
    the largest visible id, whichever is larger.
    """

    spark: SparkSession
    base: DataFrame
    root: str
    first_id: int = 1

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_dir(self.spark, f"{self.root}/_commits") if n.isdigit())

    def batch_path(self, n: int) -> str:
        return f"{self.root}/batches/batch={n}"

    def appended(self) -> DataFrame | None:
        paths = [self.batch_path(n) for n in self.committed()]
        if not paths:
            return None
        return self.spark.read.schema(S.FRAUD_ALERTS).parquet(*paths)

    def alerts(self) -> DataFrame:
        """All visible alerts: base rows and every committed batch."""
        extra = self.appended()
        base = self.base.select(*S.FRAUD_ALERTS.fieldNames())
        return base if extra is None else base.unionByName(extra)

    def next_batch(self) -> int:
        used = [int(n.split("=")[1]) for n in list_dir(self.spark, f"{self.root}/batches")
                if n.startswith("batch=") and n.split("=")[1].isdigit()]
        return max(used + self.committed() + [0]) + 1

    def commit(self, n: int, message: str) -> None:
        write_marker(self.spark, f"{self.root}/_commits/{n}", message)


@dataclass
class DetectResult:
    """Outcome of one rule-job run."""

    counts: DataFrame
    inserted: int
    message: str
    batch: int | None


def detect_and_alert(spark: SparkSession, transactions: DataFrame, store: AlertStore,
                     as_of=S.DEFAULT_AS_OF, min_failed: int = 3) -> DetectResult:
    """Run the four rules, append only new alerts to the store and count them per rule.

    New alert ids continue above the largest visible id (see ``first_id`` of the store), dense, in rule order
    then txn_id (a range-partitioned row number, no single-task window).
    """
    current = store.alerts()
    new = all_rule_candidates(transactions, current, as_of, min_failed)
    rule_rank = F.array_position(F.array(*[F.lit(r) for r in RULE_ORDER]), F.col("fraud_type"))
    new = new.withColumn("_rule", rule_rank)
    max_id = max(current.agg(F.max("alert_id")).first()[0] or 0, store.first_id - 1)
    numbered = global_row_number(new, ["_rule", "txn_id"], name="_rn")
    batch = (numbered.select((F.col("_rn") + F.lit(max_id)).cast("bigint").alias("alert_id"),
                             "txn_id", "fraud_type", "risk_score", "alert_time",
                             F.lit(0).cast("tinyint").alias("resolved"), "notes"))
    n = store.next_batch()
    path = store.batch_path(n)
    batch.write.mode("overwrite").parquet(path)
    written = spark.read.schema(S.FRAUD_ALERTS).parquet(path)
    per_rule = {r["fraud_type"]: r["n"] for r in
                written.groupBy("fraud_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    inserted = sum(per_rule.values())
    message = f"sp_detect_and_alert completed. New alerts inserted: {inserted}"
    store.commit(n, message)
    counts = spark.createDataFrame([(r, int(per_rule.get(r, 0))) for r in RULE_ORDER],
                                   "fraud_type string, new_alerts bigint")
    return DetectResult(counts, inserted, message, n)
