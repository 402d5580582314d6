"""What happens to alerts after they are raised: cases, time to resolution and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schema as S
from ledgerwatch.functions.money import epoch_seconds
from ledgerwatch.functions.text import canon, lower_key
from ledgerwatch.operators.common import alerted_txns
from ledgerwatch.plans.buckets import BUCKET, bucketed


def alert_cases(fraud_alerts: DataFrame, transactions: DataFrame, gap_hours: int = 24) -> DataFrame:
    """An account's alerts bundled into cases that more than ``gap_hours`` of silence separate.

    Alerts of one account within one time bucket as long as the gap always
    share a case.  The search for gaps therefore runs over one row per account
    and bucket, however many alerts an account has.  Alerts without a
    transaction are left out; a transaction's amount counts once per case.
    """
    alerts = bucketed(fraud_alerts.join(alerted_txns(transactions, fraud_alerts, ["account_id", "amount"]), "txn_id"),
                      "alert_time", gap_hours * 3600)
    spans = alerts.groupBy("account_id", BUCKET).agg(F.min("alert_time").alias("first"), F.max("alert_time").alias("last"))
    by_time = Window.partitionBy("account_id").orderBy(BUCKET)
    silence = F.col("first") - F.lag("last").over(by_time)
    opens = F.when(silence.isNull() | (silence > F.make_dt_interval(hours=F.lit(gap_hours))), F.col("first"))
    starts = (spans.withColumn("opens", opens)
              .select("account_id", BUCKET, F.last("opens", ignorenulls=True).over(by_time).alias("case_start")))
    case = ["account_id", "case_start"]
    alerts = alerts.join(starts, ["account_id", BUCKET])
    per_txn = alerts.groupBy(*case, "txn_id").agg(
        F.max("alert_time").alias("last"), F.count(F.lit(1)).alias("n"), F.max("risk_score").alias("risk"),
        F.first("amount").alias("amount"), F.count(F.when(F.col("resolved") == 0, 1)).alias("open"))
    types = alerts.select(*case, canon("fraud_type").alias("type")).distinct().groupBy(*case).agg(F.count("type").alias("fraud_types"))
    return (per_txn.groupBy(*case)
            .agg(F.max("last").alias("case_end"), F.sum("n").alias("alert_count"), F.count(F.lit(1)).alias("flagged_txns"),
                 F.max("risk").alias("max_risk_score"), F.sum("amount").cast("decimal(25,2)").alias("exposure"),
                 F.sum("open").alias("open_alerts"))
            .join(types, case)
            .select(*case, "case_end", "alert_count", "flagged_txns", "fraud_types", "max_risk_score", "exposure", "open_alerts"))


def _with_resolution(fraud_alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    return (fraud_alerts.select("alert_id", lower_key("fraud_type").alias("fraud_type"), "alert_time")
            .join(resolutions.select("alert_id", "resolved_at"), "alert_id", "left"))


def alert_resolution_latency(fraud_alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Alerts, resolved alerts and mean, median and 90th percentile hours to resolution, per fraud type and week.

    The percentiles are exact: equal durations collapse into a count first, and
    a running total over the distinct durations finds the middle ones.
    """
    group = ["fraud_type", "week_start"]
    seconds = epoch_seconds("resolved_at") - epoch_seconds("alert_time")
    tied = (_with_resolution(fraud_alerts, resolutions)
            .groupBy("fraud_type", F.date_trunc("week", "alert_time").cast("date").alias("week_start"), seconds.alias("secs"))
            .agg(F.count(F.lit(1)).alias("n")))
    resolved = F.when(F.col("secs").isNotNull(), F.col("n")).otherwise(0)
    everything = Window.partitionBy(*group)
    upto = F.sum(resolved).over(everything.orderBy("secs").rowsBetween(Window.unboundedPreceding, 0))
    ranked = tied.withColumn("upto", upto).withColumn("all", F.sum(resolved).over(everything))

    def least(reached) -> F.Column:
        """The smallest duration at which the running total has reached a share of all."""
        return F.min(F.when(reached, F.col("secs")))

    return (ranked.groupBy(*group)
            .agg(F.sum("n").alias("alerts"), F.sum(resolved).alias("resolved_alerts"),
                 (F.sum(F.col("secs") * F.col("n")) / F.nullif(F.sum(resolved), F.lit(0)) / 3600).alias("avg_hours"),
                 ((least(F.col("upto") * 2 >= F.col("all")) + least(F.col("upto") * 2 > F.col("all"))) / 7200).alias("median_hours"),
                 (least(F.col("upto") * 10 >= F.col("all") * 9) / 3600).alias("p90_hours")))


def open_alert_backlog(fraud_alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Alerts raised, closed and still open at the end of every calendar day, per fraud type.

    Days without events are there too.  Only the daily counts, a few rows per
    day, are spread over the calendar and added up.
    """
    alerts = _with_resolution(fraud_alerts, resolutions)
    event = F.explode(F.array(F.struct(F.to_date("alert_time").alias("day"), F.lit(1).alias("raised"), F.lit(0).alias("closed")),
                              F.struct(F.to_date("resolved_at").alias("day"), F.lit(0).alias("raised"), F.lit(1).alias("closed"))))
    daily = (alerts.select("fraud_type", event.alias("e")).where("e.day is not null").groupBy("e.day", "fraud_type")
             .agg(F.sum("e.raised").alias("raised"), F.sum("e.closed").alias("closed")))
    calendar = (daily.agg(F.sequence(F.min("day"), F.max("day")).alias("days"), F.collect_set("fraud_type").alias("types"))
                .select(F.explode("days").alias("day"), "types").select("day", F.explode("types").alias("fraud_type")))
    so_far = Window.partitionBy("fraud_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(daily, ["day", "fraud_type"], "left").fillna(0, ["raised", "closed"])
            .withColumn("open_at_end", F.sum(F.col("raised") - F.col("closed")).over(so_far)))


def alert_resolution_survival(fraud_alerts: DataFrame, resolutions: DataFrame, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """Share of alerts still open after so many hours, per fraud type, by the product-limit estimate.

    Alerts that are open at ``as_of`` count as watched until then, so slow cases
    don't drop out of the figures.  Equal times collapse into counts first; the
    windows then run over one row per fraud type and hour.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    closed = resolutions.where(F.col("resolved_at") <= now).groupBy("alert_id").agg(F.min("resolved_at").alias("closed_at"))
    hours = F.greatest(F.floor((epoch_seconds(F.coalesce("closed_at", now)) - epoch_seconds("alert_time")) / 3600), F.lit(0))
    timed = (fraud_alerts.where(F.col("alert_time") <= now).join(closed, "alert_id", "left")
             .groupBy(lower_key("fraud_type").alias("fraud_type"), hours.alias("hours"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("resolved_alerts")))
    by_time = Window.partitionBy("fraud_type").orderBy("hours")
    return (timed.withColumn("at_risk", F.sum("n").over(by_time.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("open_share", F.product(1 - F.col("resolved_alerts") / F.col("at_risk")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .where("resolved_alerts > 0").select("fraud_type", "hours", "at_risk", "resolved_alerts", "open_share"))
