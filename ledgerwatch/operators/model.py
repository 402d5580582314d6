"""Alert model: learn from past alerts which transactions get flagged.

The model learns from transactions before a cut-off time and the alerts raised
by then, and is measured on the later ones.  A transaction's features are known
when it happens: its own fields, how much its account did and failed before,
and how long account and customer have existed.  All are DataFrame
aggregates and windows; training is Spark ML logistic regression, which keeps
the rows on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schema as S
from ledgerwatch.functions.text import canon, text_eq, text_in
from ledgerwatch.operators.rules import WATCHED_MERCHANTS
from ledgerwatch.plans import buckets as B
from ledgerwatch.plans.global_rank import global_row_number
from ledgerwatch.plans.sizing import partitions_for

TEST_FROM = "2023-11-01 00:00:00"
DAY = 86400
CATEGORICAL = ["txn_type_k", "status_k", "merchant_k", "hour_k", "account_type_k"]
NUMERIC = ["log_amount", "over_10k", "over_50k", "over_80k", "over_200k", "night_over_10k", "debit_over_80k", "watched_over_50k",
           "log_earlier_txns", "log_earlier_failed", "failed_again", "log_account_days", "log_customer_days"]


def _from(time: str) -> Column:
    return F.lit(time).cast("timestamp_ntz")


def alert_features(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, fraud_alerts: DataFrame,
                   test_from: str = TEST_FROM) -> DataFrame:
    """One row per transaction: features, ``label`` (alerted before ``test_from``) and ``flagged`` (ever alerted).

    Earlier activity counts strictly earlier seconds only.  An account's rows
    are split by day, and days get the totals of those before them, so an
    account with very many rows isn't one task.  Account and customer fields
    join these few rows per account and day, not the transactions.  The number
    of partitions follows the number of transactions, which bounds a task's memory.
    """
    n = partitions_for(transactions)
    t = B.cluster(B.bucketed(transactions.select(
        "txn_id", "account_id", "amount", "txn_type", "txn_time", "merchant_category", "status",
        text_eq("status", "FAILED").cast("int").alias("failed")), "txn_time", DAY), "account_id", partitions=n)
    earlier = B.bucket_window("account_id", B.SECS).rangeBetween(Window.unboundedPreceding, -1)
    owner = (accounts.select("account_id", "customer_id", canon("account_type").alias("account_type_k"), "opened_at")
             .join(customers.select("customer_id", "created_at"), "customer_id", "left").drop("customer_id"))
    days = (B.bucket_prefix(t, "account_id", {"txns_before": F.lit(1), "failed_before": F.col("failed")}, n)
            .join(owner, "account_id", "left"))
    alerted = fraud_alerts.groupBy("txn_id").agg((F.min("alert_time") < _from(test_from)).cast("double").alias("label"),
                                                 F.lit(1).alias("flagged"))
    amount = F.col("amount").cast("double")

    def age(since: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.datediff("txn_time", since), F.lit(0)), F.lit(0)).cast("double"))

    return (t.withColumn("txns_today", F.count(F.lit(1)).over(earlier))
            .withColumn("failed_today", F.coalesce(F.sum("failed").over(earlier), F.lit(0)))
            .join(days, ["account_id", B.BUCKET]).repartition(n, "txn_id").join(alerted, "txn_id", "left")
            .withColumn("failures", F.col("failed_before") + F.col("failed_today"))
            .select("txn_id", "account_id", "txn_time", F.coalesce("label", F.lit(0.0)).alias("label"),
                    F.coalesce("flagged", F.lit(0)).alias("flagged"),
                    canon("txn_type").alias("txn_type_k"), canon("status").alias("status_k"),
                    canon("merchant_category").alias("merchant_k"), F.hour("txn_time").cast("string").alias("hour_k"),
                    F.coalesce("account_type_k", F.lit("NONE")).alias("account_type_k"),
                    F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
                    *[(amount > v).cast("double").alias(n) for n, v in
                      [("over_10k", 10000), ("over_50k", 50000), ("over_80k", 80000), ("over_200k", 200000)]],
                    ((amount > 10000) & F.hour("txn_time").between(1, 3)).cast("double").alias("night_over_10k"),
                    ((amount > 80000) & text_eq("txn_type", "DEBIT")).cast("double").alias("debit_over_80k"),
                    ((amount > 50000) & text_in("merchant_category", WATCHED_MERCHANTS)).cast("double").alias("watched_over_50k"),
                    F.log1p(F.col("txns_before") + F.col("txns_today")).alias("log_earlier_txns"),
                    F.log1p("failures").alias("log_earlier_failed"),
                    ((F.col("failed") == 1) & (F.col("failures") >= 2)).cast("double").alias("failed_again"),
                    age("opened_at").alias("log_account_days"), age("created_at").alias("log_customer_days")))


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMERIC, outputCol="num_raw")
    scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    assemble = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["num"],
                               outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001)
    return Pipeline(stages=[*idx, ohe, num, scale, assemble, lr])


@dataclass
class AlertModel:
    """A fitted pipeline and its area under the ROC curve on later transactions."""

    model: PipelineModel
    test_auc: float


def fit_alert_model(features: DataFrame, test_from: str = TEST_FROM) -> AlertModel:
    """Fit on the transactions before ``test_from`` and measure ROC AUC on the others."""
    past = F.col("txn_time") < _from(test_from)
    model = _pipeline().fit(features.where(past))
    later = model.transform(features.where(~past)).withColumn("flagged", F.col("flagged").cast("double"))
    return AlertModel(model, float(BinaryClassificationEvaluator(labelCol="flagged").evaluate(later)))


def score_transactions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """txn_id, account_id, flagged (ever alerted) and flag_probability for every transaction."""
    return (model.transform(features)
            .select("txn_id", "account_id", "flagged", vector_to_array("probability")[1].alias("flag_probability")))


def transaction_alert_model(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                            fraud_alerts: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Train on the alerts raised before ``test_from`` and score every transaction.

    The feature table is checkpointed once: the fitting stages each pass over
    it, and the checkpoint keeps them from recomputing its joins.
    """
    feats = alert_features(transactions, accounts, customers, fraud_alerts, test_from).checkpoint(eager=True)
    fitted = fit_alert_model(feats, test_from)
    return score_transactions(fitted.model, feats).withColumn("model_test_auc", F.lit(fitted.test_auc))


def flag_rate_report(scores: DataFrame, fraud_alerts: DataFrame, percents: Sequence[int] = (1, 2, 5)) -> DataFrame:
    """Precision and recall, per fraud type, of flagging the highest-scored share of ``scores``.

    ``scores`` has txn_id and flag_probability; ties go to the smaller txn_id.
    "All" stands for any alert.  A ratio without a denominator is null.
    """
    ranked = global_row_number(scores.select((-F.col("flag_probability")).alias("low"), "txn_id"), ["low", "txn_id"],
                               partitions_for(scores), "place", "held_out")
    kinds = {**{k: F.max(text_eq("fraud_type", k)) for k in S.FRAUD_TYPES}, "All": F.lit(True)}
    alerted = fraud_alerts.groupBy("txn_id").agg(*[has.alias(kind) for kind, has in kinds.items()])
    counts = ranked.join(alerted, "txn_id", "left").agg(
        F.coalesce(F.max("held_out"), F.lit(0)).cast("bigint").alias("n"),
        *[F.count_if(F.col(f"`{k}`")).alias(f"positives {k}") for k in kinds],
        *[F.count_if(F.col(f"`{k}`") & (F.col("place") * 100 <= F.col("held_out") * p)).alias(f"{p} {k}")
          for k in kinds for p in percents])
    rows = [F.struct(F.lit(k).alias("fraud_type"), F.lit(p).alias("flag_percent"), F.col("n").alias("held_out_txns"),
                     F.col(f"`positives {k}`").alias("positives"), F.floor(F.col("n") * p / 100).alias("flagged"),
                     F.col(f"`{p} {k}`").alias("true_positives")) for k in kinds for p in percents]
    return (counts.select(F.inline(F.array(*rows)))
            .withColumn("precision", F.col("true_positives") / F.nullif("flagged", F.lit(0)))
            .withColumn("recall", F.col("true_positives") / F.nullif("positives", F.lit(0))))


def transaction_alert_model_eval(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                                 fraud_alerts: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """How well the alert model finds the alerts of transactions from ``test_from`` on, at fixed flag rates."""
    feats = alert_features(transactions, accounts, customers, fraud_alerts, test_from).checkpoint(eager=True)
    later = feats.where(F.col("txn_time") >= _from(test_from))
    return flag_rate_report(score_transactions(fit_alert_model(feats, test_from).model, later), fraud_alerts)
