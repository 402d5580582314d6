"""Runnable jobs: each takes (spark, base) and returns the job's DataFrame.

``base`` is the folder holding the tables as ``<name>.parquet``.  These are
the functions a scheduler or the command line calls; the operators they wrap
take DataFrames and can be composed freely.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import (approx, casework, dedup, detectors, kpi, linkage, model, network, quality, ranks,
                                   rings, risk, rules, sequences, shifts, signals, statements, trends, views)
from ledgerwatch import schema
from ledgerwatch.jobs import bi_refresh as bi_refresh_job
from ledgerwatch.jobs import profile_upsert
from ledgerwatch.session import scratch_path, work_root
from ledgerwatch.streaming import aggregates as S_agg
from ledgerwatch.streaming import alerts as S_alerts
from ledgerwatch.streaming import common as S_common
from ledgerwatch.streaming import landing as S_landing
from ledgerwatch.streaming import sequences as S_seq
from ledgerwatch.sources import extracts, landing
from ledgerwatch.sources.tables import read_bank, read_table


def _bank(spark: SparkSession, base: str):
    return read_bank(spark, base)


# Headline KPIs --------------------------------------------------------------

def total_customers(spark: SparkSession, base: str) -> DataFrame:
    """Count the bank's customers."""
    return kpi.total_customers(read_table(spark, base, "customers"))


def accounts_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and balances per account type."""
    return kpi.accounts_by_type(read_table(spark, base, "accounts"))


def transaction_totals(spark: SparkSession, base: str) -> DataFrame:
    """Overall transaction count, volume, mean, largest and smallest amount."""
    return kpi.transaction_totals(read_table(spark, base, "transactions"))


def value_by_type_status(spark: SparkSession, base: str) -> DataFrame:
    """Transaction count and value by type and status."""
    return kpi.value_by_type_status(read_table(spark, base, "transactions"))


def top_customers_by_volume(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers with the largest transaction volume."""
    b = _bank(spark, base)
    return kpi.top_customers_by_volume(b.transactions, b.accounts, b.customers)


def customer_volume_all(spark: SparkSession, base: str) -> DataFrame:
    """Transaction count, volume and mean for every active customer."""
    b = _bank(spark, base)
    return kpi.customer_volume(b.transactions, b.accounts, b.customers)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Transactions, volume, successes, failures and mean amount per month."""
    return kpi.monthly_trend(read_table(spark, base, "transactions"))


def city_summary(spark: SparkSession, base: str) -> DataFrame:
    """The twenty transaction cities with the largest volume."""
    return kpi.city_summary(read_table(spark, base, "transactions"), n=20)


def city_summary_all(spark: SparkSession, base: str) -> DataFrame:
    """Count, volume, mean and distinct accounts for every transaction city."""
    return kpi.city_summary(read_table(spark, base, "transactions"), n=None)


def city_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    """City summary with an approximate distinct account count."""
    return kpi.city_summary(read_table(spark, base, "transactions"), n=None, approx=True)


def merchant_performance(spark: SparkSession, base: str) -> DataFrame:
    """Count, volume, mean and failures per merchant category."""
    return kpi.merchant_performance(read_table(spark, base, "transactions"))


# Detectors ------------------------------------------------------------------

def high_value_debits(spark: SparkSession, base: str) -> DataFrame:
    """Debits above 50,000 with a risk tier."""
    b = _bank(spark, base)
    return detectors.high_value_debits(b.transactions, b.accounts, b.customers)


def night_debits(spark: SparkSession, base: str) -> DataFrame:
    """Debits between 01:00:00 and 03:59:59 with a risk tier."""
    b = _bank(spark, base)
    return detectors.night_debits(b.transactions, b.accounts, b.customers)


def repeated_failures(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with three or more failed transactions and their devices."""
    b = _bank(spark, base)
    return detectors.repeated_failures(b.transactions, b.accounts, b.customers)


def amount_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Transactions more than two standard deviations above the account mean."""
    b = _bank(spark, base)
    return detectors.amount_zscore_outliers(b.transactions, b.accounts, b.customers)


def single_use_device(spark: SparkSession, base: str) -> DataFrame:
    """Large debits from a device the account used only once."""
    b = _bank(spark, base)
    return detectors.single_use_device(b.transactions, b.accounts, b.customers)


def dormant_reactivated(spark: SparkSession, base: str) -> DataFrame:
    """Accounts active before six months ago and again in the last three."""
    b = _bank(spark, base)
    return detectors.dormant_reactivated(b.transactions, b.accounts, b.customers)


def dormant_gap_strict(spark: SparkSession, base: str) -> DataFrame:
    """Accounts returning after a real silence of more than 180 days."""
    return detectors.dormant_gap_strict(read_table(spark, base, "transactions"))


def composite_risk_all_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Composite risk score and category for every account with transactions."""
    b = _bank(spark, base)
    return risk.composite_risk_all_accounts(b.transactions, b.accounts, b.customers)


def composite_risk_top(spark: SparkSession, base: str) -> DataFrame:
    """The twenty riskiest accounts by composite score."""
    b = _bank(spark, base)
    return risk.composite_risk_top(b.transactions, b.accounts, b.customers)


def customer_risk_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Account risk rolled up to customers."""
    b = _bank(spark, base)
    return risk.customer_risk_rollup(b.transactions, b.accounts, b.customers, b.fraud_alerts)


# Trends ---------------------------------------------------------------------

def daily_fraud_trend(spark: SparkSession, base: str) -> DataFrame:
    """Alerts, types, scores and flagged amount per alert day."""
    b = _bank(spark, base)
    return trends.daily_fraud_trend(b.fraud_alerts, b.transactions)


def daily_fraud_trend_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Daily alert trend with each flagged transaction's amount once per day."""
    b = _bank(spark, base)
    return trends.daily_fraud_trend(b.fraud_alerts, b.transactions, dedup=True)


def fraud_type_daily_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Daily alert trend split by fraud type."""
    b = _bank(spark, base)
    return trends.fraud_type_daily_breakdown(b.fraud_alerts, b.transactions)


def month_over_month_growth(spark: SparkSession, base: str) -> DataFrame:
    """Monthly count and volume with growth over the previous month."""
    return trends.month_over_month_growth(read_table(spark, base, "transactions"))


def alert_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Daily alert counts with a seven-row moving average."""
    return trends.alert_moving_average(read_table(spark, base, "fraud_alerts"))


def alert_moving_average_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Daily alert counts with a seven-calendar-day moving average."""
    return trends.alert_moving_average(read_table(spark, base, "fraud_alerts"), calendar=True)


def merchant_alert_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of transactions flagged per merchant category."""
    b = _bank(spark, base)
    return trends.merchant_alert_rate(b.transactions, b.fraud_alerts)


def branch_fraud_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accounts, volume and alert load per branch."""
    b = _bank(spark, base)
    return trends.branch_fraud_summary(b.accounts, b.transactions, b.fraud_alerts)


def alerts_first_raised(spark: SparkSession, base: str) -> DataFrame:
    """Re-raised alerts collapsed to their first raise."""
    return trends.alerts_first_raised(read_table(spark, base, "fraud_alerts"))


def alert_cases(spark: SparkSession, base: str) -> DataFrame:
    """An account's alerts that lie close in time, bundled into investigation cases."""
    b = _bank(spark, base)
    return casework.alert_cases(b.fraud_alerts, b.transactions)


def alert_resolution_latency(spark: SparkSession, base: str) -> DataFrame:
    """Hours from raising to resolving alerts, per fraud type and week."""
    return casework.alert_resolution_latency(read_table(spark, base, "fraud_alerts"),
                                             read_table(spark, base, "alert_resolutions"))


def open_alert_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Alerts raised, resolved and still open per calendar day and fraud type."""
    return casework.open_alert_backlog(read_table(spark, base, "fraud_alerts"),
                                       read_table(spark, base, "alert_resolutions"))


def alert_resolution_survival(spark: SparkSession, base: str, as_of: str = schema.DEFAULT_AS_OF) -> DataFrame:
    """Share of alerts still open after so many hours, counting those not yet resolved."""
    return casework.alert_resolution_survival(read_table(spark, base, "fraud_alerts"),
                                              read_table(spark, base, "alert_resolutions"), as_of)


def alert_signal_sets(spark: SparkSession, base: str) -> DataFrame:
    """Signals that occur together in alerted transactions, and how strongly they point to an alert."""
    work_root(spark)
    b = _bank(spark, base)
    return signals.alert_signal_sets(b.transactions, b.fraud_alerts)


# Customers and accounts -----------------------------------------------------

def customer_record_linkage(spark: SparkSession, base: str) -> DataFrame:
    """People whom the bank and its card business hold under separate records."""
    return linkage.customer_record_linkage(read_table(spark, base, "customers"), read_table(spark, base, "card_customers"))


def alert_risk_spread(spark: SparkSession, base: str) -> DataFrame:
    """Closeness of every account to alerted accounts through shared devices and addresses."""
    b = _bank(spark, base)
    return network.alert_risk_spread(b.transactions, b.fraud_alerts)


def dense_account_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts that use many of the same devices and addresses."""
    return network.dense_account_groups(read_table(spark, base, "transactions"))


def account_statements(spark: SparkSession, base: str) -> DataFrame:
    """Opening balance, money in, money out and closing balance per account and month."""
    return statements.account_statements(read_table(spark, base, "accounts"), read_table(spark, base, "transactions"))


def spending_shift(spark: SparkSession, base: str) -> DataFrame:
    """The day after which each account's daily spending changed most."""
    return shifts.spending_shift(read_table(spark, base, "transactions"))


# Views and exports ----------------------------------------------------------

def transaction_summary_view(spark: SparkSession, base: str) -> DataFrame:
    """Publish the enriched transaction summary view."""
    b = _bank(spark, base)
    return views.transaction_summary_view(b.transactions, b.accounts, b.customers, b.fraud_alerts)


def account_risk_profile_view(spark: SparkSession, base: str) -> DataFrame:
    """Publish the account risk profile view."""
    b = _bank(spark, base)
    return views.account_risk_profile_view(b.accounts, b.customers, b.transactions, b.fraud_alerts)


def account_risk_profile_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Account risk profile counting each transaction once."""
    b = _bank(spark, base)
    return views.account_risk_profile_view(b.accounts, b.customers, b.transactions,
                                           b.fraud_alerts, dedup=True)


# Sequences ------------------------------------------------------------------

def rapid_burst(spark: SparkSession, base: str) -> DataFrame:
    """Transactions followed by two more of the account within ten minutes."""
    b = _bank(spark, base)
    return sequences.rapid_burst(b.transactions, b.accounts, b.customers)


def geo_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive transactions in different cities under two hours apart."""
    b = _bank(spark, base)
    return sequences.geo_velocity(b.transactions, b.accounts, b.customers)


def running_balance(spark: SparkSession, base: str) -> DataFrame:
    """Running balance, sequence and amount rank: first 500 rows."""
    b = _bank(spark, base)
    return sequences.running_balance(b.transactions, b.accounts, b.customers)


def running_balance_all(spark: SparkSession, base: str) -> DataFrame:
    """Running balance, sequence and amount rank for every transaction."""
    b = _bank(spark, base)
    return sequences.running_balance_all(b.transactions, b.accounts, b.customers)


def amount_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentile rank and quartile of every debit by amount."""
    work_root(spark)
    return ranks.amount_percentiles(read_table(spark, base, "transactions"))


def debit_amount_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartile cut points of debit amounts."""
    return ranks.debit_amount_quantiles_approx(read_table(spark, base, "transactions"))


# Alert rules ----------------------------------------------------------------

def rule_high_value_transfer(spark: SparkSession, base: str) -> DataFrame:
    """Propose High Value Transfer alerts not yet raised."""
    b = _bank(spark, base)
    return rules.rule_high_value_transfer(b.transactions, b.fraud_alerts)


def rule_night_high_value(spark: SparkSession, base: str) -> DataFrame:
    """Propose Night-Time High Value alerts not yet raised."""
    b = _bank(spark, base)
    return rules.rule_night_high_value(b.transactions, b.fraud_alerts)


def rule_repeated_failed(spark: SparkSession, base: str) -> DataFrame:
    """Propose Repeated Failed Attempts alerts not yet raised."""
    b = _bank(spark, base)
    return rules.rule_repeated_failed(b.transactions, b.fraud_alerts)


def rule_unusual_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Propose Unusual Merchant Pattern alerts not yet raised."""
    b = _bank(spark, base)
    return rules.rule_unusual_merchant(b.transactions, b.fraud_alerts)


def detect_and_alert(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Run the rule job into an alert store and return the new alerts per rule.

    Without ``store_root`` a fresh store under the session's work folder is
    used, seeded with the alerts table under ``base``.
    """
    b = _bank(spark, base)
    store = rules.AlertStore(spark, b.fraud_alerts, store_root or scratch_path(spark, "alerts"))
    result = rules.detect_and_alert(spark, b.transactions, store)
    logging.getLogger(__name__).info(result.message)
    return result.counts


# Data quality and curated tables ---------------------------------------------

def _tables(spark: SparkSession, base: str) -> dict:
    b = _bank(spark, base)
    return {"customers": b.customers, "accounts": b.accounts,
            "transactions": b.transactions, "fraud_alerts": b.fraud_alerts}


def check_domains(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking a not-null, range or enum rule."""
    return quality.check_domains(_tables(spark, base))


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key and unique-column values held by more than one row."""
    return quality.check_unique_keys(_tables(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose reference has no parent."""
    return quality.check_foreign_keys(_tables(spark, base))


def data_quality_report(spark: SparkSession, base: str, review_path: str | None = None) -> DataFrame:
    """Violation counts per table and rule; violating rows are written for review."""
    tables = _tables(spark, base)
    quality.write_violations(tables, review_path or scratch_path(spark, "quality-review"))
    return quality.data_quality_report(tables)


def transactions_deduplicated(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write transactions once per txn_id, laid out by month, and read the table back."""
    path = out_path or scratch_path(spark, "transactions-dedup")
    dedup.write_deduplicated(read_table(spark, base, "transactions"), path)
    return dedup.read_deduplicated(spark, path)


def account_activity_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per-account approximate distinct devices, cities and IPs."""
    return approx.account_activity_approx(read_table(spark, base, "transactions"))


# BI exports -------------------------------------------------------------------

def _export(spark: SparkSession, df: DataFrame, out_path: str | None, name: str, compression: str = "none") -> DataFrame:
    path = out_path or scratch_path(spark, name)
    views.write_csv(df, path, compression=compression)
    return views.read_csv(spark, path, df.schema)


def export_transaction_details(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the transaction details BI file and return what was written."""
    b = _bank(spark, base)
    df = views.export_transaction_details(b.transactions, b.accounts, b.customers, b.fraud_alerts)
    return _export(spark, df, out_path, "export-transaction-details", views.BI_COMPRESSION)


def export_alert_summary(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the alert summary BI file and return what was written."""
    b = _bank(spark, base)
    df = views.export_alert_summary(b.fraud_alerts, b.transactions, b.accounts, b.customers)
    return _export(spark, df, out_path, "export-alert-summary")


def export_risk_profile(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the account risk profile BI file and return what was written."""
    b = _bank(spark, base)
    df = views.account_risk_profile_view(b.accounts, b.customers, b.transactions, b.fraud_alerts)
    return _export(spark, df, out_path, "export-risk-profile")


# Landing feed -------------------------------------------------------------------

def load_landing_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the landed files into typed tables (each file once) and report per file."""
    loader = landing.LandingLoader(spark, root or scratch_path(spark, "landing"))
    return loader.run(read_table(spark, base, "feed_lines"))


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every bad line of accepted landed files, with its reason."""
    return landing.feed_quarantine(read_table(spark, base, "feed_lines"))


def load_customers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load customer extracts into the typed customers table and return it."""
    loader = extracts.ExtractLoader(spark, root or scratch_path(spark, "customers"), ["customers"])
    loader.run(read_table(spark, base, "extract_lines"))
    return loader.table("customers")


def load_extracts_with_defaults(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load account, transaction and alert extracts that may omit columns; one row per loaded key."""
    loader = extracts.ExtractLoader(spark, root or scratch_path(spark, "extracts"),
                                    ["accounts", "transactions", "fraud_alerts"])
    loader.run(read_table(spark, base, "extract_lines"))
    return extracts.loaded_rows(loader)


# Device rings -------------------------------------------------------------------

def device_ring_components(spark: SparkSession, base: str) -> DataFrame:
    """Rings of accounts tied together by shared devices."""
    work_root(spark)
    return rings.device_ring_components(read_table(spark, base, "transactions"))


def ring_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size, activity, failures and alerts of each device-sharing ring."""
    work_root(spark)
    b = _bank(spark, base)
    return rings.ring_risk_summary(b.transactions, b.fraud_alerts)


# Streams ------------------------------------------------------------------------
# Each job streams its table under ``base`` to the end of the available input
# (restartable from the checkpoint under ``root``) and returns the result.

def _stream(spark: SparkSession, base: str, name: str):
    return S_common.read_stream(spark, S_common.stream_source_path(base, name), schema.SCHEMAS[name])


def stream_account_balance(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Signed balance, count and latest activity per account, kept current."""
    root = root or scratch_path(spark, "stream-balance")
    S_agg.account_balance_stream(spark, _stream(spark, base, "transactions"), root)
    return S_agg.account_balances(spark, root)


def stream_daily_alert_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Alert counts per day and fraud type, late alerts included."""
    root = root or scratch_path(spark, "stream-daily-alerts")
    S_agg.daily_alert_counts_stream(spark, _stream(spark, base, "fraud_alerts"), root)
    return S_agg.daily_alert_counts(spark, root)


def stream_composite_risk(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Composite risk score of every account, kept current."""
    root = root or scratch_path(spark, "stream-risk")
    b = _bank(spark, base)
    S_agg.composite_risk_stream(spark, _stream(spark, base, "transactions"), root)
    return S_agg.composite_scores(spark, root, b.accounts, b.customers)


def stream_rule_alerts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """High Value, Night-Time and Unusual Merchant alerts raised as transactions arrive."""
    root = root or scratch_path(spark, "stream-rule-alerts")
    S_alerts.rule_alerts_stream(spark, _stream(spark, base, "transactions"),
                                read_table(spark, base, "fraud_alerts"), root)
    return S_alerts.streamed_alerts(spark, root)


def stream_repeated_failed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Repeated Failed Attempts alerts raised as failures arrive."""
    root = root or scratch_path(spark, "stream-repeated-failed")
    S_alerts.repeated_failed_stream(spark, _stream(spark, base, "transactions"),
                                    read_table(spark, base, "fraud_alerts"), root)
    return S_alerts.streamed_alerts(spark, root)


def stream_alert_summary(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Alerts enriched for BI as they are raised."""
    root = root or scratch_path(spark, "stream-alert-summary")
    b = _bank(spark, base)
    out = f"{root}/bi"
    S_alerts.alert_summary_stream(spark, _stream(spark, base, "fraud_alerts"), b.transactions,
                                  b.accounts, b.customers, out, root)
    schema_ = views.export_alert_summary(b.fraud_alerts, b.transactions, b.accounts,
                                         b.customers).schema
    return S_alerts.enriched_alerts(spark, out, schema_)


def stream_rapid_burst(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rapid bursts kept exact as transactions arrive, late rows included."""
    root = root or scratch_path(spark, "stream-burst")
    S_seq.rapid_burst_stream(spark, _stream(spark, base, "transactions"), root)
    return S_seq.streamed_bursts(spark, root)


def stream_geo_velocity(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """City hops kept exact as transactions arrive out of order."""
    root = root or scratch_path(spark, "stream-geo")
    S_seq.geo_velocity_stream(spark, _stream(spark, base, "transactions"), root)
    return S_seq.streamed_hops(spark, root)


def stream_landing_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Landed files loaded as they arrive; the per-file report."""
    root = root or scratch_path(spark, "stream-landing")
    loader = S_landing.landing_feed_stream(spark, _stream(spark, base, "feed_lines"), root)
    report = loader.report()
    return report if report is not None else spark.createDataFrame([], landing.REPORT_SCHEMA)


# Model ----------------------------------------------------------------------------

def transaction_alert_model(spark: SparkSession, base: str) -> DataFrame:
    """Flag probability of every transaction, learnt from past alerts."""
    work_root(spark)
    b = _bank(spark, base)
    return model.transaction_alert_model(b.transactions, b.accounts, b.customers, b.fraud_alerts)


def transaction_alert_model_eval(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the alert model on later transactions, at fixed flag rates."""
    work_root(spark)
    b = _bank(spark, base)
    return model.transaction_alert_model_eval(b.transactions, b.accounts, b.customers, b.fraud_alerts)


def risk_profile_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Account risk profile table merged from streamed transactions and alerts."""
    root = root or scratch_path(spark, "profile-upsert")
    b = _bank(spark, base)
    table = profile_upsert.risk_profile_upsert(
        spark, _stream(spark, base, "transactions"), _stream(spark, base, "fraud_alerts"),
        b.accounts, b.customers, root)
    return table.current()


def bi_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Nightly run: load landed files, raise alerts, rewrite the three BI exports."""
    root = root or scratch_path(spark, "bi-refresh")
    work_root(spark)
    return bi_refresh_job.bi_refresh(spark, _bank(spark, base),
                                     read_table(spark, base, "feed_lines"), root)
