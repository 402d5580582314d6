"""Jobs on a made-up bank whose results were worked out by hand."""

from __future__ import annotations

import csv
import glob

import pytest

from conftest import data_dir
from ledgerwatch import compare
from ledgerwatch import entrypoints as E
from ledgerwatch.operators import views
from ledgerwatch.session import single_machine
from ledgerwatch.sources.landing import LandingLoader
from small_bank import write_bank


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    return write_bank(spark, str(tmp_path_factory.mktemp("bank")))


# Job, the columns looked at, and their rows in any order.
EXPECTED = [
    ("total_customers", "total_customers", {(3,)}),
    ("accounts_by_type", "account_type total_accounts total_balance avg_balance", {("Savings", 2, 600, 300), ("Current", 1, 300, 300)}),
    ("transaction_totals", "total_transactions total_volume max_transaction min_transaction", {(7, 150800, 90000, 50)}),
    ("value_by_type_status", "txn_type status txn_count total_amount", {("DEBIT", "SUCCESS", 2, 90100), ("DEBIT", "FAILED", 3, 60100), ("CREDIT", "SUCCESS", 2, 600)}),
    ("customer_volume_all", "customer_id total_transactions total_volume avg_amount", {(1, 4, 90700, 22675), (2, 3, 60100, 20033.33)}),
    ("top_customers_by_volume", "customer_id total_volume", {(1, 90700), (2, 60100)}),
    ("monthly_trend", "txn_month total_txns total_volume success_count failed_count", {("2023-12", 1, 400, 1, 0), ("2024-01", 6, 150400, 3, 3)}),
    ("city_summary_all", "location_city txn_count total_volume unique_accounts", {("pune", 3, 90500, 2), ("delhi", 4, 60300, 2)}),
    ("city_summary_approx", "location_city txn_count", {("pune", 3), ("delhi", 4)}),
    ("merchant_performance", "merchant_category txn_count total_volume failed_count", {("travel", 1, 90000, 0), ("gaming", 1, 60000, 1), ("dining", 1, 400, 0), ("fuel", 4, 400, 2)}),
    ("high_value_debits", "txn_id risk_level", {(1, "MEDIUM"), (4, "MEDIUM")}),
    ("rapid_burst", "txn_id transactions_in_window", {(1, 3)}),
    ("geo_velocity", "txn_id minutes_apart", {(3, 4)}),
    ("night_debits", "txn_id risk_level", {(1, "HIGH"), (2, "LOW")}),
    ("repeated_failures", "account_id failed_attempts max_attempted_amount time_span_minutes devices_used", {(20, 3, 60000, 1500, "d3")}),
    ("single_use_device", "txn_id device_id", {(1, "d1")}),
    ("composite_risk_all_accounts", "account_id total_txns total_volume failed_count", {(10, 3, 90300, 0), (20, 3, 60100, 3), (30, 1, 400, 0)}),
    ("daily_fraud_trend", "total_alerts avg_risk_score max_risk_score flagged_amount", {(2, 80, 90, 180000), (1, 50, 50, 60000)}),
    ("daily_fraud_trend_dedup", "total_alerts flagged_amount", {(2, 90000), (1, 60000)}),
    ("running_balance_all", "txn_id running_balance txn_sequence amount_rank",
     {(1, -90000, 1, 1), (2, -90100, 2, 3), (3, -89900, 3, 2), (4, -60000, 1, 1), (5, -60050, 2, 2), (6, -60100, 3, 2), (7, 400, 1, 1)}),
    ("month_over_month_growth", "txn_month prev_month_count count_growth_pct volume_growth_pct", {("2023-12", None, None, None), ("2024-01", 1, 500, 37500)}),
    ("alert_moving_average", "daily_count rolling_7d_avg cumulative_alerts", {(2, 2, 2), (1, 1.5, 3)}),
    ("rule_high_value_transfer", "txn_id", set()),
    ("rule_night_high_value", "txn_id", set()),
    ("rule_repeated_failed", "txn_id risk_score", {(4, 70), (5, 70), (6, 70)}),
    ("rule_unusual_merchant", "txn_id", set()),
    ("detect_and_alert", "fraud_type new_alerts",
     {("High Value Transfer", 0), ("Night-Time High Value", 0), ("Repeated Failed Attempts", 3), ("Unusual Merchant Pattern", 0)}),
    # The first transaction has two alerts and counts twice, unless each counts once.
    ("account_risk_profile_view", "account_id total_transactions total_volume fraud_alert_count", {(10, 4, 180300, 2), (20, 3, 60100, 1), (30, 1, 400, 0)}),
    ("account_risk_profile_dedup", "account_id total_transactions total_volume fraud_alert_count", {(10, 3, 90300, 2), (20, 3, 60100, 1), (30, 1, 400, 0)}),
    ("export_alert_summary", "alert_id amount full_name risk_level", {(1, 90000, "Ann", "Critical"), (2, 90000, "Ann", "High"), (3, 60000, "Bob", "Medium")}),
    ("merchant_alert_rate", "merchant_category alerted_txns alert_rate", {("gaming", 1, 1), ("travel", 1, 1), ("dining", 0, 0), ("fuel", 0, 0)}),
    ("fraud_type_daily_breakdown", "fraud_type total_alerts avg_risk_score max_risk_score flagged_amount",
     {("High Value Transfer", 1, 90, 90, 90000), ("Night-Time High Value", 1, 70, 70, 90000), ("Unusual Merchant Pattern", 1, 50, 50, 60000)}),
    ("branch_fraud_summary", "branch_name accounts txn_count total_volume alerted_txns alert_count alert_rate", {("main", 3, 7, 150800, 2, 3, 0.29)}),
    ("customer_risk_rollup", "customer_id full_name scored_accounts total_volume alert_count", {(1, "Ann", 2, 90700, 2), (2, "Bob", 1, 60100, 1)}),
    ("transaction_summary_view", "txn_id full_name customer_city account_type fraud_type risk_score",
     {(1, "Ann", "Pune", "Savings", "High Value Transfer", 90), (1, "Ann", "Pune", "Savings", "Night-Time High Value", 70), (2, "Ann", "Pune", "Savings", None, None),
      (3, "Ann", "Pune", "Savings", None, None), (4, "Bob", "Delhi", "Current", "Unusual Merchant Pattern", 50), (5, "Bob", "Delhi", "Current", None, None),
      (6, "Bob", "Delhi", "Current", None, None), (7, "Ann", "Pune", "Savings", None, None)}),
    ("export_transaction_details", "txn_id txn_year txn_month_name txn_hour day_of_week fraud_type risk_score is_fraud",
     {(1, 2024, "January", 2, "Wednesday", "High Value Transfer", 90, "Yes"), (1, 2024, "January", 2, "Wednesday", "Night-Time High Value", 70, "Yes"),
      (2, 2024, "January", 2, "Wednesday", "Normal", 0, "No"), (3, 2024, "January", 2, "Wednesday", "Normal", 0, "No"),
      (4, 2024, "January", 12, "Thursday", "Unusual Merchant Pattern", 50, "Yes"), (5, 2024, "January", 13, "Thursday", "Normal", 0, "No"),
      (6, 2024, "January", 13, "Friday", "Normal", 0, "No"), (7, 2023, "December", 9, "Friday", "Normal", 0, "No")}),
    ("account_activity_approx", "account_id txn_count unique_devices unique_cities unique_ips", {(10, 3, 2, 2, 1), (20, 3, 1, 1, 1), (30, 1, 1, 1, 1)}),
]


@pytest.mark.parametrize("job,columns,want", EXPECTED, ids=[x[0] for x in EXPECTED])
def test_small_bank(spark, bank, job, columns, want):
    got = getattr(E, job)(spark, bank).select(*columns.split()).collect()
    plain = lambda v: v if v is None or isinstance(v, str) else round(float(v), 2)
    assert sorted((tuple(map(plain, r)) for r in got), key=str) == sorted((tuple(map(plain, r)) for r in want), key=str)


@pytest.mark.parametrize("stream,batch", [
    ("stream_composite_risk", "composite_risk_all_accounts"), ("stream_alert_summary", "export_alert_summary"),
    ("stream_rapid_burst", "rapid_burst"), ("stream_geo_velocity", "geo_velocity"), ("risk_profile_upsert", "account_risk_profile_view")])
def test_stream_ends_like_the_batch_job(spark, stream, batch):
    base = data_dir("sf0.01")
    want = getattr(E, batch)(spark, base)
    # Batch jobs name the owner, so accounts without one are only in the streams.
    owned = (spark.read.parquet(f"{base}/accounts.parquet")
             .join(spark.read.parquet(f"{base}/customers.parquet"), "customer_id").select("account_id"))
    got = getattr(E, stream)(spark, base)
    got = got.join(owned, "account_id", "left_semi") if "account_id" in got.columns else got
    both = [c for c in want.columns if c in got.columns]
    assert len(both) > 2
    found = compare.diff(got.select(*both).collect(), want.select(*both).collect(), places=6, rel=1e-6, abs_tol=1e-6)
    assert found[2:] == (0, 0)


def test_exports_survive_a_common_csv_reader(spark, tmp_path):
    rows = [('Ann "Bo" Lee, Jr', "x"), ("back\\", "y"), ('"', "z")]
    views.write_csv(spark.createDataFrame(rows, "name string, other string"), str(tmp_path / "out"))
    got = [tuple(r) for f in glob.glob(f"{tmp_path}/out/*.csv") for r in list(csv.reader(open(f)))[1:]]
    assert sorted(got) == sorted(rows)
    assert sorted(map(tuple, views.read_csv(spark, str(tmp_path / "out"), "name string, other string").collect())) == sorted(rows)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_files_landed_in_parts_load_like_whole_ones(spark, tmp_path, order):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/feed_lines.parquet")
    whole = LandingLoader(spark, str(tmp_path / "whole"))
    whole.run(feed)
    parts = [feed.where("line_no <= 7"), feed.where("line_no > 7")]
    for k in order:
        LandingLoader(spark, str(tmp_path / "parts")).run(parts[k])
    split = LandingLoader(spark, str(tmp_path / "parts"))
    rows = lambda df: sorted(map(str, df.select(*sorted(df.columns)).collect()))
    assert rows(split.report()) == rows(whole.report())
    assert rows(split.quarantine()) == rows(whole.quarantine())
    for t, key in (("transactions", "txn_id"), ("fraud_alerts", "alert_id"), ("accounts", "account_id")):
        assert rows(split.table(t).select(key)) == rows(whole.table(t).select(key))


def test_only_one_machine_may_use_a_local_work_folder():
    assert single_machine("local[8]") and single_machine("local")
    assert not single_machine("local-cluster[3,2,1024]") and not single_machine("yarn")
