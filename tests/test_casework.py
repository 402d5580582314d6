"""Alert cases, resolution latency and backlog against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch import schema as S
from ledgerwatch.operators import casework
from ledgerwatch.sources.tables import read_table

SAMPLES = ["sf0.01", "odd"]


def _rows(spark, sample, name):
    return read_table(spark, data_dir(sample), name).collect()


@pytest.mark.parametrize("sample", SAMPLES)
def test_cases_match_a_walk_over_each_accounts_alerts(spark, sample):
    txns = {t.txn_id: t for t in _rows(spark, sample, "transactions")}
    by_account = defaultdict(list)
    for a in _rows(spark, sample, "fraud_alerts"):
        if a.txn_id in txns:
            by_account[txns[a.txn_id].account_id].append(a)
    want = set()
    for account, alerts in by_account.items():
        alerts.sort(key=lambda a: a.alert_time)
        cases = [[alerts[0]]]
        for a in alerts[1:]:
            if a.alert_time - cases[-1][-1].alert_time > dt.timedelta(hours=24):
                cases.append([])
            cases[-1].append(a)
        for c in cases:
            ids = {a.txn_id for a in c}
            want.add((account, c[0].alert_time, c[-1].alert_time, len(c), len(ids),
                      len({a.fraud_type.rstrip(" ").upper() for a in c}), max(a.risk_score for a in c),
                      sum(txns[i].amount for i in ids), sum(a.resolved == 0 for a in c)))
    assert {tuple(r) for r in E.alert_cases(spark, data_dir(sample)).collect()} == want


def test_exactly_a_day_of_silence_keeps_a_case_open(spark):
    start = dt.datetime(2024, 1, 1, 12)
    later = [dt.timedelta(0), dt.timedelta(hours=24), dt.timedelta(hours=48, seconds=1)]
    alerts = spark.createDataFrame([(i, i, "High Value Transfer", 50, start + d, 0, None) for i, d in enumerate(later)], S.FRAUD_ALERTS)
    txns = spark.range(3).select(F.col("id").alias("txn_id"), F.lit(7).alias("account_id"), F.lit(1).cast(S.MONEY).alias("amount"))
    assert sorted(r.alert_count for r in casework.alert_cases(alerts, txns).collect()) == [1, 2]


@pytest.mark.parametrize("sample", SAMPLES)
def test_latency_matches_sorted_durations(spark, sample):
    resolved = {r.alert_id: r.resolved_at for r in _rows(spark, sample, "alert_resolutions")}
    groups = defaultdict(list)
    for a in _rows(spark, sample, "fraud_alerts"):
        day = a.alert_time.date()
        end = resolved.get(a.alert_id)
        groups[a.fraud_type.rstrip(" ").lower(), day - dt.timedelta(days=day.weekday())].append(
            end and (end - a.alert_time).total_seconds() / 3600)
    got = {(r.fraud_type, r.week_start): r for r in E.alert_resolution_latency(spark, data_dir(sample)).collect()}
    assert got.keys() == groups.keys()
    for key, hours in groups.items():
        done = sorted(h for h in hours if h is not None)
        want = [mean(done), median(done), done[-(-9 * len(done) // 10) - 1]] if done else [None] * 3
        assert (got[key].alerts, got[key].resolved_alerts) == (len(hours), len(done))
        assert [got[key].avg_hours, got[key].median_hours, got[key].p90_hours] == (pytest.approx(want) if done else want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_backlog_adds_up_day_by_day(spark, sample):
    resolved = {r.alert_id: r.resolved_at for r in _rows(spark, sample, "alert_resolutions")}
    raised, closed = defaultdict(int), defaultdict(int)
    for a in _rows(spark, sample, "fraud_alerts"):
        kind = a.fraud_type.rstrip(" ").lower()
        raised[a.alert_time.date(), kind] += 1
        if a.alert_id in resolved:
            closed[resolved[a.alert_id].date(), kind] += 1
    days = [d for d, _ in [*raised, *closed]]
    want = set()
    for kind in {k for _, k in raised}:
        still_open, day = 0, min(days)
        while day <= max(days):
            still_open += raised[day, kind] - closed[day, kind]
            want.add((day, kind, raised[day, kind], closed[day, kind], still_open))
            day += dt.timedelta(days=1)
    assert {tuple(r) for r in E.open_alert_backlog(spark, data_dir(sample)).collect()} == want
