"""Survival of alerts, record linkage, risk spread, spending shifts and signal sets against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

import fixtures as fx
from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch import schema as S
from ledgerwatch.operators import casework, linkage, network, shifts
from ledgerwatch.sources.tables import read_table

SAMPLES = ["sf0.01", "odd"]


def _rows(spark, sample, name):
    return read_table(spark, data_dir(sample), name).collect()


def _close(got: dict, want: dict, rel: float = 1e-9) -> None:
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (isinstance(b, float) and math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)), (key, got[key], values)


@pytest.mark.parametrize("sample", SAMPLES)
def test_open_share_matches_a_count_of_every_alert(spark, sample):
    now = dt.datetime(2024, 2, 1)
    closed = {r.alert_id: r.resolved_at for r in _rows(spark, sample, "alert_resolutions") if r.resolved_at and r.resolved_at <= now}
    times = defaultdict(list)
    for a in _rows(spark, sample, "fraud_alerts"):
        if a.alert_time <= now:
            seconds = (closed.get(a.alert_id, now) - a.alert_time).total_seconds()
            times[a.fraud_type.rstrip(" ").lower()].append((max(0, math.floor(seconds / 3600)), a.alert_id in closed))
    want = {}
    for kind, found in times.items():
        share = 1.0
        for hours in sorted({h for h, done in found if done}):
            at_risk, done = sum(h >= hours for h, _ in found), sum(h == hours and d for h, d in found)
            share *= 1 - done / at_risk
            want[kind, hours] = (at_risk, done, share)
    _close({(r.fraud_type, r.hours): tuple(r)[2:] for r in E.alert_resolution_survival(spark, data_dir(sample)).collect()}, want)


def test_an_alert_resolved_after_the_reporting_date_counts_as_open(spark):
    at = dt.datetime(2024, 1, 31)
    alerts = fx.alerts(spark, [(i, i, kind, 50, at, 1, None) for i, kind in enumerate(["Night ", "NIGHT", "night"])])
    done = spark.createDataFrame([(0, at + dt.timedelta(hours=2)), (1, at + dt.timedelta(hours=5)), (2, at + dt.timedelta(hours=30))], S.ALERT_RESOLUTIONS)
    rows = sorted(tuple(r) for r in casework.alert_resolution_survival(alerts, done).collect())
    assert [r[:4] for r in rows] == [("night", 2, 3, 1), ("night", 5, 2, 1)]
    assert [r[4] for r in rows] == pytest.approx([2 / 3, 1 / 3])


def _agreement(a, b) -> tuple[bool, ...]:
    key = lambda x: None if x is None else x.strip(" ").lower()
    return tuple(a[f] is not None and key(a[f]) == key(b[f]) for f in linkage.FIELDS)


def test_linkage_matches_a_comparison_of_all_pairs(spark):
    bank = read_table(spark, data_dir("odd"), "customers").limit(400)
    cards = read_table(spark, data_dir("odd"), "card_customers")
    bank = spark.createDataFrame(bank.collect(), bank.schema)
    left, right = bank.collect(), cards.collect()
    agree = {(i, j): _agreement(a, b) for i, a in enumerate(left) for j, b in enumerate(right)}
    counts = {k: n for k, n in linkage.pattern_counts(linkage._keys(bank, "customer_id"), linkage._keys(cards, "card_customer_id")).items() if n}
    assert counts == Counter(agree.values())
    got = linkage.customer_record_linkage(bank, cards).collect()
    want = Counter((left[i].customer_id, right[j].card_customer_id, *marks) for (i, j), marks in agree.items() if any(marks[:3]))
    assert Counter(tuple(r)[:-1] for r in got) == want and len(got) > 20
    chances = {tuple(r)[2:6]: r.match_probability for r in got}
    assert len({tuple(r)[2:] for r in got}) == len(chances)


def test_expectation_maximisation_recovers_the_shares_that_made_the_counts():
    share, same, other = 0.02, (0.95, 0.8, 0.9), (0.05, 0.01, 0.2)
    patterns = [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False)]
    odds = lambda p, rates: math.prod(r if x else 1 - r for x, r in zip(p, rates, strict=True))
    counts = {p: round(1e9 * (share * odds(p, same) + (1 - share) * odds(p, other))) for p in patterns}
    found = linkage.match_probabilities(counts)
    for p in patterns:
        one, two = share * odds(p, same), (1 - share) * odds(p, other)
        assert found[p] == pytest.approx(one / (one + two), rel=2e-2, abs=1e-4)


def _exact_shares(links: set, accounts: list, alerted: set) -> dict:
    """Long-run shares by solving the walk's equations."""
    places = {p: k for k, p in enumerate([*accounts, *sorted({i for _, i in links}, key=str)])}
    step = np.zeros((len(places), len(places)))
    jump = np.array([p in alerted for p in places], float) / len(alerted)
    for a, i in links:
        step[places[a], places[i]] = step[places[i], places[a]] = 1
    degree = step.sum(1, keepdims=True)
    moves = np.where(degree > 0, 0.85 * step / np.maximum(degree, 1) + 0.15 * jump, jump)
    exact = np.linalg.lstsq(np.vstack((moves.T - np.eye(len(places)), np.ones(len(places)))), np.append(np.zeros(len(places)), 1), rcond=None)[0]
    return {a: exact[places[a]] for a in accounts}


def _check_spread(spark, transactions, alerts):
    got = {r.account_id: (r.alerted, r.risk_share) for r in network.alert_risk_spread(transactions, alerts).collect()}
    rows, hit = transactions.collect(), {a.txn_id for a in alerts.collect()}
    links = {(t.account_id, (k, v.rstrip(" ").upper())) for t in rows for k, v in enumerate((t.device_id, t.ip_address)) if v is not None}
    alerted = {t.account_id for t in rows if t.txn_id in hit}
    want = _exact_shares(links, sorted({t.account_id for t in rows}), alerted)
    assert {a for a, (flag, _) in got.items() if flag} == alerted and got.keys() == want.keys()
    for a, share in want.items():
        assert got[a][1] == pytest.approx(share, rel=1e-3, abs=1e-13), a
    return got


def test_risk_spreads_along_chains_and_stops_where_they_end(spark):
    # Accounts 0 to 11 share a device with the next one, 20 and 21 only with each other, 30 has no device or address.
    rows, n = [], 0
    for a, devices in [*((k, (f"d{k}", f"D{k + 1} ")) for k in range(12)), (20, ("x",)), (21, ("x",)), (30, (None,)), (31, (None,))]:
        for device in devices:
            row = list(fx.txn(n := n + 1, a, fx.T0, device=device))
            row[7] = None
            rows.append(tuple(row))
    transactions = fx.transactions(spark, rows + rows[:3])
    got = _check_spread(spark, transactions, fx.alerts(spark, [(1, 1, "Night", 50, fx.T0, 0, None), (2, n, "Night", 50, fx.T0, 0, None), (3, 10**6, "x", 5, fx.T0, 0, None)]))
    assert got[20][1] == got[21][1] == got[30][1] == 0 < got[11][1] < got[1][1]
    none = network.alert_risk_spread(transactions, fx.alerts(spark, []))
    assert {r.risk_share for r in none.collect()} == {0.0}


def test_risk_spread_matches_the_walks_equations_on_a_bank(spark):
    base = data_dir("sf0.001")
    _check_spread(spark, read_table(spark, base, "transactions"), read_table(spark, base, "fraud_alerts"))


@pytest.mark.parametrize("sample", SAMPLES)
def test_spending_shift_matches_a_walk_over_every_day(spark, sample):
    daily = defaultdict(Counter)
    for t in {t.txn_id: t for t in _rows(spark, sample, "transactions")}.values():
        if t.txn_type.strip().upper() == "DEBIT" and t.status.strip().upper() == "SUCCESS":
            daily[t.account_id][t.txn_time.date()] += Fraction(t.amount)
    want = {}
    for account, sums in daily.items():
        first, days = min(sums), (max(sums) - min(sums)).days + 1
        spent = [sums.get(first + dt.timedelta(k), Fraction(0)) for k in range(days)]
        if len(set(spent)) == 1:
            continue
        mean, upto, drifts = sum(spent) / days, Fraction(0), []
        for x in spent:
            upto += x - mean
            drifts.append(abs(upto))
        k = drifts.index(max(drifts)) + 1
        strength = float(max(drifts)) / math.sqrt(float(sum((x - mean) ** 2 for x in spent) / days) * days)
        want[account] = (days, first + dt.timedelta(k - 1), float(sum(spent[:k]) / k), float(sum(spent[k:]) / (days - k)), strength, strength > 1.36)
    _close({r.account_id: tuple(r)[1:] for r in E.spending_shift(spark, data_dir(sample)).collect()}, want)


def test_spending_shift_may_come_within_a_pause(spark):
    at = lambda day: fx.T0 + dt.timedelta(days=day)
    rows = [fx.txn(1, 1, at(0), "90"), fx.txn(2, 1, at(9), "-30"), fx.txn(3, 2, at(0), "5"), fx.txn(4, 2, at(1), "5")]
    found = [tuple(r)[:3] for r in shifts.spending_shift(fx.transactions(spark, rows)).collect()]
    assert found == [(1, 10, fx.T0.date())]


@pytest.mark.parametrize("sample", SAMPLES)
def test_signal_sets_match_a_count_of_every_subset(spark, sample):
    hit = {a.txn_id for a in _rows(spark, sample, "fraud_alerts")}
    txns = {t.txn_id: t for t in _rows(spark, sample, "transactions")}
    every, alerted = Counter(), Counter()
    for t in txns.values():
        named = {"type": t.txn_type, "status": t.status, "merchant": t.merchant_category, "city": t.location_city}
        signals = [f"{k}={v.rstrip(' ').lower()}" for k, v in named.items() if v is not None]
        signals += ["night"] * (1 <= t.txn_time.hour <= 3) + ["high"] * (t.amount > Decimal(50_000))
        for n in range(1, len(signals) + 1):
            for subset in combinations(sorted(signals), n):
                every[subset] += 1
                alerted[subset] += t.txn_id in hit
    n = len(hit & txns.keys())
    want = {", ".join(s): (k, every[s], k / n, k / every[s], k / every[s] / (n / len(txns))) for s, k in alerted.items() if k / n >= 0.01}
    _close({r.signals: tuple(r)[1:] for r in E.alert_signal_sets(spark, data_dir(sample)).collect()}, want)
