"""Amount ranks, dormancy, roll-ups and approximate cuts against plain Python over the same rows."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest

import fixtures as fx
from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch.sources.tables import read_table

SAMPLES = ["sf0.01", "odd"]


def _txns(spark, sample) -> list:
    return list({t.txn_id: t for t in read_table(spark, data_dir(sample), "transactions").collect()}.values())


def _debits(spark, sample) -> list:
    return sorted((t for t in _txns(spark, sample) if t.txn_type.strip(" ").upper() == "DEBIT"), key=lambda t: (t.amount, t.txn_id))


@pytest.mark.parametrize("sample", SAMPLES)
def test_every_debit_has_its_place_among_all(spark, sample):
    debits = _debits(spark, sample)
    amounts, n = [t.amount for t in debits], len(debits)
    got = {r.txn_id: r for r in E.amount_percentiles(spark, data_dir(sample)).collect()}
    assert got.keys() == {t.txn_id for t in debits}
    # The first quarters take one row more where the count doesn't divide by four.
    quarters = [q for q in range(1, 5) for _ in range(n // 4 + (q <= n % 4))]
    for t, quarter in zip(debits, quarters, strict=True):
        assert got[t.txn_id].quartile == quarter
        assert abs(got[t.txn_id].percentile_rank - 100 * bisect.bisect_left(amounts, t.amount) / (n - 1)) <= 0.05 + 1e-9


@pytest.mark.parametrize("sample", SAMPLES)
def test_approximate_cuts_lie_within_one_percent_of_their_rank(spark, sample):
    amounts = [t.amount for t in _debits(spark, sample)]
    for r in E.debit_amount_quantiles_approx(spark, data_dir(sample)).collect():
        low, high = bisect.bisect_left(amounts, r.amount), bisect.bisect_right(amounts, r.amount)
        assert low - 0.01 * len(amounts) <= r.q * len(amounts) <= high + 0.01 * len(amounts)


@pytest.mark.parametrize("sample", SAMPLES)
def test_accounts_return_after_a_silence_without_any_transaction(spark, sample):
    seen = defaultdict(list)
    for t in _txns(spark, sample):
        seen[t.account_id].append(t)
    cut, now, want = dt.datetime(2023, 11, 1), dt.datetime(2024, 2, 1), set()
    for account, txns in seen.items():
        before, recent = [t.txn_time for t in txns if t.txn_time < cut], [t for t in txns if cut <= t.txn_time < now]
        if before and recent:
            back = min(t.txn_time for t in recent)
            gap = (back.date() - max(before).date()).days
            if gap > 180:
                want.add((account, max(before), back, gap, len(recent), sum(t.amount for t in recent)))
    assert {tuple(r) for r in E.dormant_gap_strict(spark, data_dir(sample)).collect()} == want


@pytest.mark.parametrize("sample", SAMPLES)
def test_re_raised_alerts_collapse_to_the_first(spark, sample):
    raised = defaultdict(list)
    for a in sorted(read_table(spark, data_dir(sample), "fraud_alerts").collect(), key=lambda a: (a.alert_time, a.alert_id)):
        raised[a.txn_id, a.fraud_type.rstrip(" ").upper()].append(a)
    want = Counter((a[0].txn_id, a[0].fraud_type, a[0].alert_id, a[0].alert_time, len(a), max(x.risk_score for x in a), any(x.resolved == 1 for x in a))
                   for a in raised.values())
    assert Counter(tuple(r) for r in E.alerts_first_raised(spark, data_dir(sample)).collect()) == want


@pytest.mark.parametrize("sample", SAMPLES)
def test_accounts_return_after_half_a_year(spark, sample):
    seen = defaultdict(list)
    for t in _txns(spark, sample):
        seen[t.account_id].append(t)
    people, want = Counter(c.customer_id for c in read_table(spark, data_dir(sample), "customers").collect()), Counter()
    for a in read_table(spark, data_dir(sample), "accounts").collect():
        before = [t.txn_time for t in seen[a.account_id] if t.txn_time < dt.datetime(2023, 8, 1)]
        recent = [t.amount for t in seen[a.account_id] if t.txn_time >= dt.datetime(2023, 11, 1)]
        if before and recent and (dt.date(2024, 2, 1) - max(before).date()).days > 180:
            want[a.account_id, max(before), (dt.date(2024, 2, 1) - max(before).date()).days, len(recent), sum(recent)] += people[a.customer_id]
    got = E.dormant_reactivated(spark, data_dir(sample)).select("account_id", "last_txn_date", "dormant_days", "recent_txns", "recent_volume")
    assert Counter(tuple(r) for r in got.collect()) == +want


def test_customers_have_the_score_of_their_riskiest_account(spark):
    base = data_dir("sf0.01")
    owner = {a.account_id: a.customer_id for a in read_table(spark, base, "accounts").collect()}
    scored = defaultdict(list)
    for r in E.composite_risk_all_accounts(spark, base).collect():
        scored[owner[r.account_id]].append((r.composite_risk_score, r.risk_category))
    got = {r.customer_id: (r.scored_accounts, (r.max_risk_score, r.worst_category)) for r in E.customer_risk_rollup(spark, base).collect()}
    assert got == {c: (len(accounts), max(accounts, key=lambda x: x[0])) for c, accounts in scored.items()}


def test_streamed_rule_alerts_are_those_that_the_rules_name(spark):
    base = data_dir("sf0.01")
    have = {(a.txn_id, a.fraud_type.rstrip(" ").lower()) for a in read_table(spark, base, "fraud_alerts").collect()}
    want = set()
    for t in _txns(spark, "sf0.01"):
        debit, shop = t.txn_type.rstrip(" ").upper() == "DEBIT", (t.merchant_category or "").rstrip(" ").lower()
        if debit and t.status.rstrip(" ").upper() == "SUCCESS" and t.amount > 80000:
            want.add((t.txn_id, "high value transfer"))
        if debit and 1 <= t.txn_time.hour <= 3 and t.amount > 10000:
            want.add((t.txn_id, "night-time high value"))
        if shop in ("crypto exchange", "international", "gaming") and t.amount > 50000:
            want.add((t.txn_id, "unusual merchant pattern"))
    got = [(r.txn_id, r.fraud_type.lower()) for r in E.stream_rule_alerts(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want - have
