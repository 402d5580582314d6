"""Boundary cases of the detectors, windows and ranks on hand-built rows."""

from __future__ import annotations

import datetime as dt

import fixtures as fx
from ledgerwatch.operators import ranks, sequences

S = dt.timedelta(seconds=1)
M = dt.timedelta(minutes=1)


def test_burst_window_ends_and_ties(spark):
    t0 = fx.T0
    rows = [fx.txn(1, 10, t0), fx.txn(2, 10, t0), fx.txn(3, 10, t0),          # same second
            fx.txn(4, 10, t0 + 10 * M),                                        # +10:00 is inside
            fx.txn(5, 10, t0 + 10 * M + S),                                    # +10:01 is outside
            fx.txn(6, 20, t0), fx.txn(7, 20, t0 + M),                          # only one other
            fx.txn(8, 10, t0 + 10 * M), fx.txn(8, 10, t0 + 10 * M)]           # a replayed row
    t = fx.transactions(spark, rows)
    got = {r.txn_id: r.transactions_in_window for r in sequences.rapid_burst(
        t, fx.accounts(spark), fx.customers(spark)).collect()}
    # 1, 2, 3: each other plus 4 and 8 at +10:00; 4 and 8 see each other and 5.
    assert got == {1: 5, 2: 5, 3: 5, 4: 3, 8: 3}


def test_burst_across_bucket_edges_matches_brute_force(spark):
    # Rows straddling hour boundaries of a busy account, checked pair by pair.
    base = dt.datetime(2023, 6, 1, 10, 55, 0)
    times = [base + k * 97 * S for k in range(60)]
    rows = [fx.txn(i + 1, 10, tm) for i, tm in enumerate(times)]
    t = fx.transactions(spark, rows)
    got = {r.txn_id: r.burst_count for r in sequences.burst_counts(t).collect()}
    for i, ti in enumerate(times):
        want = sum(1 for j, tj in enumerate(times) if j != i and ti <= tj <= ti + 10 * M)
        assert got[i + 1] == want


def test_geo_velocity_gap_edges_and_midnight(spark):
    d = dt.datetime(2023, 6, 1, 23, 0, 0)
    rows = [fx.txn(1, 10, d, city="Avongarh"),
            fx.txn(2, 10, d + 119 * M + 59 * S, city="Brannock"),     # 119 min 59 s: in
            fx.txn(3, 10, d + 239 * M + 59 * S, city="Corsent"),      # 120 min: out
            fx.txn(4, 10, d + 240 * M, city="corsent  "),             # same city, other case
            fx.txn(5, 10, d + 241 * M, city=None),                    # null city
            fx.txn(6, 10, d + 242 * M, city="Eskerby")]               # after a null-city row
    got = {r.txn_id: r.minutes_apart for r in sequences.geo_velocity(
        fx.transactions(spark, rows), fx.accounts(spark), fx.customers(spark)).collect()}
    assert got == {2: 119}


def test_percentiles_small_and_tied(spark):
    one = fx.transactions(spark, [fx.txn(1, 10, fx.T0, "5.00")])
    r = ranks.amount_percentiles(one, partitions=3).collect()
    assert [(x.percentile_rank, x.quartile) for x in r] == [(0.0, 1)]
    five = fx.transactions(spark, [fx.txn(i, 10, fx.T0, f"{i}.00") for i in range(1, 6)])
    q = {x.txn_id: x.quartile for x in ranks.amount_percentiles(five, partitions=4).collect()}
    assert q == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4}
    tied = fx.transactions(spark, [fx.txn(i, 10, fx.T0, "7.00") for i in range(1, 9)])
    t = ranks.amount_percentiles(tied, partitions=5).collect()
    assert {x.percentile_rank for x in t} == {0.0}
    assert sorted(x.quartile for x in t) == [1, 1, 2, 2, 3, 3, 4, 4]


def test_running_balance_across_buckets(spark):
    t0 = dt.datetime(2023, 6, 1, 10, 59, 0)
    rows = [fx.txn(i, 10, t0 + i * 37 * S, f"{i}.00", "CREDIT" if i % 3 else "DEBIT")
            for i in range(1, 40)]
    got = {r.txn_id: (r.running_balance, r.txn_sequence, r.amount_rank)
           for r in sequences.running_balances(fx.transactions(spark, rows), 300).collect()}
    bal = 0
    for i in range(1, 40):
        bal += i if i % 3 else -i
        assert got[i] == (bal, i, 40 - i)
