"""Device rings against union-find on a long chain; the alert model on held-out rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

import fixtures as fx
from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch.operators import model, rings
from ledgerwatch.sources.tables import read_bank


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for account, device in pairs:
        by_device.setdefault(device, []).append(account)
    for accounts in by_device.values():
        for a in accounts[1:]:
            ra, rb = find(accounts[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for accounts in by_device.values():
        if len(set(accounts)) > 1:
            for a in accounts:
                members.setdefault(find(a), set()).add(a)
    return {a: (min(m), len(m)) for m in members.values() for a in m}


def test_long_chain_and_shared_hub(spark):
    # Account k shares device "c<k>" with account k+1: a chain of 40 accounts,
    # listed in shuffled order, plus a hub device used by three other accounts.
    chain = [(k, f"c{k}") for k in range(100, 140)] + [(k + 1, f"C{k} ") for k in range(100, 139)]
    hub = [(500, "hub"), (501, "hub"), (502, "HUB")]
    single = [(900, "solo")]
    pairs = sorted(chain + hub + single, key=lambda p: (hash(p[1]) % 7, p[0]))
    rows = [fx.txn(i + 1, a, fx.T0, device=d) for i, (a, d) in enumerate(pairs)]
    got = {r.account_id: (r.ring_id, r.ring_size) for r in
           rings.device_ring_components(fx.transactions(spark, rows)).collect()}
    want = _union_find([(a, d.rstrip(" ").upper()) for a, d in pairs])
    assert got == want
    assert got[139] == (100, 40) and 900 not in got


def test_model_ranks_flagged_transactions_above_the_rest(spark):
    b = read_bank(spark, data_dir("sf0.01"))
    feats = model.alert_features(b.transactions, b.accounts, b.customers, b.fraud_alerts).checkpoint(eager=True)
    fitted = model.fit_alert_model(feats)
    assert fitted.test_auc > 0.85
    scored = model.score_transactions(fitted.model, feats)
    assert scored.count() == b.transactions.select("txn_id").distinct().count()


def test_features_count_only_earlier_seconds(spark):
    times = [0, 0, 5, 90000, 90000, 200000]
    rows = [fx.txn(i + 1, 7, fx.T0 + dt.timedelta(seconds=s), status="FAILED") for i, s in enumerate(times)]
    txns = fx.transactions(spark, rows + rows[:1])
    b = read_bank(spark, data_dir("sf0.001"))
    feats = model.alert_features(txns, b.accounts.limit(0), b.customers, b.fraud_alerts.limit(0))
    got = {r.txn_id: (round(math.expm1(r.log_earlier_txns)), r.failed_again) for r in feats.collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (2, 1), 4: (3, 1), 5: (3, 1), 6: (5, 1)}


def test_flag_rates_of_a_known_ranking(spark):
    # 250 transactions, likelier the smaller their id; alerts on 1, 2 (twice), 9 and 200.
    scores = spark.range(1, 251).select(F.col("id").alias("txn_id"), (1 / F.col("id")).alias("flag_probability"))
    alerts = spark.createDataFrame([(1, "High Value Transfer"), (2, "high value transfer "), (2, "Night-Time High Value"),
                                    (9, "High Value Transfer"), (200, "High Value Transfer")], "txn_id long, fraud_type string")
    got = {(r.fraud_type, r.flag_percent): tuple(r)[2:] for r in model.flag_rate_report(scores, alerts).collect()}
    assert len(got) == 15
    assert got["All", 1] == (250, 4, 2, 2, 1.0, 0.5)
    assert got["High Value Transfer", 5] == (250, 4, 12, 3, 0.25, 0.75)
    assert got["Unusual Merchant Pattern", 2] == (250, 0, 5, 0, 0.0, None)


def test_model_finds_half_of_later_alerts_among_a_twentieth(spark):
    got = {r.flag_percent: r for r in E.transaction_alert_model_eval(spark, data_dir("sf0.01")).where("fraud_type = 'All'").collect()}
    assert got[5].recall >= 0.5 and got[1].true_positives <= got[2].true_positives <= got[5].true_positives
