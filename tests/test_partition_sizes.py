"""Tasks keep their size as tables grow: partitions follow the number of transactions."""

from __future__ import annotations

import datetime as dt

import fixtures as fx
from ledgerwatch.operators import model, sequences
from ledgerwatch.plans import sizing


def _many(spark):
    return fx.transactions(spark, [fx.txn(i, 10 * (i % 3 + 1), fx.T0 + dt.timedelta(hours=i), f"{i}.00") for i in range(1, 201)])


def test_balances_spread_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    got = sequences.running_balance_all(_many(spark), fx.accounts(spark), fx.customers(spark))
    assert got.rdd.getNumPartitions() == 20 and got.count() == 200


def test_model_features_spread_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    got = model.alert_features(_many(spark), fx.accounts(spark), fx.customers(spark), fx.alerts(spark, []))
    assert got.rdd.getNumPartitions() == 20 and got.count() == 200
