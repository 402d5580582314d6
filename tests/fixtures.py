"""Small hand-built bank tables for boundary tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwatch import schema as S

T0 = dt.datetime(2023, 6, 1, 12, 0, 0)


def customers(spark, ids=(1, 2, 3)):
    rows = [(i, f"Person {i}", 30, "Male", "Avongarh", "North", f"90000000{i:02d}", f"p{i}@example.com",
             dt.datetime(2022, 1, 1)) for i in ids]
    return spark.createDataFrame(rows, S.CUSTOMERS)


def accounts(spark, ids=(10, 20, 30), owner=None):
    owner = owner or {10: 1, 20: 2, 30: 3}
    rows = [(a, owner.get(a, 99), "Savings", "Main Branch", Decimal("100.00"), "Active",
             dt.datetime(2022, 1, 1)) for a in ids]
    return spark.createDataFrame(rows, S.ACCOUNTS)


def txn(txn_id, account_id, when, amount="100.00", txn_type="DEBIT", city="Avongarh",
        device="dev-1", merchant="Grocery", status="SUCCESS"):
    return (txn_id, account_id, Decimal(amount), txn_type, when, city, device, "10.0.0.1",
            merchant, status)


def transactions(spark, rows):
    return spark.createDataFrame(rows, S.TRANSACTIONS)


def alerts(spark, rows):
    return spark.createDataFrame(rows, S.FRAUD_ALERTS)
