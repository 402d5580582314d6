"""A bank of three customers, made up for tests, small enough to work results out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwatch import schema as S


def _at(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


CUSTOMERS = [(i, name, 40, "Female", city, "S", f"555000000{i}", f"c{i}@example.com", _at("2020-01-01 00:00"))
             for i, name, city in ((1, "Ann", "Pune"), (2, "Bob", "Delhi"), (3, "Cy", "Pune"))]
ACCOUNTS = [(a, c, kind, "Main", Decimal(balance), "Active", _at("2020-02-01 00:00"))
            for a, c, kind, balance in ((10, 1, "Savings", 100), (20, 2, "Current", 300), (30, 1, "Savings", 500))]
# txn_id, account, amount, type, time, city, device, merchant category, status
_MOVES = [
    (1, 10, "90000", "DEBIT", "2024-01-10 02:00", "Pune", "d1", "Travel", "SUCCESS"),
    (2, 10, "100", "DEBIT", "2024-01-10 02:05", "Pune", "d2", "Fuel", "SUCCESS"),
    (3, 10, "200", "CREDIT", "2024-01-10 02:09", "DELHI ", "d2", "Fuel", "SUCCESS"),
    (4, 20, "60000", "DEBIT", "2024-01-11 12:00", "Delhi", "d3", "Gaming", "FAILED"),
    (5, 20, "50", "DEBIT", "2024-01-11 13:00", "Delhi", "d3", "Fuel", "FAILED"),
    (6, 20, "50", "DEBIT", "2024-01-12 13:00", "Delhi", "d3", "Fuel", "FAILED"),
    (7, 30, "400", "CREDIT", "2023-12-01 09:00", "Pune", "d4", "Dining", "SUCCESS"),
]
TRANSACTIONS = [(t, a, Decimal(m), kind, _at(at), city, device, "10.0.0.1", shop, status)
                for t, a, m, kind, at, city, device, shop, status in [*_MOVES, _MOVES[0]]]
ALERTS = [(1, 1, "High Value Transfer", 90, _at("2024-01-10 03:00"), 0, None),
          (2, 1, "Night-Time High Value", 70, _at("2024-01-10 04:00"), 1, None),
          (3, 4, "Unusual Merchant Pattern", 50, _at("2024-01-11 14:00"), 0, None)]


def write_bank(spark, base: str) -> str:
    """Write the four tables under ``base``; transaction 1 is there twice."""
    for name, rows, schema in (("customers", CUSTOMERS, S.CUSTOMERS), ("accounts", ACCOUNTS, S.ACCOUNTS),
                               ("transactions", TRANSACTIONS, S.TRANSACTIONS), ("fraud_alerts", ALERTS, S.FRAUD_ALERTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base
