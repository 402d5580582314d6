"""Typed CSV reads of bank-table extracts: dialect, NULL token and header check."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerwatch.sources.tables import read_csv_table

# Made-up extract rows for the test, in the bank's CSV dialect.
ACCOUNTS_CSV = """account_id,customer_id,account_type,branch_name,balance,status,opened_at
9001,NULL,NRI,"Quay 4, ""Old Mill"" side",-17.05,Closed,"2019-11-30 23:59:58"
9002,55,Salary,"Windmill Corner",12.00,Inactive,NULL
9003,56,Current,Lighthouse,4400000.10,Active,"2021-02-28 07:08:09"
"""


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def test_csv_extract_is_typed(spark, tmp_path):
    path = _write(tmp_path, "accounts.csv", ACCOUNTS_CSV)
    rows = sorted(read_csv_table(spark, path, "accounts").collect())
    assert [r.account_id for r in rows] == [9001, 9002, 9003]
    assert [r.balance for r in rows] == [Decimal("-17.05"), Decimal("12.00"), Decimal("4400000.10")]
    assert [r.branch_name for r in rows] == ['Quay 4, "Old Mill" side', "Windmill Corner", "Lighthouse"]
    assert rows[0].customer_id is None and rows[1].opened_at is None
    assert rows[0].opened_at == dt.datetime(2019, 11, 30, 23, 59, 58)


def test_csv_with_another_tables_header_is_rejected(spark, tmp_path):
    # A transactions extract that actually holds the accounts columns.
    path = _write(tmp_path, "transactions.csv", ACCOUNTS_CSV)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_table(spark, path, "transactions").collect()


def test_malformed_row_fails_or_nulls_by_mode(spark, tmp_path):
    bad = ACCOUNTS_CSV + "9004,57,Savings,Lighthouse,twelve,Active,NULL\n"
    path = _write(tmp_path, "accounts.csv", bad)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_table(spark, path, "accounts").collect()
    rows = {r.account_id: r for r in read_csv_table(spark, path, "accounts", "PERMISSIVE").collect()}
    assert rows[9004].balance is None and rows[9002].balance == Decimal("12.00")
