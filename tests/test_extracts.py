"""Extracts that omit columns against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import decimal

import pytest

from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch import schema as S
from ledgerwatch.sources import extracts
from ledgerwatch.sources.tables import read_table

NOW = dt.datetime(2024, 2, 1)
ENUMS = {"gender": S.GENDERS, "account_type": S.ACCOUNT_TYPES, "txn_type": S.TXN_TYPES}
STATUSES = {"accounts": S.ACCOUNT_STATUSES, "transactions": S.TXN_STATUSES}
MISSING = {"customers": {"created_at": NOW}, "transactions": {"status": "SUCCESS", "txn_time": NOW},
           "accounts": {"balance": decimal.Decimal("0.00"), "status": "Active", "opened_at": NOW},
           "fraud_alerts": {"resolved": 0, "notes": None, "alert_time": NOW}}


def _value(table: str, field, text: str):
    """The typed value of a field; raises ValueError for a bad one."""
    kind, name = field.dataType.simpleString(), field.name
    if text == "NULL":
        if name == "notes":
            return None
        raise ValueError(name)
    if kind == "timestamp_ntz":
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if kind.startswith("decimal"):
        try:
            value = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            raise ValueError(name) from None
        if name == "amount" and value <= 0:
            raise ValueError(name)
        return value
    if kind in ("bigint", "tinyint"):
        value = int(text)
        low, high = {"age": (18, 90), "risk_score": (1, 100), "resolved": (-128, 127)}.get(name, (-2**63, 2**63 - 1))
        if not low <= value <= high:
            raise ValueError(name)
        return value
    known = STATUSES[table] if name == "status" else ENUMS.get(name)
    return {v.upper(): v for v in known}[text.rstrip(" ").upper()] if known else text


def _reference(rows, table: str):
    """Rows by key, and the places of bad lines."""
    fields = S.SCHEMAS[table].fields
    heads = {r.file_name: r.line.rstrip("\r").split(",") for r in rows if r.line_no == 1}
    good, bad = {}, set()
    for r in sorted(rows, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        head = heads.get(r.file_name, [])
        if (not r.file_name.startswith(table + "_") or r.line_no == 1
                or head != [f.name for f in fields if f.name in head or f.name not in MISSING[table]]):
            continue
        try:
            values = next(csv.reader([r.line.rstrip("\r")]), [])
            if len(values) != len(head):
                raise ValueError("fields")
            given = dict(zip(head, values))
            row = tuple(_value(table, f, given[f.name]) if f.name in given else MISSING[table][f.name] for f in fields)
            good.setdefault(row[0], row)
        except (ValueError, KeyError):
            bad.add((r.file_name, r.line_no))
    return good, bad


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("tables", [["customers"], ["accounts", "transactions", "fraud_alerts"]])
def test_rows_and_quarantine_match_and_a_rerun_adds_nothing(spark, tmp_path, sample, tables):
    lines = read_table(spark, data_dir(sample), "extract_lines")
    want = {t: _reference(lines.collect(), t) for t in tables}
    loader = extracts.ExtractLoader(spark, str(tmp_path), tables)
    for _ in range(2):
        loader.run(lines)
        for t in tables:
            assert sorted(loader.table(t).collect()) == sorted(want[t][0].values())
        places = [(r.file_name, r.line_no) for r in loader.quarantine().collect()]
        assert sorted(places) == sorted(p for t in tables for p in want[t][1])


def test_quotes_empty_texts_and_a_file_that_grows(spark, tmp_path):
    # Made-up customers for the test.
    head = "customer_id,full_name,age,gender,city,state,phone,email"
    file = ["customers_1.csv", "customers_2.csv"]
    texts = [(0, 1, head + "\r"), (0, 2, '1,"Ann ""Bo"" Lee, Jr",30,female ,,S,0123,\r'), (0, 3, "2,Bob,17,Male,P,S,1,b"),
             (1, 1, head.replace("age,gender", "gender,age")), (1, 2, "3,Cy,Male,30,P,S,1,c")]
    rows = [(file[f], n, line, NOW) for f, n, line in texts]
    loader = extracts.ExtractLoader(spark, str(tmp_path), ["customers"])
    loader.run(spark.createDataFrame(rows, S.FEED_LINES))
    ann = (1, 'Ann "Bo" Lee, Jr', 30, "Female", "", "S", "0123", "", NOW)
    assert [tuple(r) for r in loader.table("customers").collect()] == [ann]
    more = [(file[0], 4, "1,Other,30,Male,P,S,1,a", NOW), (file[0], 5, "4,Di,30,Other,P,S,1,d", NOW), (file[0], 6, "", NOW)]
    loader.run(spark.createDataFrame(rows + more, S.FEED_LINES))
    assert sorted(r.customer_id for r in loader.table("customers").collect()) == [1, 4]
    assert sorted((r.line_no, r.reason) for r in loader.quarantine().collect()) == [(3, "out_of_range:age"), (6, "empty")]


def test_summary_of_loaded_extracts(spark):
    rows = E.load_extracts_with_defaults(spark, data_dir("sf0.001"))
    assert rows.dtypes == [("target_table", "string"), ("row_id", "bigint"), ("recorded_at", "timestamp_ntz"),
                           ("status", "string"), ("balance", "decimal(15,2)"), ("resolved", "tinyint")]
    assert rows.where("(status is null) != (target_table = 'fraud_alerts')").isEmpty()
