"""Landing feed against a line-by-line Python parser (csv module) over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch import schema as S
from ledgerwatch.sources import landing
from ledgerwatch.sources.tables import read_table

ENUMS = {("transactions", "txn_type"): S.TXN_TYPES, ("transactions", "status"): S.TXN_STATUSES,
         ("accounts", "account_type"): S.ACCOUNT_TYPES, ("accounts", "status"): S.ACCOUNT_STATUSES}


def _parse_value(kind: str, text: str) -> bool:
    try:
        if kind in ("bigint", "tinyint"):
            v = int(text.strip())
            return -128 <= v <= 127 if kind == "tinyint" else -2**63 <= v < 2**63
        if kind.startswith("decimal"):
            v = decimal.Decimal(text.strip())
            return v.is_finite() and abs(v.quantize(decimal.Decimal("0.01"))) < 10**13
        if kind == "timestamp_ntz":
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return True
    except (ValueError, decimal.InvalidOperation):
        return False
    return True


def _bad_reason(table: str, line: str):
    fields = S.SCHEMAS[table].fields
    if line.strip() == "":
        return "empty"
    values = next(csv.reader(io.StringIO(line)))
    if len(values) != len(fields):
        return "field_count"
    for f, raw in zip(fields, values):
        value = None if raw == "NULL" or raw == "" and not isinstance(f.dataType, S.T.StringType) else raw
        if value is None:
            if f.name in S.REQUIRED[table]:
                return f"null:{f.name}"
            continue
        kind = f.dataType.simpleString()
        if kind != "string" and not _parse_value(kind, value):
            return {"bigint": "bad_integer", "tinyint": "bad_integer",
                    "timestamp_ntz": "bad_timestamp"}.get(kind, "bad_decimal") + f":{f.name}"
        if (table, f.name) in ENUMS and value.rstrip(" ").upper() not in [
                v.upper() for v in ENUMS[(table, f.name)]]:
            return f"bad_enum:{f.name}"
    if table == "transactions":
        amount = decimal.Decimal(values[2].strip()).quantize(decimal.Decimal("0.01"))
        if amount <= 0:
            return "non_positive_amount"
    return None


def reference(base: str):
    rows = pq.read_table(f"{base}/feed_lines.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen[(r["file_name"], r["line_no"])] = r
    files: dict[str, dict] = {}
    for (name, no), r in seen.items():
        files.setdefault(name, {})[no] = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
    report, bad = [], []
    for name, lines in files.items():
        table = next((t for t in landing.FEED_TABLES if name.startswith(t + "_")), None)
        ok = table is not None and lines.get(1) == ",".join(S.SCHEMAS[table].fieldNames())
        good = nbad = 0
        if ok:
            for no, line in lines.items():
                if no == 1:
                    continue
                reason = _bad_reason(table, line)
                if reason is None:
                    good += 1
                else:
                    nbad += 1
                    bad.append((name, no, line, reason))
        report.append((name, table, ok, good, nbad))
    return report, bad


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_load_report_and_quarantine_match_reference(spark, sample):
    base = data_dir(sample)
    want_report, want_bad = reference(base)
    got_report = E.load_landing_feed(spark, base, tempfile.mkdtemp(prefix="landing-")).collect()
    assert sorted(tuple(r) for r in got_report) == sorted(want_report)
    got_bad = E.feed_quarantine(spark, base).collect()
    assert sorted(tuple(r) for r in got_bad) == sorted(want_bad)


def test_rerun_adds_nothing_and_keys_are_unique(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="landing-")
    loader = landing.LandingLoader(spark, root)
    feed = read_table(spark, base, "feed_lines")
    first = loader.run(feed).collect()
    sizes = {t: loader.table(t).count() for t in landing.FEED_TABLES}
    for t, key in landing.KEYS.items():
        assert loader.table(t).select(key).distinct().count() == sizes[t]
    second = loader.run(feed).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert {t: loader.table(t).count() for t in landing.FEED_TABLES} == sizes


def test_stopped_run_leaves_nothing_visible(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="landing-")
    loader = landing.LandingLoader(spark, root)
    feed = read_table(spark, base, "feed_lines")
    # A run that wrote its files but stopped before committing its marker.
    status, parsed, _ = landing.classify(feed)
    parsed["transactions"].where("reason IS NULL").select(*S.TRANSACTIONS.fieldNames()) \
        .write.parquet(f"{root}/tables/transactions/batch=1")
    assert loader.report() is None
    loader.run(feed)
    assert loader.committed() == [1]
    again = landing.LandingLoader(spark, root).table("transactions")
    assert again.count() == again.select("txn_id").distinct().count()


def test_stream_loads_each_file_once(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="stream-landing-")
    streamed = E.stream_landing_feed(spark, base, root).collect()
    batch = E.load_landing_feed(spark, base, tempfile.mkdtemp(prefix="landing-")).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))
    rerun = E.stream_landing_feed(spark, base, root).collect()
    assert sorted(map(tuple, rerun)) == sorted(map(tuple, batch))
