"""Streams resumed from their checkpoint end equal to the batch answer.

The transactions table is split into arrival files; the stream runs over the
first files, stops, and resumes after the rest arrive, together with a late
file replaying rows seen before.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from ledgerwatch import compare
from ledgerwatch import entrypoints as E
from ledgerwatch import schema as S
from ledgerwatch.jobs import profile_upsert
from ledgerwatch.operators import rules
from ledgerwatch.sources.tables import read_bank
from ledgerwatch.streaming import aggregates, alerts, common


def _arrivals(base: str, parts: int = 3):
    table = pq.read_table(os.path.join(base, "transactions.parquet"))
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    replay = table.slice(0, max(1, n // 20))
    return chunks, replay


def _run_in_two_steps(spark, base, start, finish, compact=None, compact_at_end=False):
    """Run, optionally compact the stream's logs, resume with the rest and a late replay."""
    src = tempfile.mkdtemp(prefix="arrivals-")
    root = tempfile.mkdtemp(prefix="stream-")
    chunks, replay = _arrivals(base)
    pq.write_table(chunks[0], os.path.join(src, "part-0.parquet"))
    start(common.read_stream(spark, src, S.TRANSACTIONS), root)
    if compact:
        compact(root)
    for i, chunk in enumerate(chunks[1:], start=1):
        pq.write_table(chunk, os.path.join(src, f"part-{i}.parquet"))
    pq.write_table(replay, os.path.join(src, "part-late.parquet"))
    start(common.read_stream(spark, src, S.TRANSACTIONS), root)
    if compact and compact_at_end:
        compact(root)
    return finish(root)


def _same(got, want):
    a, b, na, nb = compare.diff(got, want, rel=1e-6)
    assert (na, nb) == (0, 0), (a, b)


@pytest.fixture(scope="module")
def small(spark):
    base = data_dir("sf0.001")
    return base, read_bank(spark, base)


def test_balance_stream_resumes_exactly(spark, small):
    base, b = small
    got = _run_in_two_steps(spark, base,
                            lambda s, r: aggregates.account_balance_stream(spark, s, r),
                            lambda r: aggregates.account_balances(spark, r),
                            lambda r: aggregates.compact_aggregate_log(spark, r, "balances"),
                            compact_at_end=True).collect()
    con = __import__("conftest").duck_for(base)
    _same(got, con.execute(aggregates.STREAM_ACCOUNT_BALANCE_SQL).fetchall())


def test_repeated_failed_stream_resumes_exactly(spark, small):
    base, b = small
    got = _run_in_two_steps(
        spark, base, lambda s, r: alerts.repeated_failed_stream(spark, s, b.fraud_alerts, r),
        lambda r: alerts.streamed_alerts(spark, r),
        lambda r: alerts.compact_alerts(spark, r)).collect()
    want = rules.rule_repeated_failed(b.transactions, b.fraud_alerts).collect()
    _same(got, want)
    assert len({r.txn_id for r in got}) == len(got)


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    """A keyed snapshot holds each key's latest row; later epochs still win on read."""
    log = str(tmp_path / "log")
    schema = aggregates.BALANCE_SCHEMA
    rows = [(1, 1, Decimal(10), None, 1), (2, 1, Decimal(5), None, 2)]
    common.write_epoch(spark.createDataFrame(rows, schema), log, 0)
    common.write_epoch(spark.createDataFrame([(1, 2, Decimal(30), None, 3)], schema), log, 1)
    assert common.compact_log(spark, log, schema, keys=["account_id"]) == 1
    assert common.snapshot_epoch(spark, log) == 1
    common.write_epoch(spark.createDataFrame([(2, 2, Decimal(7), None, 4)], schema), log, 2)
    got = {r.account_id: (r.txn_count, int(r.net_flow))
           for r in aggregates.account_balances(spark, os.path.dirname(log)).collect()}
    assert got == {1: (2, 30), 2: (2, 7)}
    # A second compaction folds the tail in; a third finds nothing new.
    assert common.compact_log(spark, log, schema, keys=["account_id"]) == 2
    assert common.compact_log(spark, log, schema, keys=["account_id"]) == 2
    got2 = {r.account_id: (r.txn_count, int(r.net_flow))
            for r in aggregates.account_balances(spark, os.path.dirname(log)).collect()}
    assert got2 == got
    snap = spark.read.parquet(f"{log}/{common.SNAPSHOT}/{common.UPTO}=2")
    assert snap.count() == 2


def test_profile_upsert_resumes_after_compaction(spark, small):
    base, b = small
    src = tempfile.mkdtemp(prefix="arrivals-")
    root = tempfile.mkdtemp(prefix="profile-")
    chunks, replay = _arrivals(base)

    def run():
        alerts_in = common.read_stream(spark, common.stream_source_path(base, "fraud_alerts"),
                                       S.FRAUD_ALERTS)
        return profile_upsert.risk_profile_upsert(
            spark, common.read_stream(spark, src, S.TRANSACTIONS), alerts_in,
            b.accounts, b.customers, root)

    pq.write_table(chunks[0], os.path.join(src, "part-0.parquet"))
    run().compact()
    for i, chunk in enumerate(chunks[1:], start=1):
        pq.write_table(chunk, os.path.join(src, f"part-{i}.parquet"))
    pq.write_table(replay, os.path.join(src, "part-late.parquet"))
    got = run().current().collect()
    _same(got, E.account_risk_profile_view(spark, base).collect())
