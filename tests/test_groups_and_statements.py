"""Dense account groups and monthly statements against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import fixtures as fx
from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch.operators import network, statements
from ledgerwatch.sources.tables import read_table


def _peeled(transactions) -> dict:
    """Level and group of every account, by removing one member with too few links at a time."""
    near = defaultdict(set)
    for t in transactions:
        for kind, value in (("device", t.device_id), ("address", t.ip_address)):
            if value is not None:
                name = (kind, value.rstrip(" ").upper())
                near[t.account_id].add(name)
                near[name].add(t.account_id)
    found, level = {}, 0
    while near:
        level += 1
        weak = [v for v in near if len(near[v]) < level]
        while weak:
            v = weak.pop()
            for other in near.pop(v, ()):
                near[other].discard(v)
                if len(near[other]) < level:
                    weak.append(other)
        seen = set()
        for start in near:
            group, todo = set(), [start]
            while todo:
                v = todo.pop()
                if v not in seen:
                    seen.add(v)
                    group.add(v)
                    todo.extend(near[v])
            owners = {v for v in group if not isinstance(v, tuple)}
            found |= {a: (level, min(owners), len(owners), len(group) - len(owners)) for a in owners}
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_dense_groups_match_peeling_one_by_one(spark, sample):
    want = _peeled(read_table(spark, data_dir(sample), "transactions").collect())
    got = E.dense_account_groups(spark, data_dir(sample)).collect()
    assert len(got) == len(want) and {r.account_id: tuple(r)[1:] for r in got} == want


def test_dense_groups_nest_and_ignore_how_text_is_written(spark):
    # Made-up network: accounts 1-4 share four devices, 5-6 share two, and 5 also has one of the four; 7 stands alone.
    uses = [(a, f"d{d}") for a in range(1, 5) for d in range(4)] + [(a, d) for a in (5, 6) for d in ("x", "y")] + [(5, "D0 "), (7, "z")]
    rows = []
    for n, (account, device) in enumerate(uses):
        row = list(fx.txn(n, account, fx.T0, device=device))
        row[7] = None
        rows.append(tuple(row))
    none = list(fx.txn(99, 8, fx.T0))
    none[6] = none[7] = None
    transactions = fx.transactions(spark, [*rows, rows[0], tuple(none)])
    got = {r.account_id: tuple(r)[1:] for r in network.dense_account_groups(transactions).collect()}
    assert got == {**{a: (4, 1, 4, 4) for a in range(1, 5)}, 5: (2, 1, 6, 6), 6: (2, 1, 6, 6), 7: (1, 7, 1, 1)}
    assert got == _peeled(transactions.collect())
    assert network.dense_account_groups(transactions.limit(0)).collect() == []


def test_more_levels_take_no_more_jobs(spark):
    # Made-up network: for each n, n accounts that all use the same n devices, a group of level n.
    def jobs(sizes) -> int:
        uses = [(100 * n + a, f"{n}-{d}") for n in sizes for a in range(n) for d in range(n)]
        rows = [(*fx.txn(i, account, fx.T0, device=device)[:7], None, "Grocery", "SUCCESS") for i, (account, device) in enumerate(uses)]
        spark.sparkContext.setJobGroup(f"groups-{max(sizes)}", "dense groups")
        got = {r.account_id: tuple(r)[1:] for r in network.dense_account_groups(fx.transactions(spark, rows)).collect()}
        spark.sparkContext.setJobGroup("", "")
        assert got == {100 * n + a: (n, 100 * n, n, n) for n in sizes for a in range(n)}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"groups-{max(sizes)}"))

    assert 0 < jobs([2, 3, 4, 5, 6, 7, 8, 9]) <= 1.2 * jobs([2, 3])


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_statements_match_a_ledger_kept_backwards(spark, sample):
    txns = {t.txn_id: t for t in read_table(spark, data_dir(sample), "transactions").collect()}.values()
    sums = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for t in txns:
        if t.status.rstrip(" ").upper() == "SUCCESS":
            own = sums[t.account_id, t.txn_time.strftime("%Y-%m")]
            own[t.txn_type.rstrip(" ").upper() == "DEBIT"] += t.amount
            own[2] += 1
    first, last = min(t.txn_time for t in txns), max(t.txn_time for t in txns)
    months = [f"{m // 12}-{m % 12 + 1:02d}" for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    want = Counter()
    for a in read_table(spark, data_dir(sample), "accounts").collect():
        closing = a.balance
        for month in reversed(months):
            credits, debits, n = sums.get((a.account_id, month), (Decimal(0), Decimal(0), 0))
            want[a.account_id, month, closing - credits + debits, credits, debits, n, closing] += 1
            closing += debits - credits
    assert Counter(tuple(r) for r in E.account_statements(spark, data_dir(sample)).collect()) == want


def test_no_transactions_no_statements(spark):
    assert statements.account_statements(fx.accounts(spark), fx.transactions(spark, [])).collect() == []
