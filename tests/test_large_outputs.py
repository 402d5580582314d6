"""Work and files that stay small when the bank's tables are large."""

from __future__ import annotations

import glob
import re

from ledgerwatch import entrypoints as E
from small_bank import write_bank


def test_single_use_devices_are_found_without_sorting_all_rows(spark, tmp_path, capsys):
    found = E.single_use_device(spark, write_bank(spark, str(tmp_path)))
    assert [(r.txn_id, r.device_id, r.device_usage_count) for r in found.collect()] == [(1, "d1", 1)]
    found.explain()
    assert re.search(r"HashAggregate\(.*min\(txn_id", capsys.readouterr().out)


def test_transaction_details_are_compressed(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = E.export_transaction_details(spark, write_bank(spark, str(tmp_path / "bank")), out)
    assert sorted(r.txn_id for r in rows.collect()) == [1, 1, 2, 3, 4, 5, 6, 7]
    assert glob.glob(f"{out}/*.csv.gz") and not glob.glob(f"{out}/*.csv")
