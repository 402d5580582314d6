"""Nightly BI refresh: counted rows match the written exports, and a rerun adds nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerwatch import schema as S
from ledgerwatch.jobs.bi_refresh import bi_refresh, current_exports
from ledgerwatch.sources.landing import LandingLoader
from ledgerwatch.sources.tables import read_bank, read_table

EXPORTS = ["transaction_details", "alert_summary", "risk_profile"]


def _run(spark, base, root):
    b = read_bank(spark, base)
    return {r.step: r.rows for r in
            bi_refresh(spark, b, read_table(spark, base, "feed_lines"), root).collect()}


def test_refresh_counts_match_exports_and_rerun_adds_no_alerts(spark, tmp_path):
    base = data_dir("sf0.001")
    root = str(tmp_path / "bi")
    assert current_exports(spark, root) is None
    first = _run(spark, base, root)
    exports = current_exports(spark, root)
    assert exports.rstrip("/").endswith("runs/1/exports")
    for name in EXPORTS:
        on_disk = spark.read.option("header", True).csv(f"{exports}/{name}").count()
        assert on_disk == first[f"export_{name}"] > 0

    second = _run(spark, base, root)
    assert second["new_alerts"] == 0
    assert current_exports(spark, root).rstrip("/").endswith("runs/2/exports")
    for name in EXPORTS:
        assert second[f"export_{name}"] == first[f"export_{name}"]


def test_alerts_that_land_after_a_refresh_keep_their_ids_apart(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path / "bi")
    assert _run(spark, base, root)["new_alerts"] > 0
    bank, feed = read_bank(spark, base), read_table(spark, base, "feed_lines")
    known = bank.fraud_alerts.select("alert_id").union(LandingLoader(spark, f"{root}/landing").table("fraud_alerts").select("alert_id"))
    top, txn = known.agg(F.max("alert_id")).first()[0], bank.fraud_alerts.join(bank.transactions, "txn_id").first().txn_id
    now = dt.datetime(2024, 2, 1)
    lines = [",".join(S.FRAUD_ALERTS.fieldNames()),
             *[f"{top + i},{txn},High Value Transfer,50,2024-01-31 00:00:00,0,NULL" for i in range(1, 30)]]
    later = [("fraud_alerts_later.csv", n, line, now) for n, line in enumerate(lines, 1)]
    bi_refresh(spark, bank, feed.union(spark.createDataFrame(later, S.FEED_LINES)), root).collect()
    ids = spark.read.option("header", True).csv(f"{current_exports(spark, root)}/alert_summary").select("alert_id")
    assert ids.where(F.col("alert_id").between(top + 1, top + 29)).count() == 29
    assert ids.count() == ids.distinct().count()
