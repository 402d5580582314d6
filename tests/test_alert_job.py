"""The rule job: idempotent appends, ids above the maximum, new failures, stopped runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import fixtures as fx
from ledgerwatch.operators import rules


def _store(spark, existing):
    return rules.AlertStore(spark, existing, tempfile.mkdtemp(prefix="alerts-"))


def test_second_run_adds_nothing_and_new_failure_releases_three(spark):
    t0 = fx.T0
    rows = [fx.txn(1, 10, t0, "90000.00"),                                     # High Value
            fx.txn(2, 10, t0.replace(hour=2), "60000.00", merchant="Gaming"),  # Night + Merchant
            fx.txn(3, 20, t0, status="FAILED"), fx.txn(4, 20, t0 + dt.timedelta(minutes=1),
                                                       status="FAILED")]
    existing = fx.alerts(spark, [(500, 1, "high value transfer ", 75, t0, 0, None)])
    store = _store(spark, existing)
    first = rules.detect_and_alert(spark, fx.transactions(spark, rows), store)
    got = {r.fraud_type: r.new_alerts for r in first.counts.collect()}
    assert got == {"High Value Transfer": 0, "Night-Time High Value": 1,
                   "Repeated Failed Attempts": 0, "Unusual Merchant Pattern": 1}
    assert first.message == "sp_detect_and_alert completed. New alerts inserted: 2"
    ids = sorted(r.alert_id for r in store.alerts().collect())
    assert ids == [500, 501, 502]
    again = rules.detect_and_alert(spark, fx.transactions(spark, rows), store)
    assert again.inserted == 0
    rows.append(fx.txn(5, 20, t0 + dt.timedelta(minutes=2), status="FAILED"))
    third = rules.detect_and_alert(spark, fx.transactions(spark, rows), store)
    assert {r.fraud_type: r.new_alerts for r in third.counts.collect()}[
        "Repeated Failed Attempts"] == 3
    assert len({r.alert_id for r in store.alerts().collect()}) == 6


def test_uncommitted_batch_is_invisible(spark):
    t0 = fx.T0
    rows = [fx.txn(1, 10, t0, "90000.00")]
    store = _store(spark, fx.alerts(spark, []))
    # A run that wrote its batch but stopped before the commit marker.
    rules.all_rule_candidates(fx.transactions(spark, rows), store.alerts()) \
        .withColumn("alert_id", rules.F.lit(1).cast("bigint")) \
        .withColumn("resolved", rules.F.lit(0).cast("tinyint")) \
        .write.parquet(store.batch_path(1))
    assert store.alerts().count() == 0
    result = rules.detect_and_alert(spark, fx.transactions(spark, rows), store)
    assert result.inserted == 1 and result.batch == 2
    assert store.alerts().count() == 1
