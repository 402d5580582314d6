"""A stream takes the files that wait for it in one micro-batch and keeps its state on disk."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ledgerwatch import entrypoints as E
from ledgerwatch import schema as S
from small_bank import write_bank

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    """The small bank with its transactions and alerts in several files each."""
    base = write_bank(spark, str(tmp_path_factory.mktemp("backlog") / "bank"))
    for name in ("transactions", "fraud_alerts"):
        table = spark.read.parquet(f"{base}/{name}.parquet").collect()
        schema = spark.read.parquet(f"{base}/{name}.parquet").schema
        for row in table[1:]:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{base}/split/{name}.parquet")
        spark.createDataFrame(table[:1], schema).coalesce(1).write.mode("append").parquet(f"{base}/split/{name}.parquet")
    for name in ("customers", "accounts"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{base}/split/{name}.parquet")
    # A landed file of one account, made up for the test, in two parts.
    header, line = ",".join(S.ACCOUNTS.fieldNames()), "40,3,Savings,Main,5.00,Active,2020-02-01 00:00:00"
    for no, text in enumerate((header, line), 1):
        row = ("accounts_1.csv", no, text, dt.datetime(2024, 1, 1))
        values = dict(zip(("file_name", "line_no", "line", "received_at"), row))
        (spark.createDataFrame([tuple(values[c] for c in S.SCHEMAS["feed_lines"].fieldNames())], S.SCHEMAS["feed_lines"])
         .coalesce(1).write.mode("append").parquet(f"{base}/split/feed_lines.parquet"))
    return f"{base}/split"


@pytest.mark.parametrize("job", ["stream_geo_velocity", "stream_rapid_burst", "stream_rule_alerts",
                                 "stream_account_balance", "risk_profile_upsert",
                                 "stream_composite_risk", "stream_repeated_failed", "stream_landing_feed",
                                 "stream_daily_alert_counts", "stream_alert_summary"])
def test_backlog_is_one_batch_with_state_on_disk(spark, bank, tmp_path, job):
    """Also in a session that would keep stream state on the heap; its setting stays as it was."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, HEAP_STORE)
    try:
        getattr(E, job)(spark, bank, str(tmp_path)).collect()
        assert spark.conf.get(PROVIDER) == HEAP_STORE
    finally:
        spark.conf.set(PROVIDER, before)
    offsets = tmp_path / "checkpoint" / "offsets"
    assert [n for n in os.listdir(offsets) if n.isdigit()] == ["0"]
    used = json.loads((offsets / "0").read_text().splitlines()[1])["conf"]
    assert used[PROVIDER].endswith("RocksDBStateStoreProvider")


@pytest.mark.parametrize("job", ["stream_rapid_burst", "stream_rule_alerts", "stream_account_balance",
                                 "risk_profile_upsert", "stream_composite_risk", "stream_repeated_failed"])
def test_handled_rows_are_logged_not_held_as_state(spark, bank, tmp_path, job):
    """A lookup in the state store for every row would make a large backlog many times slower."""
    getattr(E, job)(spark, bank, str(tmp_path)).collect()
    assert not (tmp_path / "checkpoint" / "state").exists()
