"""Jobs against reference SQL (run on DuckDB over the same Parquet files).

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.  Rows compare as multisets; numbers with a relative tolerance.
"""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_for
from ledgerwatch import compare
from ledgerwatch import entrypoints as E
from ledgerwatch.operators import dedup, quality, rings
from ledgerwatch.streaming import aggregates as S_agg

CASES = [
    ("check_domains", E.check_domains, quality.CHECK_DOMAINS_SQL),
    ("check_unique_keys", E.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    ("check_foreign_keys", E.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("data_quality_report", E.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    ("transactions_deduplicated", E.transactions_deduplicated,
     dedup.TRANSACTIONS_DEDUPLICATED_SQL),
    ("device_ring_components", E.device_ring_components, rings.DEVICE_RING_COMPONENTS_SQL),
    ("ring_risk_summary", E.ring_risk_summary, rings.RING_RISK_SUMMARY_SQL),
    ("stream_account_balance", E.stream_account_balance, S_agg.STREAM_ACCOUNT_BALANCE_SQL),
    ("stream_daily_alert_counts", E.stream_daily_alert_counts,
     S_agg.STREAM_DAILY_ALERT_COUNTS_SQL),
]

@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sample, name, job, sql):
    base = data_dir(sample)
    got = job(spark, base).collect()
    want = duck_for(base).execute(sql).fetchall()
    only_got, only_want, n_got, n_want = compare.diff(
        got, want, places=6, rel=1e-6, abs_tol=1e-6)
    assert (n_got, n_want) == (0, 0), f"{name}: extra {only_got} missing {only_want}"
    assert len(got) == len(want)
