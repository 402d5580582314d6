"""The command-line runner lists every job and writes a job's full result."""

from __future__ import annotations

from conftest import data_dir
from ledgerwatch import entrypoints as E
from ledgerwatch.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert {"composite_risk_top", "city_summary", "stream_rapid_burst", "bi_refresh"} <= listed
    assert listed == set(jobs())


def test_run_writes_the_whole_result(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "city")
    assert main(["city_summary_all", base, "--out", out]) == 0
    written = spark.read.parquet(out)
    want = E.city_summary_all(spark, base)
    assert written.columns == want.columns
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
