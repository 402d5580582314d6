"""Nightly BI refresh: load landed files, raise alerts, rewrite the three exports.

All exports of one run are computed from one snapshot: the files that the bank
tables had when they were opened, plus the landed rows that these lack, which
are written once under the run folder.  The rule job appends to the alert store
from that snapshot, and the exports read the snapshot and the alert store as
committed by the rule job.  The exports are
written to a new run folder; only when all three are complete does the
``CURRENT`` marker switch to it, so readers never see a half-written set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema as S
from ledgerwatch.operators import rules, views
from ledgerwatch.session import list_dir, read_marker, write_marker
from ledgerwatch.sources.landing import KEYS, LandingLoader
from ledgerwatch.sources.tables import Bank


# Alerts raised here take ids from this one on; files that land later bring the bank's own, smaller ids.
FIRST_RAISED_ID = 10**15


def _with_landed(base: DataFrame, loader: LandingLoader, name: str, run_dir: str) -> DataFrame:
    """Table ``name`` with the landed rows whose key it lacks, kept under ``run_dir``."""
    landed, key = loader.table(name), KEYS[name]
    if landed is None:
        return base
    path = f"{run_dir}/landed/{name}"
    landed.join(base.select(key), key, "left_anti").select(*base.columns).write.mode("overwrite").parquet(path)
    return base.unionByName(loader.spark.read.schema(S.SCHEMAS[name]).parquet(path))


def bi_refresh(spark: SparkSession, bank: Bank, feed_lines: DataFrame, root: str,
               as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly refresh under ``root``; returns one row per step with its row count."""
    root = root.rstrip("/")
    runs = [int(n) for n in list_dir(spark, f"{root}/runs") if n.isdigit()]
    run = max(runs + [0]) + 1
    run_dir = f"{root}/runs/{run}"
    loader = LandingLoader(spark, f"{root}/landing")
    loader.run(feed_lines)

    snap = {"customers": bank.customers,
            "accounts": _with_landed(bank.accounts, loader, "accounts", run_dir),
            "transactions": _with_landed(bank.transactions, loader, "transactions", run_dir)}
    base_alerts = _with_landed(bank.fraud_alerts, loader, "fraud_alerts", run_dir)
    store = rules.AlertStore(spark, base_alerts, f"{root}/alerts", FIRST_RAISED_ID)
    result = rules.detect_and_alert(spark, snap["transactions"], store, as_of)
    alerts = store.alerts()

    exports = {
        "transaction_details": views.export_transaction_details(
            snap["transactions"], snap["accounts"], snap["customers"], alerts),
        "alert_summary": views.export_alert_summary(
            alerts, snap["transactions"], snap["accounts"], snap["customers"]),
        "risk_profile": views.account_risk_profile_view(
            snap["accounts"], snap["customers"], snap["transactions"], alerts, publish=False),
    }
    counts = [("new_alerts", result.inserted)]
    for name, df in exports.items():
        # Counted from the written files: an observed metric would avoid the
        # read, but it leaves the session unable to serialize fitted ML models.
        path = f"{run_dir}/exports/{name}"
        views.write_csv(df, path, compression=views.BI_COMPRESSION)
        counts.append((f"export_{name}", spark.read.option("header", True).csv(path).count()))
    write_marker(spark, f"{root}/CURRENT", f"{run_dir}/exports\n{dt.datetime.now().isoformat()}")
    report = loader.report()
    landed = report.agg(F.coalesce(F.sum("good_lines"), F.lit(0))).first()[0] if report is not None else 0
    counts.insert(0, ("landed_good_lines", int(landed)))
    return spark.createDataFrame(counts, "step string, rows bigint")


def current_exports(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest complete export set, or None before the first run."""
    marker = read_marker(spark, f"{root.rstrip('/')}/CURRENT")
    return marker.splitlines()[0] if marker else None
