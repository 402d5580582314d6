"""Typed reads of the bank tables and the once-per-txn_id view of transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schema as S


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(S.SCHEMAS[name]).parquet(table_path(base, name))


# CSV dialect of the bank's table extracts: header line, comma separated,
# double-quoted text with doubled quotes inside, bare NULL for a missing
# value, and timestamps written as yyyy-MM-dd HH:mm:ss.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "false",
}


def read_csv_table(spark: SparkSession, path: str, name: str, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV extracts of table ``name`` (a file, folder or glob) with its declared schema.

    ``enforceSchema=false`` makes Spark check every file's header against the
    declared column names, so a file holding another table's columns fails
    instead of being read into the wrong types.  ``mode`` is Spark's CSV parse
    mode: FAILFAST (default) stops at a malformed row, PERMISSIVE turns its
    fields into nulls.  Files are split and parsed in parallel.
    """
    return (spark.read.schema(S.SCHEMAS[name]).options(**CSV_OPTIONS).option("mode", mode)
            .csv(path))


@dataclass(frozen=True)
class Bank:
    """The four bank tables as lazily read DataFrames."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    fraud_alerts: DataFrame


def read_bank(spark: SparkSession, base: str) -> Bank:
    """Lazily read the four bank tables under ``base``."""
    return Bank(*(read_table(spark, base, n) for n in S.BANK_TABLES))


def distinct_txns(transactions: DataFrame) -> DataFrame:
    """Transactions once per txn_id.

    Replayed extracts repeat whole rows, so any copy is the row.  Planned as a
    hash aggregate on txn_id with map-side partial deduplication; callers
    project the columns they need first so the shuffle carries only those.
    """
    return transactions.dropDuplicates(["txn_id"])
