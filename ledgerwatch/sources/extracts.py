"""Plain CSV extracts of the bank tables, whose headers may omit columns that have a default.

An extract is all rows sharing a ``file_name``; line 1 is its header.  It must
list the declared columns in order, and only columns with a default may be
missing.  Other files are rejected whole.  The fields of a line are matched to
columns by the file's own header; missing ones take their default as text, so
that given and assumed values are typed and checked alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schema as S
from ledgerwatch.functions.text import canonical_enum
from ledgerwatch.sources.landing import ENUMS, NULL_TOKEN, BatchFolders, clean_lines, split_fields, type_fields

# Columns that a header may omit, with the text assumed for them; LOADED stands for the time of the load.
LOADED = "load time"
DEFAULTS = {
    "customers": {"created_at": LOADED},
    "accounts": {"balance": "0.00", "status": "Active", "opened_at": LOADED},
    "transactions": {"txn_time": LOADED, "status": "SUCCESS"},
    "fraud_alerts": {"alert_time": LOADED, "resolved": "0", "notes": NULL_TOKEN},
}
RANGES = {"customers": {"age": (18, 90)}, "fraud_alerts": {"risk_score": (1, 100)}}


def accepted_headers(lines: DataFrame, table: str) -> DataFrame:
    """file_name and header (list of column names) of the ``table`` files whose header is right."""
    declared = F.array(*[F.lit(n) for n in S.SCHEMAS[table].fieldNames()])
    right = F.filter(declared, lambda c: ~c.isin(list(DEFAULTS[table])) | F.array_contains("header", c))
    return (lines.where((F.col("line_no") == 1) & (F.col("target_table") == table))
            .select("file_name", F.split("line", ",").alias("header")).where(F.col("header") == right))


def parse_extracts(lines: DataFrame, table: str, load_time: str) -> DataFrame:
    """Data lines of accepted ``table`` files with their typed columns and the reason why a line is bad.

    ``lines`` come from :func:`~ledgerwatch.sources.landing.clean_lines`.
    Texts stay as they are, but enum values take their declared spelling.
    """
    names = S.SCHEMAS[table].fieldNames()
    rows = (lines.where((F.col("line_no") > 1) & (F.col("target_table") == table))
            .join(accepted_headers(lines, table), "file_name")
            .withColumn("_p", split_fields("line", len(names), escape='"'))
            # The parser makes empty fields null.
            .withColumn("_f", F.array(*[F.coalesce(f"_p.f{i}", F.lit("")) for i in range(len(names))])))
    field = {}
    for n in names:
        given = F.get("_f", (F.array_position("header", n) - 1).cast("int"))
        default = DEFAULTS[table].get(n)
        field[n] = given if default is None else F.when(F.array_contains("header", n), given).otherwise(
            F.lit(load_time if default == LOADED else default))
    typed = type_fields(rows, table, field, F.size("header"), S.NOT_NULL[table], RANGES.get(table))
    return typed.select("file_name", "line_no", "received_at", "line", "reason",
                        *[canonical_enum(n, ENUMS[table, n]).alias(n) if (table, n) in ENUMS else F.col(n) for n in names])


class ExtractLoader(BatchFolders):
    """Loads extracts of ``tables`` into typed tables under ``root``, one row per key.

    A key keeps the row that was loaded first; within a run, that is its first
    good line by received_at, file_name and line_no.  Bad lines go to the
    quarantine once.  Each run takes all lines landed so far, so a file may grow
    between runs, and a rerun adds nothing.
    """

    def __init__(self, spark, root: str, tables: Sequence[str]):
        super().__init__(spark, root)
        self.tables = list(tables)

    def table(self, name: str) -> DataFrame | None:
        """The typed rows loaded so far into table ``name``."""
        return self._read(f"tables/{name}", S.SCHEMAS[name])

    def run(self, extract_lines: DataFrame, load_time: str = S.DEFAULT_AS_OF) -> None:
        """Append the new good rows and quarantine the new bad lines of ``extract_lines``."""
        n = max(self.committed(), default=0) + 1
        stage = f"{self.root}/_staging/batch={n}"
        cleaned = clean_lines(extract_lines, self.tables).where("target_table is not null")
        cleaned.write.mode("overwrite").parquet(f"{stage}/lines")
        lines = self.spark.read.schema(cleaned.schema).parquet(f"{stage}/lines")
        bad = None
        for name in self.tables:
            parsed = parse_extracts(lines, name, load_time)
            parsed.write.mode("overwrite").parquet(f"{stage}/{name}")
            parsed = self.spark.read.schema(parsed.schema).parquet(f"{stage}/{name}")
            names = S.SCHEMAS[name].fieldNames()
            good, known = parsed.where("reason is null"), self.table(name)
            if known is not None:
                good = good.join(known.select(names[0]), names[0], "left_anti")
            (good.groupBy(names[0]).agg(F.min(F.struct("received_at", "file_name", "line_no", *names[1:])).alias("first"))
             .select(names[0], *[f"first.{c}" for c in names[1:]])
             .write.mode("overwrite").parquet(f"{self.root}/tables/{name}/batch={n}"))
            part = parsed.where("reason is not null").select("file_name", "line_no", "line", "reason")
            bad = part if bad is None else bad.unionByName(part)
        known = self.quarantine()
        if known is not None:
            bad = bad.join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={n}")
        self.commit(n)


def loaded_rows(loader: ExtractLoader) -> DataFrame:
    """One row per loaded account, transaction and alert: its time, status, balance and resolved flag."""
    time = {"accounts": "opened_at", "transactions": "txn_time", "fraud_alerts": "alert_time"}
    parts = None
    for name, at in time.items():
        rows = loader.table(name)
        own = {c: F.col(c) if c in rows.columns else F.lit(None) for c in ("status", "balance", "resolved")}
        part = rows.select(F.lit(name).alias("target_table"), F.col(rows.columns[0]).alias("row_id"),
                           F.col(at).alias("recorded_at"), own["status"].cast("string").alias("status"),
                           own["balance"].cast(S.MONEY).alias("balance"), own["resolved"].cast("tinyint").alias("resolved"))
        parts = part if parts is None else parts.unionByName(part)
    return parts
