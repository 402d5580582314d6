"""Landing feed: raw CSV lines of landed files parsed into the typed bank tables.

A landed file is all feed rows sharing a ``file_name``; line 1 is its header.
The claimed table is the file-name prefix.  A file whose header is not the
table's declared column list, in order, is rejected whole.  Every other line
of an accepted file is parsed with Spark's CSV parser (``from_csv``) into
string fields, then typed with ``try_cast`` / ``try_to_timestamp``; the first
broken rule becomes the line's quarantine reason.  All of it is column
expressions, so lines are checked in parallel wherever they sit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schema as S
from ledgerwatch.functions.text import text_in
from ledgerwatch.session import list_dir, write_marker

FEED_TABLES = {"transactions": S.TRANSACTIONS, "fraud_alerts": S.FRAUD_ALERTS,
               "accounts": S.ACCOUNTS}
KEYS = {"transactions": "txn_id", "fraud_alerts": "alert_id", "accounts": "account_id"}
ENUMS = {
    ("customers", "gender"): S.GENDERS,
    ("transactions", "txn_type"): S.TXN_TYPES,
    ("transactions", "status"): S.TXN_STATUSES,
    ("accounts", "account_type"): S.ACCOUNT_TYPES,
    ("accounts", "status"): S.ACCOUNT_STATUSES,
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NULL_TOKEN = "NULL"
# Field values never equal this, so from_csv keeps NULL fields as text.
_NO_NULL = "\u0001"


def clean_lines(feed_lines: DataFrame, tables: Iterable[str] = FEED_TABLES) -> DataFrame:
    """Feed rows once per (file_name, line_no), without a trailing carriage return,
    with the table the file claims to hold (null if it is none of ``tables``)."""
    prefix = F.regexp_extract("file_name", f"^({'|'.join(tables)})_", 1)
    return (feed_lines.dropDuplicates(["file_name", "line_no"])
            .withColumn("line", F.regexp_replace("line", "\r$", ""))
            .withColumn("target_table", F.when(prefix != "", prefix)))


def file_status(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, target_table, accepted (header equals the declared list)."""
    expected = F.create_map(*[x for t, s in FEED_TABLES.items()
                              for x in (F.lit(t), F.lit(",".join(s.fieldNames())))])
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    files = lines.groupBy("file_name").agg(F.first("target_table").alias("target_table"))
    return (files.join(headers, "file_name", "left")
            .withColumn("accepted", F.coalesce(F.col("_header") == expected[F.col("target_table")],
                                               F.lit(False)))
            .drop("_header"))


def _field_count(line: Column) -> Column:
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(raw, F.lit(TIME_FORMAT)).cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return raw
    return raw.try_cast(dtype)


def split_fields(line: str, most: int, **options: str) -> Column:
    """The CSV fields of column ``line`` as text, in a struct f0, f1, ... of ``most`` fields."""
    ddl = ", ".join(f"f{i} string" for i in range(most))
    opts = {"nullValue": _NO_NULL, "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    return F.from_csv(F.col(line), ddl, {**opts, **options})


def parse_table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse the data lines of accepted ``table`` files.

    Returns file_name, line_no, line, reason (null for a good line) and the
    typed columns of ``table``.
    """
    schema = FEED_TABLES[table]
    p = lines.withColumn("_p", split_fields("line", len(schema)))
    # The parser makes empty fields null; in a text column, an empty field is an empty text.
    field = {f.name: F.coalesce(f"_p.f{i}", F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f"_p.f{i}")
             for i, f in enumerate(schema.fields)}
    return type_fields(p, table, field, F.lit(len(schema)), S.REQUIRED[table]).select(
        "file_name", "line_no", "line", "reason", *schema.fieldNames())


def type_fields(lines: DataFrame, table: str, field: dict[str, Column], expected: Column,
                required: Iterable[str], ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Add the typed columns of ``table`` and the ``reason`` why a line is bad (null for a good one).

    ``field`` has the text of every column, ``expected`` is the number of
    fields of a line, ``required`` names the columns that NULL isn't allowed in
    and ``ranges`` the least and largest values of whole-number columns.
    """
    schema, own = S.SCHEMAS[table], lines.columns
    raw = {n: F.when(c == NULL_TOKEN, F.lit(None)).otherwise(c) for n, c in field.items()}
    p = lines.select("*", expected.alias("_expected"), *[c.alias(f"_raw_{n}") for n, c in raw.items()])
    p = p.select("*", *[_typed(F.col(f"_raw_{f.name}"), f.dataType).alias(f.name)
                        for f in schema.fields])
    checks: list[Column] = [
        F.when(F.trim(F.col("line")) == "", F.lit("empty")),
        F.when(_field_count(F.col("line")) != F.col("_expected"), F.lit("field_count")),
    ]
    for f in schema.fields:
        r, v = F.col(f"_raw_{f.name}"), F.col(f.name)
        if f.name in required:
            checks.append(F.when(r.isNull(), F.lit(f"null:{f.name}")))
        kind = {T.LongType: "integer", T.ByteType: "integer", T.DecimalType: "decimal",
                T.TimestampNTZType: "timestamp"}.get(type(f.dataType))
        if kind:
            checks.append(F.when(r.isNotNull() & v.isNull(), F.lit(f"bad_{kind}:{f.name}")))
        if (table, f.name) in ENUMS:
            checks.append(F.when(r.isNotNull() & ~text_in(r, ENUMS[(table, f.name)]),
                                 F.lit(f"bad_enum:{f.name}")))
        if ranges and f.name in ranges:
            checks.append(F.when(~v.between(*ranges[f.name]), F.lit(f"out_of_range:{f.name}")))
    if table == "transactions":
        checks.append(F.when(F.col("amount") <= 0, F.lit("non_positive_amount")))
    reason = F.try_element_at(F.filter(F.array(*checks), lambda x: x.isNotNull()), F.lit(1))
    return p.select(*own, reason.alias("reason"), *schema.fieldNames())


def parse_accepted(lines: DataFrame, status: DataFrame) -> dict[str, DataFrame]:
    """Parsed data lines (line 2 on) of accepted files, per target table."""
    accepted = (lines.where(F.col("line_no") > 1)
                .join(status.where("accepted").select("file_name"), "file_name", "left_semi"))
    return {t: parse_table_lines(accepted.where(F.col("target_table") == t), t)
            for t in FEED_TABLES}


def classify(feed_lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Split a feed into (file status, parsed lines per table, bad lines).

    Parsed lines keep their reason column; good rows are those with a null reason.
    """
    lines = clean_lines(feed_lines)
    status = file_status(lines)
    parsed = parse_accepted(lines, status)
    bad = None
    for df in parsed.values():
        part = df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        bad = part if bad is None else bad.unionByName(part)
    return status, parsed, bad


def file_report(status: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """One row per file: target_table, accepted, good_lines, bad_lines (0 and 0 when rejected)."""
    counts = None
    for df in parsed.values():
        part = (df.groupBy("file_name")
                .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines")))
        counts = part if counts is None else counts.unionByName(part)
    return (status.join(counts, "file_name", "left")
            .select("file_name", "target_table", "accepted",
                    F.when(F.col("accepted"), F.coalesce("good_lines", F.lit(0))).otherwise(0)
                    .cast("bigint").alias("good_lines"),
                    F.when(F.col("accepted"), F.coalesce("bad_lines", F.lit(0))).otherwise(0)
                    .cast("bigint").alias("bad_lines")))


def feed_quarantine(feed_lines: DataFrame) -> DataFrame:
    """Every bad line of accepted files with a short reason label."""
    return classify(feed_lines)[2]


def load_report(feed_lines: DataFrame) -> DataFrame:
    """Per-file acceptance and good / bad line counts of a feed."""
    status, parsed, _ = classify(feed_lines)
    return file_report(status, parsed)


class BatchFolders:
    """Tables under ``root`` that grow by numbered batches, each visible once its marker is written."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_dir(self.spark, f"{self.root}/_commits") if n.isdigit())

    def commit(self, batch: int) -> None:
        write_marker(self.spark, f"{self.root}/_commits/{batch}", "committed")

    def _read(self, kind: str, schema, last: bool = False) -> DataFrame | None:
        batches = self.committed()[-1:] if last else self.committed()
        paths = [f"{self.root}/{kind}/batch={n}" for n in batches]
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def quarantine(self) -> DataFrame | None:
        """Bad lines of every committed batch."""
        return self._read("quarantine", QUARANTINE_SCHEMA)


class LandingLoader(BatchFolders):
    """Loads landed lines into typed tables under ``root``, each line exactly once.

    A file may arrive in several parts, in any order.  Every run is one batch
    ``n``: good rows go to ``tables/<table>/batch=n`` (one row per key: keys
    already loaded or repeated in the batch are skipped), bad lines to
    ``quarantine/batch=n``, the keys of all lines dealt with to ``lines/batch=n``
    and the per-file counts to ``files/batch=n``.  Lines whose file's header
    hasn't arrived wait in ``waiting/batch=n`` for the next run.  The marker
    ``_commits/n`` makes the batch visible, so a rerun adds nothing and a run
    stopped before its marker is redone in full by the next one.
    """

    def report(self) -> DataFrame | None:
        """One row per file over all committed batches; a file without a header so far isn't accepted."""
        parts = self._read("files", REPORT_SCHEMA)
        return parts and (parts.groupBy("file_name").agg(
            F.first("target_table").alias("target_table"), F.coalesce(F.max("accepted"), F.lit(False)).alias("accepted"),
            F.sum("good_lines").alias("good_lines"), F.sum("bad_lines").alias("bad_lines")))

    def table(self, name: str) -> DataFrame | None:
        """The typed rows loaded so far into table ``name``."""
        return self._read(f"tables/{name}", FEED_TABLES[name])

    def run(self, feed_lines: DataFrame, batch: int | None = None) -> DataFrame:
        """Load the lines of ``feed_lines`` not loaded yet; returns the full file report.

        ``batch`` fixes the batch number (a stream passes its epoch id, so a
        replayed epoch that already committed is skipped).
        """
        done = self.committed()
        if batch is not None and batch in done:
            return self.report()
        n = batch if batch is not None else max(done + [0]) + 1
        cleaned = clean_lines(feed_lines)
        if done:
            waiting = self._read("waiting", cleaned.schema, last=True)
            cleaned = (cleaned.unionByName(waiting).dropDuplicates(["file_name", "line_no"])
                       .join(self._read("lines", LINE_SCHEMA), ["file_name", "line_no"], "left_anti")
                       .select(*cleaned.columns))
        # Staged once: cleaned lines by target table, then file status, then
        # parsed lines per table, so the dedup shuffle and the header check
        # run once and each table's parse reads only its own lines.
        stage = f"{self.root}/_staging/batch={n}"
        cleaned.write.mode("overwrite").partitionBy("target_table").parquet(f"{stage}/lines")
        lines = self.spark.read.schema(cleaned.schema).parquet(f"{stage}/lines")
        status = file_status(lines)
        headed = lines.where("line_no = 1").select("file_name", F.lit(True).alias("headed")).distinct()
        if done:
            # Earlier batches' verdict on a file holds for its later parts.
            known = (self._read("files", REPORT_SCHEMA).where("accepted is not null")
                     .groupBy("file_name").agg(F.max("accepted").alias("known")))
            headed = headed.unionByName(known.select("file_name", F.lit(True).alias("headed"))).distinct()
            status = (status.join(known, "file_name", "left")
                      .select("file_name", "target_table", F.coalesce("known", "accepted").alias("accepted")))
        (status.join(headed, "file_name", "left")
         .select("file_name", "target_table", F.when(F.col("headed"), F.col("accepted")).alias("accepted"))
         .write.mode("overwrite").parquet(f"{stage}/status"))
        status = self.spark.read.parquet(f"{stage}/status")
        ready = status.where("accepted is not null").select("file_name")
        lines.join(ready, "file_name", "left_anti").select(*lines.columns).write.mode("overwrite").parquet(
            f"{self.root}/waiting/batch={n}")
        (lines.join(ready, "file_name", "left_semi").select("file_name", "line_no")
         .write.mode("overwrite").parquet(f"{self.root}/lines/batch={n}"))
        parsed = parse_accepted(lines, status)
        for name, df in parsed.items():
            df.write.mode("overwrite").parquet(f"{stage}/{name}")
        parsed = {name: self.spark.read.schema(df.schema).parquet(f"{stage}/{name}")
                  for name, df in parsed.items()}
        bad = None
        for name, df in parsed.items():
            key = KEYS[name]
            good = df.where(F.col("reason").isNull()).select(*FEED_TABLES[name].fieldNames())
            good = good.dropDuplicates([key])
            existing = self.table(name)
            if existing is not None:
                good = good.join(existing.select(key), key, "left_anti")
            good.write.mode("overwrite").parquet(f"{self.root}/tables/{name}/batch={n}")
            part = df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                                "reason")
            bad = part if bad is None else bad.unionByName(part)
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={n}")
        # A null verdict marks a file that still waits for its header.
        (file_report(status, parsed).drop("accepted").join(status.select("file_name", "accepted"), "file_name")
         .select(*REPORT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/files/batch={n}"))
        self.commit(n)
        return self.report()


LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])

REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("good_lines", T.LongType()),
    T.StructField("bad_lines", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])
